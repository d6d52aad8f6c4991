"""Generate a small input dataset of edge cases.

All rows are synthetic, and the malformed lines are intentional.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import add_line_numbers, write_inputs
from tunegrove.plans.music.inputs import EXAMPLE_USER

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)
NAN, INF = float("nan"), float("inf")

EDGE_CASE_PLAY_LINES = [
    "1 2 3",
    "1 2 3",
    "1 2 3   ",
    "+01 0002 -0",
    f"{EXAMPLE_USER} 7 5",
    f"{EXAMPLE_USER} 1 -4",
    f"{INT_MAX} {INT_MIN} {INT_MAX}",
    f"{INT_MIN} {INT_MIN} {INT_MAX}",
    f"5 {INT_MAX} {INT_MIN}",
    f"5 {'0' * 300}12 1",
    "6 40 0",
    "",
    "   ",
    "1",
    "1 2",
    "1 2 x y",
    "1 2 3 4",
    "1  2 3",
    "1  2",
    " 1 2 3",
    "1 2 1.5",
    "1 2 1e3",
    "1 2 3\t",
    "1\t2\t3",
    "1 2 ３",
    "1 2 3 ",
    "1 2 3\u0085",
    "1 2 +",
    "1 2 +-3",
    f"{INT_MAX + 1} 2 3",
    f"1 {INT_MIN - 1} 3",
    "1 2 3 " * 2000,
]
EDGE_CASE_ARTIST_LINES = [
    "1\tOne",
    "2\t Two \t",
    "2\tTwo again",
    "+02\tTwo",
    "3\tA\tB",
    "15\ta-b",
    "16\tA.B.",
    "300\tAB",
    "4\t",
    "5\t\x00\x01 \x1f",
    "6\t ",
    "7\tÉmile \U0001f3b8 ",
    "8\tNamed",
    "8\t",
    f"{INT_MIN}\tLowest",
    f"9\t{'long ' * 2000}",
    "13",
    "x\tA",
    " 14\tA",
    "14 \tA",
    f"{INT_MAX + 1}\tA",
    "\tA",
    "",
]
EDGE_CASE_ALIAS_LINES = [
    "1\t9",
    "2\t3",
    "1\t2",
    "+07\t8\t\t",
    "10\t10",
    "11\t10",
    "20\t21",
    "21\t22",
    "22\t20",
    "23\t20",
    "24\t25",
    "25\t24",
    *(f"{artist_id}\t{artist_id + 1}" for artist_id in range(100, 170)),
    f"{INT_MAX}\t{INT_MIN}",
    "\t2",
    "\tx",
    "1\t",
    "\t",
    "",
    "1\t2\t3",
    "1\t\t2",
    "x\t2",
    "1\t2 ",
    "1 2",
]


def generate_cover_fields(rng: random.Random) -> list[int]:
    """Generate the 55 fields of a realistic plot whose label correlates with its elevation."""
    label = rng.choice([1, 1, 2, 2, 3, 7])
    wilderness = rng.randrange(5)
    soil = rng.randrange(12)
    numeric_features = [
        2000 + 200 * label + rng.randrange(250),
        rng.choice([-5, 0, 90]),
    ]
    numeric_features += [rng.randrange(-20, 200) for _ in range(8)]
    indicators = [int(i == wilderness) for i in range(4)] + [
        int(i == soil) for i in range(40)
    ]
    return [*numeric_features, *indicators, label]


def _replace_field(fields: list, index: int, value) -> list:
    return [*fields[:index], value, *fields[index + 1 :]]


def _generate_cover_lines(rng: random.Random) -> list[str]:
    valid_row = generate_cover_fields(rng)
    overrides = [
        (0, "+0002500"),
        (0, ""),
        (1, "?"),
        (2, "1.5"),
        (2, "-.5e+3"),
        (3, INT_MAX + 1),
        (3, INT_MIN),
        (4, LONG_MAX + 1),
        (5, " 7"),
        (6, "７"),
        (7, '"7"'),
        (8, "7."),
        (9, "."),
        (10, "-0"),
        (11, "+001"),
        (12, "-1"),
        (13, 2),
        (14, "010"),
        (53, 1),
        (54, 0),
        (54, 8),
        (54, "+07"),
        (54, ""),
    ]
    rows = [generate_cover_fields(rng) for _ in range(150)] + [
        valid_row,
        valid_row,
        valid_row[:-1],
        [*valid_row, ""],
        [],
    ]
    rows += [_replace_field(valid_row, index, value) for index, value in overrides]
    rows += [
        _replace_field(_replace_field(valid_row, 20, 5), 30, ""),
        ["000000000"] * 54 + ["x"],
    ]
    return [",".join(map(str, row)) for row in rows]


def _generate_cover_plots(rng: random.Random) -> list[list]:
    valid_row = generate_cover_fields(rng)
    overrides = [
        (0, None),
        (0, -9999),
        (1, 45),
        (3, INT_MAX),
        (10, None),
        (11, 2),
        (53, 1),
    ]
    overrides += [(54, None), (54, 0), (54, 9)]
    rows = [generate_cover_fields(rng) for _ in range(120)] + [
        valid_row,
        valid_row,
        [None] * 55,
    ]
    rows += [_replace_field(valid_row, index, value) for index, value in overrides] + [
        [None] * 54 + [5]
    ]
    return [[plot_id, *row] for plot_id, row in enumerate(rows, start=-3)]


def _generate_plays(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 3, 4, tzinfo=timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
    timestamps = [None, start - timedelta(microseconds=1), before_epoch]
    timestamps += [start + timedelta(hours=7 * step) for step in range(8)]
    users = [None, 1, 1, 1, 2, 3, 5, 77, EXAMPLE_USER, LONG_MAX, LONG_MIN]
    artists = [None, *range(1, 12), 20, 40, 999, INT_MAX, LONG_MAX]
    counts = [None, 1, 1, 2, 5, 0, -3, 1000]
    rows = [
        (
            play_id,
            *(rng.choice(values) for values in (users, artists, counts, timestamps)),
        )
        for play_id in range(200)
    ]
    rows += [(500, 88, 3, -2, start), (501, 88, 4, 0, start), (502, 89, 555, 0, None)]
    rows += [(LONG_MAX, 90, 999, INT_MAX, start), (LONG_MIN, 90, 999, INT_MAX, start)]
    return rows + rng.sample(rows, 40)


def _generate_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate one vector per id. The first is zero, and the next three are equal or parallel."""
    vectors = [[rng.uniform(-1, 1) for _ in range(10)] for _ in ids]
    vectors[:4] = [
        [0.0] * 10,
        vectors[1],
        vectors[1],
        [2 * value for value in vectors[1]],
    ]
    return list(zip(ids, vectors))


def write_edge_case_inputs(output_dir: Path) -> str:
    rng = random.Random(7)
    valid_play_lines = [
        " ".join(str(rng.randrange(n)) for n in (8, 26, 9)) for _ in range(150)
    ]
    scores = [None, NAN, INF, -INF, 0.0, -0.0, 0.5, 0.5, 1.25, -3.0]
    scored_pairs = [
        (rng.randrange(12), rng.randrange(9), rng.random() < 0.5, rng.choice(scores))
        for _ in range(160)
    ]
    classes = [None, 1, 1, 2, 2, 3, 7, 0, -4, 12]
    cover_checks = [
        (rng.randrange(-3, 160), rng.randrange(3), *rng.choices(classes, k=2))
        for _ in range(300)
    ]
    return write_inputs(
        output_dir,
        play_lines=add_line_numbers(valid_play_lines + EDGE_CASE_PLAY_LINES),
        artist_lines=add_line_numbers(EDGE_CASE_ARTIST_LINES),
        alias_lines=add_line_numbers(EDGE_CASE_ALIAS_LINES),
        cover_lines=add_line_numbers(_generate_cover_lines(rng)),
        plays=_generate_plays(rng),
        user_factors=_generate_vectors(rng, [2, 1, 4, 6, EXAMPLE_USER, LONG_MAX, 0, 7]),
        artist_factors=_generate_vectors(
            rng, [4, 9, 3, 8, 2, 5, 10, 6, 21, 1, LONG_MIN, INT_MIN]
        ),
        scored_pairs=[
            *scored_pairs,
            (50, 1, True, 1.0),
            (51, 1, False, 1.0),
            (LONG_MAX, 1, True, NAN),
        ],
        cover_plots=_generate_cover_plots(rng),
        cover_checks=[
            *cover_checks,
            (1, 8, 1, 1),
            (1, 7, 2, 2),
            (1, 9, None, 1),
            (2, 10, 4, 9),
        ],
    )
