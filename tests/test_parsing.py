"""Test line parsers against hand-computed results. The malformed lines are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, collect_sorted_rows
from tunegrove.functions import text
from tunegrove.operators import listening_lines
from tunegrove.operators.aliases import build_alias_map, canonicalize
from tunegrove.operators.cover_lines import (
    cover_faults,
    infer_column_types,
    parse_cover,
)
from tunegrove.session import create_small_table
from tunegrove.sources.folders import InputFolder
from tunegrove.sources.schemas import LINES_SCHEMA


def create_lines_df(spark, *lines):
    return create_small_table(spark, enumerate(lines), LINES_SCHEMA)


@pytest.mark.parametrize(
    "pattern, bits",
    [(text.expand_int_placeholders("#"), 32), (text.BIGINT_PATTERN, 64)],
)
def test_integer_patterns_match_exactly_the_in_range_values(spark, pattern, bits):
    limit, rng = 2 ** (bits - 1), random.Random(1)
    numbers = [
        limit + step * 10**exponent for exponent in range(20) for step in range(-9, 10)
    ]
    numbers += [rng.randrange(10 ** rng.randrange(1, 22)) for _ in range(500)]
    values = [
        f"{prefix}{n}" for n in numbers for prefix in ("", "+", "-", "00", "+00", "-00")
    ]
    values += ["", "-", " 1", "1 ", "1.0", "١"]
    matched_df = create_lines_df(spark, *values).where(
        text.is_full_match(col("line"), pattern)
    )
    assert_rows_equal(
        matched_df,
        [
            (line_no, value)
            for line_no, value in enumerate(values)
            if re.fullmatch("[+-]?[0-9]+", value) and -limit <= int(value) < limit
        ],
    )


def test_parses_play_lines_and_reports_errors(spark):
    lines = create_lines_df(
        spark, "1 2 3", "1 2 3 ", "1 2", "1 2 x y", "1  2 3", "1 2 1.5", "x 2 3"
    )
    assert_rows_equal(listening_lines.parse_plays(lines), [(0, 1, 2, 3), (1, 1, 2, 3)])
    assert_rows_equal(
        listening_lines.parse_id_pairs(lines), [(n, 1, 2) for n in (0, 1, 2, 3, 5)]
    )
    assert_rows_equal(
        listening_lines.play_faults(lines).select("line_no", "reason"),
        [
            *((n, "field_count") for n in (2, 3, 4)),
            (5, "not_integer"),
            (6, "not_integer"),
        ],
    )


def test_parses_artist_lines(spark):
    lines = create_lines_df(
        spark, "10\t Alpha \t", "11\tA\tB", "12\t", "13", " 14\tA", "2147483648\tA"
    )
    expected = [(0, 10, "Alpha"), (1, 11, "A\tB"), (2, 12, "")]
    assert_rows_equal(listening_lines.parse_artists(lines), expected)


def test_parses_alias_lines_and_reports_errors(spark):
    lines = create_lines_df(
        spark, "1\t2", "1\t2\t", "\t2", "\tx", "1\t", "\t", "", "1\t2\t3", "x\t2"
    )
    assert_rows_equal(listening_lines.parse_aliases(lines), [(0, 1, 2), (1, 1, 2)])
    errors_df = listening_lines.alias_faults(lines).select("line_no", "fatal")
    assert_rows_equal(errors_df, [(line_no, line_no > 3) for line_no in range(2, 9)])


def test_alias_resolution_uses_last_mapping_and_is_not_transitive(spark):
    aliases = build_alias_map(
        listening_lines.parse_aliases(create_lines_df(spark, "1\t9", "2\t3", "1\t2"))
    )
    plays = listening_lines.parse_plays(
        create_lines_df(spark, "7 1 5", "7 2 4", "7 3 1")
    )
    assert_rows_equal(aliases, [(1, 2, 2), (2, 3, 1)])
    assert_rows_equal(
        canonicalize(plays, aliases), [(0, 7, 2, 5), (1, 7, 3, 4), (2, 7, 3, 1)]
    )


@pytest.mark.parametrize(
    "name, parse, faults",
    [
        ("play_lines", listening_lines.parse_plays, listening_lines.play_faults),
        ("play_lines", listening_lines.parse_id_pairs, listening_lines.id_pair_faults),
        ("artist_lines", listening_lines.parse_artists, listening_lines.artist_faults),
        ("alias_lines", listening_lines.parse_aliases, listening_lines.alias_faults),
        ("cover_lines", parse_cover, cover_faults),
    ],
)
def test_every_line_is_either_parsed_or_reported_as_malformed(
    spark, awkward, name, parse, faults
):
    lines = InputFolder(spark, awkward).lines(name)
    combined_df = (
        parse(lines).dropna().select("line_no").union(faults(lines).select("line_no"))
    )
    assert_rows_equal(combined_df, collect_sorted_rows(lines.select("line_no")))


def test_single_nonconforming_value_widens_inferred_column_type(spark):
    lines = create_lines_df(
        spark, "1,1,1,1,", "2,3000000000,1e3,?,", "+3,4,.5,5,", "x,x"
    )
    assert_rows_equal(
        infer_column_types(lines, list("abcde")).drop("field_no"),
        [
            ("a", "int", 0, 0),
            ("b", "bigint", 0, 1),
            ("c", "double", 0, 2),
            ("d", "string", 0, 1),
            ("e", "string", 3, 0),
        ],
    )
