"""Test the output structure and holdout quality of recommender training jobs."""

import math
from dataclasses import astuple

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    add_line_numbers,
    collect_sorted_rows,
    select,
    write_inputs,
)
from tunegrove.operators import als
from tunegrove.plans.music.curation import alias_suggestions


@pytest.fixture
def fits(monkeypatch) -> list[tuple]:
    """Record the hyperparameters and model of every subsequent `AlsTrainer.fit` call."""
    original_fit, calls = als.AlsTrainer.fit, []

    def record_fit(trainer, settings, *args, **kwargs):
        calls.append(
            (astuple(settings), original_fit(trainer, settings, *args, **kwargs))
        )
        return calls[-1][1]

    monkeypatch.setattr(als.AlsTrainer, "fit", record_fit)
    return calls


def test_suggested_aliases_remap_reported_plays_and_merge_duplicate_artists(
    spark, tmp_path
):
    def write_dataset(name, aliases):
        artists = ["2\tThe Band", "3\tthe band!", "4\tthe band \N{GUITAR}"]
        plays = ["7 1 50", "7 2 3", "7 3 90", "7 4 1"]
        tables = {"artist_lines": artists, "play_lines": plays, "alias_lines": aliases}
        return write_inputs(
            tmp_path / name,
            **{table: add_line_numbers(lines) for table, lines in tables.items()},
        )

    before_dir = write_dataset("before", ["1\t2"])
    suggestions = alias_suggestions(spark, before_dir).select(
        "bad_id", "good_id", "moved_plays"
    )
    assert_rows_equal(suggestions, [(1, 3, 50), (2, 3, 3)])
    after_dir = write_dataset(
        "after",
        [
            "1\t2",
            *(
                f"{bad_id}\t{good_id}"
                for bad_id, good_id, _ in collect_sorted_rows(suggestions)
            ),
        ],
    )
    assert select(after_dir, "SELECT artist_id, score FROM popularity") == [
        (3, 90 + 53),
        (4, 1),
    ]
    assert alias_suggestions(spark, after_dir).isEmpty()
