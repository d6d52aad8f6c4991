"""Test that streams resume after a stop or crash without losing or duplicating rows."""

import os
import shutil
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.support import (
    create_arrow_table,
    assert_matches_reference_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    select,
    settings,
    write_inputs,
    write_text_files,
)
from tunegrove.plans.music.serving import recommendation_table_publish
from tunegrove.sources.files import Location
from tunegrove.sources.schemas import TABLE_SCHEMAS, TEXT_FILES
from tunegrove.sources.versions import VersionedTable
from tunegrove.streaming import charts
from tunegrove.streaming.cover import stream_cover_predictions, stream_model_accuracy
from tunegrove.streaming.music import (
    play_totals_upsert,
    stream_artist_popularity,
    stream_daily_chart,
    stream_play_counts,
    stream_recommendations,
)
from tunegrove.streaming.runner import InputChangedError
from tunegrove.streaming.tables import LiveTables

SOURCE_TABLE_BY_JOB = {
    "stream_play_counts": "play_lines",
    "play_totals_upsert": "plays",
    "stream_artist_popularity": "plays",
    "stream_daily_chart": "plays",
    "stream_factor_scores": "plays",
    "stream_model_accuracy": "cover_checks",
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class IncrementalInputFolder:
    """A copy of an input folder in which one table arrives in three shuffled parts."""

    def __init__(self, source_dir: str, table: str, base_dir: Path):
        file = f"{table}.parquet"
        self.folder = str(base_dir / "in")
        self.output = str(base_dir / "out")
        self.watched = base_dir / "in" / file
        self.watched.mkdir(parents=True)
        for static_table in TABLE_SCHEMAS.keys() - {table}:
            shutil.copyfile(
                f"{source_dir}/{static_table}.parquet",
                f"{self.folder}/{static_table}.parquet",
            )
        rows = pq.read_table(f"{source_dir}/{file}")
        shuffled_indices = np.random.default_rng(10).permutation(len(rows))
        self.parts = [
            rows.take(indices) for indices in np.array_split(shuffled_indices, 3)
        ]
        self.file_numbers = count()

    def deliver(self, *part_indices: int) -> None:
        for index in part_indices:
            pq.write_table(
                self.parts[index], self.watched / f"{next(self.file_numbers)}.parquet"
            )

    def forget_last_batch(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in Path(self.output).glob("state/*/progress/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize(
    "job, table",
    [
        (stream_daily_chart, "daily_totals"),
        (stream_daily_chart, "contenders"),
        (stream_daily_chart, "daily_chart"),
        (stream_recommendations, "recommendations"),
    ],
)
def test_recovers_from_crash_between_table_commits_in_one_batch(
    spark, awkward, tmp_path, monkeypatch, job, table
):
    original_touch = Location.touch
    source = IncrementalInputFolder(awkward, "plays", tmp_path)
    source.deliver(0, 1, 2)

    def crash_in_second_batch(marker):
        if f"/{table}/_done/{2:012d}" in marker.path:
            raise OSError("a crash made up for the test")
        original_touch(marker)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(Location, "touch", crash_in_second_batch)
        job(spark, source.folder, output=source.output)
    resumed_df = job(spark, source.folder, output=source.output)
    assert_rows_equal(
        resumed_df, collect_sorted_rows(job(spark, awkward)), tolerance=2e-9
    )


def test_separate_reader_merges_pending_changes_on_read(spark, awkward, tmp_path):
    play_totals_upsert(spark, awkward, output=str(tmp_path))
    totals = LiveTables(spark, str(tmp_path)).play_totals.read()
    assert_matches_reference_sql(totals, "play_totals_upsert", awkward)


def test_changed_input_file_raises_instead_of_returning_stale_result(spark, tmp_path):
    folder = write_inputs(tmp_path / "in", cover_checks=[(1, 1, 2, 2)])
    for _ in range(2):
        assert (
            stream_model_accuracy(spark, folder, output=str(tmp_path)).first().checks
            == 1
        )
    write_inputs(tmp_path / "in", cover_checks=[(1, 1, 2, 2), (2, 1, 2, 3)])
    with pytest.raises(InputChangedError):
        stream_model_accuracy(spark, folder, output=str(tmp_path))


def test_raw_play_line_numbering_continues_after_restart(spark, awkward, tmp_path):
    text_dir = write_text_files(awkward, tmp_path / "texts")
    lines = (
        Path(text_dir, TEXT_FILES["play_lines"]).read_bytes().splitlines(keepends=True)
    )
    source = IncrementalInputFolder(awkward, "play_lines", tmp_path)
    watched_dir = Path(source.folder, TEXT_FILES["play_lines"])
    watched_dir.mkdir()
    for i, part in enumerate([lines[:10], lines[10:30], lines[30:]]):
        (watched_dir / f"{i}.txt").write_bytes(b"".join(part))
        if i == 2:
            source.forget_last_batch()
        loaded_df = stream_play_counts(spark, source.folder, output=source.output)
    numbered_rows = enumerate(
        collect_sorted_rows(stream_play_counts(spark, awkward)), start=1
    )
    assert_rows_equal(
        loaded_df, [(line_no, *row[1:]) for line_no, row in numbered_rows]
    )
    assert_rows_equal(
        stream_play_counts(spark, text_dir), collect_sorted_rows(loaded_df)
    )


def create_micro_batch_stream(spark, source_dir: Path, batches):
    """Create a file stream that reads each list of plays as a separate micro-batch."""
    source_dir.mkdir()
    for i, plays in enumerate(batches):
        pq.write_table(create_arrow_table("plays", plays), source_dir / f"{i}.parquet")
        os.utime(source_dir / f"{i}.parquet", (i + 1, i + 1))
    return (
        spark.readStream.schema(TABLE_SCHEMAS["plays"])
        .option("maxFilesPerTrigger", 1)
        .load(str(source_dir))
    )


def test_chart_is_recomputed_when_top_artist_totals_decrease(
    spark, empty, tmp_path, monkeypatch
):
    monkeypatch.setattr(charts, "CONTENDERS_PER_PLACE", 2)
    noon = datetime(2026, 1, 5, 12, tzinfo=timezone.utc)
    plays = [(artist, 1, artist, 10 * artist, noon) for artist in range(1, 7)]
    correction_batches = [[(-artist, 1, artist, -100, noon)] for artist in (6, 5)]
    stream = create_micro_batch_stream(
        spark, tmp_path / "feed", [plays, *correction_batches]
    )
    assert_rows_equal(
        stream_daily_chart(spark, empty, stream, k=1), [(noon.date(), 1, 4, 40)]
    )


@pytest.mark.parametrize(
    "job, table, total",
    [
        (play_totals_upsert, "play_totals", 107),
        (stream_artist_popularity, "artist_totals", 7),
    ],
)
def test_batch_writes_cumulative_totals_for_updated_keys_only(
    spark, tmp_path, job, table, total
):
    folder = write_inputs(tmp_path / "in", play_lines=[(1, "1 5 100"), (2, "2 6 1")])
    first_play = (1, 1, 5, 3, None)
    unrelated_play = (2, 2, 6, 9, None)
    second_play = (3, 1, 5, 4, None)
    stream = create_micro_batch_stream(
        spark,
        tmp_path / "feed",
        [[first_play, unrelated_play], [first_play, second_play]],
    )
    job(spark, folder, stream, output=str(tmp_path))
    latest_write_df = spark.read.parquet(str(max((tmp_path / table).glob("0*"))))
    assert_rows_equal(
        latest_write_df.select("artist_id", "total_plays", "reports"), [(5, total, 2)]
    )


def test_totals_are_written_once_per_batch_and_read_without_sort(
    spark, empty, tmp_path, monkeypatch
):
    first_play = (1, 1, 5, 3, None)
    unrelated_play = (2, 2, 6, 9, None)
    second_play = (3, 1, 5, 4, None)
    stream = create_micro_batch_stream(
        spark,
        tmp_path / "feed",
        [[first_play, unrelated_play], [first_play, second_play]],
    )
    original_write = DataFrameWriter.parquet
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_write(writer, path),
    )
    totals = play_totals_upsert(spark, empty, stream, output=str(tmp_path))
    batches = [df for df in written_dfs if "total_plays" in df.columns]
    assert len(batches) == 2
    assert not any("Sort" in get_physical_plan(df) for df in (*batches, totals))
    assert_rows_equal(totals, [(1, 5, 7, 2, None), (2, 6, 9, 1, None)])


def test_small_batches_do_not_rescan_full_state(spark, empty, tmp_path, monkeypatch):
    plays = [(n, n, n, 1, None) for n in range(50_500)]
    batches_with_duplicates = [
        [*plays[n : n + 10], plays[n % 977]] for n in range(50_000, 50_500, 10)
    ]
    batches = [plays[:50_000], *batches_with_duplicates]
    original_read_rows = VersionedTable._rows
    bytes_read = []

    def record_bytes_read(table, writes):
        bytes_read.append(sum((table.location / write.name).size() for write in writes))
        return original_read_rows(table, writes)

    monkeypatch.setattr(VersionedTable, "_rows", record_bytes_read)
    stream = create_micro_batch_stream(spark, tmp_path / "feed", batches)
    totals = play_totals_upsert(spark, empty, stream, output=str(tmp_path))
    assert_rows_equal(totals.selectExpr("count(*)", "max(reports)"), [(len(plays), 1)])
    *batch_read_bytes, full_scan_bytes = bytes_read
    assert sum(batch_read_bytes) < full_scan_bytes / 2
    early_changelog_bytes, late_changelog_bytes = (
        sum(
            file.stat().st_size
            for file in tmp_path.glob(f"state/**/{version}.changelog")
        )
        for version in (2, 51)
    )
    assert 0 < late_changelog_bytes < 2 * early_changelog_bytes


def test_chart_dates_use_utc_regardless_of_session_time_zone(spark, awkward):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_reference_sql(
            stream_daily_chart(spark, awkward), "stream_daily_chart", awkward
        )


def test_plots_are_classified_by_same_model_across_restarts(spark, small, tmp_path):
    source = IncrementalInputFolder(small, "cover_plots", tmp_path)
    source.deliver(0)
    stream_cover_predictions(spark, source.folder, output=source.output)
    source.forget_last_batch()
    source.deliver(1, 2)
    Path(source.folder, "cover_lines.parquet").unlink()
    rows = collect_sorted_rows(
        stream_cover_predictions(spark, source.folder, output=source.output)
    )

    plots = select(small, "SELECT plot_id, list_count(features) = 54, label FROM plots")
    assert [row[:2] for row in rows] == [plot[:2] for plot in plots]
    assert {row[2:] for row in rows if not row[1]} == {(None, None)}
    assert len({row[2:] for row in rows if row[1]}) <= 32
    labeled_rows = [
        (row, label)
        for row, (_, is_scored, label) in zip(rows, plots)
        if is_scored and label
    ]
    assert np.mean([row[2] == label for row, label in labeled_rows]) > 0.72


def test_republishing_replaces_table(spark, awkward, tiny, tmp_path):
    recommendation_table_publish(spark, awkward, output=str(tmp_path))
    recommendation_table_publish(spark, tiny, output=str(tmp_path))
    published = VersionedTable(Location(spark, str(tmp_path / "published")))
    assert_matches_reference_sql(published.read(), "recommendation_table_publish", tiny)
    assert_matches_reference_sql(
        published.read(as_of=0), "recommendation_table_publish", awkward
    )
