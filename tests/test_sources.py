"""Test text and CSV sources, output folders, scratch storage and versioned tables."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, when

from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    settings,
    write_text_files,
)
from tunegrove.operators.trees import TreeSettings
from tunegrove.plans.cover.loading import (
    cover_csv_load,
    cover_line_validation,
    name_and_cast_columns,
    preview_rows,
    scan_csv_inferred,
)
from tunegrove.plans.cover.training import classifier_run
from tunegrove.session import create_small_table
from tunegrove.sources import scratch, versions
from tunegrove.sources.files import Location
from tunegrove.sources.schemas import TEXT_FILES
from tunegrove.sources.text import name_columns, read_lines
from tunegrove.sources.versions import VersionedTable


def test_lines_are_numbered_in_file_order_across_splits_and_parts(spark, tmp_path):
    lines = [f"line {n} {'é' * (n % 17)}" if n % 9 else "" for n in range(3000)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:200]) + "\n", "utf-8")
    (tmp_path / "b.txt").write_bytes("\r\n".join(lines[200:2900]).encode())
    (tmp_path / "c.txt").write_text("")
    (tmp_path / "d.txt.gz").write_bytes(gzip.compress("\n".join(lines[2900:]).encode()))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, split_conf):
        assert_rows_equal(read_lines(spark, str(tmp_path)), enumerate(lines, start=1))


def test_csv_schema_is_inferred_from_all_lines_and_columns_are_named(spark, tmp_path):
    zeros = ",0" * 50
    lines = [f"1,2.5,a,{zeros},7", f"3000000000,4,b,5{zeros},?", "6,cut", ""]
    (tmp_path / "data.csv").write_text("".join(f"{line}\n" for line in lines))
    df = scan_csv_inferred(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes[:4]] == [
        "bigint",
        "double",
        "string",
        "int",
    ]
    assert_rows_equal(
        name_and_cast_columns(spark, str(tmp_path)).select(
            "elevation", "aspect", "cover_type"
        ),
        [
            (1, 2.5, 7.0),
            (3_000_000_000, 4.0, None),
            (6, None, None),
            (None, None, None),
        ],
    )
    with pytest.raises(ValueError, match="Expected 2 columns"):
        name_columns(df, ["a", "label"], "label")


@pytest.mark.parametrize("pattern", ["", "/part-*.csv"])
def test_csv_path_accepts_directory_or_glob(spark, tiny, tmp_path, pattern):
    file = Path(write_text_files(tiny, tmp_path / "in"), TEXT_FILES["cover_lines"])
    lines = file.read_bytes().splitlines(keepends=True)
    parts_dir = tmp_path / "parts"
    parts_dir.mkdir()
    (parts_dir / "part-0.csv").write_bytes(b"".join(lines[:100]))
    (parts_dir / "part-1.csv").write_bytes(b"".join(lines[100:]))
    expected = collect_sorted_rows(cover_csv_load(spark, str(file)))
    assert_rows_equal(cover_csv_load(spark, f"{parts_dir}{pattern}"), expected)
    if not pattern:
        trials = [TreeSettings(max_bins=64)]
        stages = classifier_run(
            spark, str(parts_dir), tree_trials=trials, forest_trials=trials
        )
        assert [stage.total_rows for stage in stages.collect()] == [len(expected)] * 5


def test_csv_load_writes_rows_preview_and_counts(spark, awkward, tmp_path):
    file = f"{write_text_files(awkward, tmp_path / 'in')}/{TEXT_FILES['cover_lines']}"
    loaded = collect_sorted_rows(cover_csv_load(spark, file, output=str(tmp_path)))
    malformed_count = cover_line_validation(spark, file, output=str(tmp_path)).count()

    def read_output(name):
        return spark.read.parquet(str(tmp_path / f"{name}.parquet"))

    assert_rows_equal(read_output("cover"), loaded)
    assert_rows_equal(read_output("preview"), loaded[:20])
    assert_rows_equal(preview_rows(spark, file, rows=3), loaded[:3])
    assert_rows_equal(
        read_output("load_report"),
        [(len(loaded) + malformed_count, len(loaded), malformed_count)],
    )
    assert (
        read_output("cover_quarantine").where("line IS NOT NULL").count()
        == malformed_count
        > 0
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "foreign").write_text("kept")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            unscoped_df = scratch.materialize(spark.range(3))
            with scratch.scratch_scope(spark):
                file = Path(
                    urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
                )
                assert file.exists() and tmp_path in file.parents
    assert not file.exists()
    assert unscoped_df.count() == 3 and (tmp_path / "foreign").exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,512]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(Location(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    first_snapshot = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(when(assert_true(col("id") < 8).isNull(), 1))
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.replace(spark.range(5, 6))
    assert_rows_equal(VersionedTable(table.location).read(), [(5,)])
    assert_rows_equal(first_snapshot, [(0,), (1,)])


def test_merge_is_idempotent_and_cleanup_is_limited_to_current_run(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return VersionedTable(
            Location(spark, str(tmp_path)),
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            keep_versions=2,
        )

    def create_changes_df(version):
        return create_small_table(
            spark, [(-1, 1), (version, 1)], "key bigint, n bigint"
        )

    monkeypatch.setattr(versions, "FOLDED_WRITES", 5)
    previous_run_table = open_table()
    table = open_table()
    previous_run_table.merge(
        spark.range(100, 90_000).selectExpr("id AS key", "1L AS n"), 0
    )
    previous_run_table.merge(create_changes_df(1), 1)
    for version in (1, 2, 3, 0, *range(4, 14)):
        table.merge(create_changes_df(version), version)
    assert_rows_equal(
        table.read(col("key") < 100), [(-1, 13), *((key, 1) for key in range(1, 14))]
    )
    assert_rows_equal(table.read(col("key") < 0, as_of=12), [(-1, 12)])
    assert any("000000000000-whole" in file for file in table.read().inputFiles())
    assert [name[:19] for name in table.superseded()] == ["000000000001-change"]
    assert len(list(tmp_path.glob("0*"))) == len(list(tmp_path.glob("_done/0*"))) < 12
