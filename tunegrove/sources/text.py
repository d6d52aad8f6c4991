"""Readers for headerless text and CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    from_csv,
    inline,
    monotonically_increasing_id,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text as ``line_no, line``, numbered from 1 in file order.

    ``path`` may be a single file of any size, a folder of part files or a glob. Part files are
    ordered by name.
    """
    return number_lines(with_splits(spark.read.text(path)))


def with_splits(text: DataFrame) -> DataFrame:
    """Tag batch or streaming text with its file path and split offset, as ``line, file, byte``."""
    return text.selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS byte",
    )


def number_lines(lines: DataFrame, first: int = 1) -> DataFrame:
    """Return ``line_no, line`` for the output of ``with_splits``, which must be in read order.

    Lines are numbered within each input split, then offset by the row counts of preceding splits.
    The text is neither copied nor shuffled. Plans that use ``line_no`` scan the input twice;
    otherwise the optimizer prunes the numbering.
    """
    indexed = lines.withColumn("position", monotonically_increasing_id())
    splits = indexed.groupBy("file", "byte").agg(
        F.min("position").alias("start"), count("*").alias("lines")
    )
    prior_lines = F.sum("lines").over(Window.orderBy("file", "byte")) - col("lines")
    offsets = splits.select(
        "file", "byte", (first + prior_lines - col("start")).alias("shift")
    )
    with_offsets = indexed.join(broadcast(offsets), ["file", "byte"], "left")
    return with_offsets.selectExpr("position + shift AS line_no", "line")


def parse_csv(lines: DataFrame, types: Sequence[str]) -> DataFrame:
    """Parse unquoted CSV lines into columns ``_c0``, ``_c1``, etc. with the given types.

    Missing, empty or unparseable fields become null, and extra fields are ignored.
    """
    schema = ", ".join(f"_c{index} {dtype}" for index, dtype in enumerate(types))
    return lines.select(inline(array(from_csv("line", schema, {"quote": ""}))))


def name_columns(frame: DataFrame, names: Sequence[str], label_col: str) -> DataFrame:
    """Rename columns by position and cast ``label_col`` to double, or null if not numeric."""
    if len(names) != len(frame.columns):
        raise ValueError(
            f"Expected {len(names)} columns but found {len(frame.columns)}"
        )
    return frame.toDF(*names).withColumn(label_col, col(label_col).try_cast("double"))
