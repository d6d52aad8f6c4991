"""Jobs that load and validate the labelled land-cover CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tunegrove.operators.cover_lines import (
    cover_faults,
    infer_column_types,
    parse_cover,
)
from tunegrove.operators.joins import combine_summaries
from tunegrove.plans.cover.inputs import LandCoverInputs
from tunegrove.session import repartition_if_small
from tunegrove.sources.folders import OutputFolder
from tunegrove.sources.schemas import COVER_COLUMNS, COVER_TYPE
from tunegrove.sources.text import name_columns, parse_csv

PREVIEW_ROWS = 20


def _first_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by line number.

    The cutoff line number is computed first, so that only those rows are read in full.
    """
    max_line_no = (
        rows.select("line_no")
        .orderBy("line_no")
        .limit(limit)
        .agg(F.max("line_no"))
        .first()[0]
    )
    return (
        rows.where(col("line_no") <= lit(max_line_no)).orderBy("line_no").limit(limit)
    )


def cover_csv_load(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load the headerless CSV file into typed, named columns, dropping malformed lines.

    Writes the tables ``cover``, ``preview`` (its first rows) and ``load_report`` (counts of loaded
    and malformed lines).
    """
    inputs = LandCoverInputs(spark, folder)
    output_folder = OutputFolder(spark, output)
    cover_df = output_folder.table(
        "cover", parse_cover(repartition_if_small(inputs.lines))
    )
    counts = combine_summaries(
        inputs.lines.agg(count("*").alias("lines")),
        cover_df.agg(count("*").alias("loaded")),
    )
    output_folder.tables(
        preview=_first_rows(cover_df, PREVIEW_ROWS),
        load_report=counts.withColumn("malformed", col("lines") - col("loaded")),
    )
    return cover_df


def preview_rows(
    spark: SparkSession, folder: str, *, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first well-formed rows of the CSV file, without running a full load."""
    return _first_rows(LandCoverInputs(spark, folder).labelled, rows)


def cover_line_validation(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """List the CSV lines that are invalid for training, each with its leftmost validation error.

    Writes them, with their raw text, to the table ``cover_quarantine``.
    """
    invalid_df = cover_faults(LandCoverInputs(spark, folder).lines)
    return (
        OutputFolder(spark, output).table("cover_quarantine", invalid_df).drop("line")
    )


def cover_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each CSV column's type from all of its values, and count the non-integer values."""
    return infer_column_types(LandCoverInputs(spark, folder).lines, COVER_COLUMNS)


def scan_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the CSV file, including malformed ones, using the inferred schema."""
    columns = sorted(cover_schema_inference(spark, folder).collect())
    return parse_csv(
        LandCoverInputs(spark, folder).lines,
        [column.inferred_type for column in columns],
    )


def name_and_cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV file with inferred types, name its columns and cast the label to double."""
    return name_columns(scan_csv_inferred(spark, folder), COVER_COLUMNS, COVER_TYPE)
