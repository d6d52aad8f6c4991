"""Parse and validate the play, artist and alias files, given as ``line_no, line`` DataFrames.

Each ``parse_`` function returns the valid records of one file. The matching ``_faults`` function
returns the rejected lines with a ``reason`` and a ``fatal`` flag for errors that fail a strict load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, size, split, when

from tunegrove.functions.text import (
    parse_int_field,
    is_full_match,
    trim_blanks,
    expand_int_placeholders,
)

# Full-line patterns for valid records. Trailing separators are allowed.
PLAY_LINE = expand_int_placeholders("# # # *")
ALIAS_LINE = expand_int_placeholders(r"#\t#\t*")
# Prefix patterns for lines with a user id and an artist id, or an artist id and a name.
ID_PAIR_START = "^" + expand_int_placeholders(r"# #(?: |\z)")
ARTIST_START = "^" + expand_int_placeholders(r"#\t")


class MalformedInputError(ValueError):
    """Raised when a strict load encounters a fatal parse error."""


def _id_field(fields: Column, position: int, name: str) -> Column:
    return parse_int_field(fields, position).cast("bigint").alias(name)


def _split_line(separator: str) -> Column:
    return split(expr(f"trim(TRAILING '{separator}' FROM line)"), separator)


def _to_parse_errors(
    malformed_df: DataFrame, reason: Column, is_fatal: Column
) -> DataFrame:
    return malformed_df.select(
        "line_no", "line", reason.alias("reason"), is_fatal.alias("fatal")
    )


def parse_plays(lines: DataFrame) -> DataFrame:
    """Parse lines of exactly three integers into ``line_no, user_id, artist_id, play_count``."""
    fields = split("line", " ", 4)
    return lines.where(is_full_match(col("line"), PLAY_LINE)).select(
        "line_no",
        _id_field(fields, 0, "user_id"),
        _id_field(fields, 1, "artist_id"),
        parse_int_field(fields, 2).alias("play_count"),
    )


def play_faults(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_plays``. All errors are fatal."""
    reason = when(size(_split_line(" ")) != 3, "field_count").otherwise("not_integer")
    return _to_parse_errors(
        lines.where(~is_full_match(col("line"), PLAY_LINE)), reason, lit(True)
    )


def parse_id_pairs(lines: DataFrame) -> DataFrame:
    """Parse play lines that start with two integers into ``line_no, user_id, artist_id``."""
    fields = split("line", " ", 3)
    return lines.where(col("line").rlike(ID_PAIR_START)).select(
        "line_no", _id_field(fields, 0, "user_id"), _id_field(fields, 1, "artist_id")
    )


def id_pair_faults(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_id_pairs``. All errors are fatal."""
    reason = when(size(_split_line(" ")) < 2, "field_count").otherwise("not_integer")
    return _to_parse_errors(
        lines.where(~col("line").rlike(ID_PAIR_START)), reason, lit(True)
    )


def parse_artists(lines: DataFrame) -> DataFrame:
    """Parse ``line_no, artist_id, name``, where the name is the trimmed text after the first tab."""
    fields = split("line", "\t", 2)
    return lines.where(col("line").rlike(ARTIST_START)).select(
        "line_no",
        _id_field(fields, 0, "artist_id"),
        trim_blanks(get(fields, 1)).alias("name"),
    )


def artist_faults(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_artists``. None is fatal, as only a name is lost."""
    reason = when(col("line").contains("\t"), "not_integer").otherwise("field_count")
    return _to_parse_errors(
        lines.where(~col("line").rlike(ARTIST_START)), reason, lit(False)
    )


def parse_aliases(lines: DataFrame) -> DataFrame:
    """Parse lines of exactly two integers into ``line_no, bad_id, good_id``."""
    fields = split("line", "\t", 3)
    return lines.where(is_full_match(col("line"), ALIAS_LINE)).select(
        "line_no", _id_field(fields, 0, "bad_id"), _id_field(fields, 1, "good_id")
    )


def alias_faults(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_aliases``. An empty ``bad_id`` is common and not fatal."""
    fields = _split_line("\t")
    reason = (
        when(size(fields) != 2, "field_count")
        .when(get(fields, 0) == "", "empty_id")
        .otherwise("not_integer")
    )
    return _to_parse_errors(
        lines.where(~is_full_match(col("line"), ALIAS_LINE)),
        reason,
        reason != "empty_id",
    )


def raise_on_fatal_errors(errors_df: DataFrame, source: str) -> None:
    """Raise ``MalformedInputError`` for the first fatal error in ``errors_df``, if any."""
    first_error = (
        errors_df.where("fatal").select("line_no", "reason").orderBy("line_no").first()
    )
    if first_error:
        raise MalformedInputError(
            f"Line {first_error.line_no} of {source} is malformed: {first_error.reason}"
        )
