"""Parsing, validation and type inference for the land-cover CSV, given as ``line_no, line``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tunegrove.functions.text import (
    BIGINT_PATTERN,
    DOUBLE_PATTERN,
    INT_PATTERN,
    is_full_match,
    expand_int_placeholders,
)
from tunegrove.session import create_small_table
from tunegrove.sources.schemas import (
    COVER_CLASSES,
    COVER_COLUMNS,
    COVER_TYPE,
    INDICATORS,
    MEASURES,
    WIDE_FEATURES,
)

# Regexes for any valid form of an indicator (0 or 1), a class label, and a complete line.
INDICATOR_PATTERN = r"(?>\+?0*1|[+-]?0+)"
CLASS_PATTERN = rf"\+?0*[{COVER_CLASSES[0]}-{COVER_CLASSES[-1]}]"
_INDICATORS_PATTERN = (
    f"(?:(?:[01],){{{len(INDICATORS)}}}|(?:{INDICATOR_PATTERN},){{{len(INDICATORS)}}})"
)
COVER_LINE_PATTERN = (
    expand_int_placeholders(f"(?:#,){{{len(MEASURES)}}}")
    + _INDICATORS_PATTERN
    + CLASS_PATTERN
)

# Numeric types from narrowest to widest, each with a regex for its values.
NUMERIC_TYPE_PATTERNS = {
    "int": INT_PATTERN,
    "bigint": BIGINT_PATTERN,
    "double": DOUBLE_PATTERN,
}


def parse_cover(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into ``line_no``, the 54 int features and a double ``cover_type``."""
    # Extract the label from the end of the line, so jobs that need no features skip the split.
    fields = lines.where(is_full_match(col("line"), COVER_LINE_PATTERN)).selectExpr(
        "line_no",
        "try_cast(split(line, ',') AS array<int>) AS fields",
        f"double(try_cast(substring_index(line, ',', -1) AS int)) AS {COVER_TYPE}",
    )
    features = [
        f"get(fields, {position}) AS {name}"
        for position, name in enumerate(WIDE_FEATURES)
    ]
    return fields.selectExpr("line_no", *features, COVER_TYPE)


def _get_field_error(value: Column, position: Column) -> Column:
    in_range = (
        when(position < len(MEASURES), True)
        .when(position < len(WIDE_FEATURES), is_full_match(value, INDICATOR_PATTERN))
        .otherwise(is_full_match(value, CLASS_PATTERN))
    )
    reason = (
        when(value == "", "empty")
        .when(~is_full_match(value, INT_PATTERN), "not_integer")
        .when(~in_range, "out_of_range")
    )
    name = get(lit(list(COVER_COLUMNS)), position)
    return struct(name.alias("column_name"), reason.alias("reason"))


def cover_faults(lines: DataFrame) -> DataFrame:
    """Return malformed lines with ``field_count`` and the column and reason of the first error."""
    fields = split("line", ",")
    errors = F.filter(
        transform(fields, _get_field_error), lambda field: field.reason.isNotNull()
    )
    malformed = lines.where(
        ~is_full_match(col("line"), COVER_LINE_PATTERN)
    ).withColumns(
        {
            "field_count": size(fields),
            "fault": when(size(fields) == len(COVER_COLUMNS), get(errors, 0)),
        }
    )
    reason = coalesce("fault.reason", lit("field_count")).alias("reason")
    return malformed.select(
        "line_no", "field_count", "fault.column_name", reason, "line"
    )


def infer_column_types(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type of each column from all lines with the expected field count.

    All-integer lines imply the same types, so they are collapsed into one row before the lines
    are exploded into fields.
    """
    line = col("line")
    all_ints = is_full_match(
        line, expand_int_placeholders(f"(?:#,){{{len(names) - 1}}}#")
    )
    normalized_line = when(all_ints, ",".join("0" * len(names))).otherwise(line)
    fields = split("line", ",")
    field_values = (
        lines.groupBy(normalized_line.alias("line"))
        .agg(count("*").alias("copies"))
        .select("copies", posexplode(when(size(fields) == len(names), fields)))
        .toDF("copies", "field_no", "value")
    )

    types = [*NUMERIC_TYPE_PATTERNS, "string"]
    type_rank = when(col("value") == "", None)
    for position, pattern in enumerate(NUMERIC_TYPE_PATTERNS.values()):
        type_rank = type_rank.when(is_full_match(col("value"), pattern), position)
    column_stats = (
        field_values.withColumn("width", type_rank.otherwise(types.index("string")))
        .groupBy("field_no")
        .agg(
            get(lit(types), F.max("width")).alias("widest"),
            F.sum(when(col("width").isNull(), col("copies"))).alias("empty"),
            F.sum(when(col("width") > 0, col("copies"))).alias("non_int"),
        )
    )
    columns = create_small_table(
        lines.sparkSession, enumerate(names), "field_no int, column_name string"
    )
    return columns.join(column_stats, "field_no", "left").select(
        "field_no",
        "column_name",
        coalesce("widest", lit("string")).alias("inferred_type"),
        zeroifnull("empty").alias("empty_values"),
        zeroifnull("non_int").alias("non_int_values"),
    )
