"""Strict numeric patterns and field parsing for delimited text.

Spark's casts accept padded values, which would let malformed lines through. Each line is therefore
validated against a single regular expression before it is split and cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, get, lit


def _digit_range_pattern(max_value: int) -> str:
    """Build a regex alternation that matches the integers from 0 to ``max_value``."""
    digits = str(max_value)
    shorter_pattern = f"[0-9]{{1,{len(digits) - 1}}}"
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([shorter_pattern, *same_length_patterns, digits])


def _signed_integer_pattern(bits: int) -> str:
    """Build a regex for an optionally signed ASCII integer that fits in ``bits`` bits.

    The group is atomic to prevent catastrophic backtracking. Leading zeros can match in several
    ways, so a line that fails at its end would otherwise retry every combination across its fields.
    """
    max_value = 2 ** (bits - 1) - 1
    return f"(?>(?:[+-]?0*(?:{_digit_range_pattern(max_value)})|-0*{max_value + 1})(?![0-9]))"


INT_PATTERN = _signed_integer_pattern(32)
BIGINT_PATTERN = _signed_integer_pattern(64)
DOUBLE_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# The space and every control character below it.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def expand_int_placeholders(template: str) -> str:
    """Build a regex in which each ``#`` in ``template`` matches ``INT_PATTERN``.

    Nearly all values are short, plain integers, so a much cheaper pattern is tried first.
    """
    return f"(?:{template.replace('#', '-?+[0-9]{1,9}+')}|{template.replace('#', INT_PATTERN)})"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that all of ``text`` matches. Unlike ``$``, this rejects a trailing line terminator."""
    return text.rlike(rf"^(?:{pattern})\z")


def parse_int_field(fields: Column, index: int) -> Column:
    """Return the field at ``index`` as an int, or null if it is missing or invalid."""
    return get(fields, index).try_cast("int")


def trim_blanks(text: Column) -> Column:
    """Trim spaces and control characters from both ends, preserving non-breaking spaces."""
    return btrim(text, lit(TRIM_CHARS))
