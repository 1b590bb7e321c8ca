"""Guards and parsers for the text fields of tab-separated lines.

All of them are built-in Spark SQL expressions (regular expressions, casts and
datetime parsing), so they stay inside whole-stage code generation and never
call into Python. Each guard is a plain regular expression so that the same
rule can be stated in other SQL engines.

Blanks are ASCII spaces. Digits are ASCII digits only. Patterns are anchored at
the very end of the text, so a trailing line break is never taken for a blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, ASCII digits, outer blanks. Group 1 is the number.
INTEGER_TEXT = r"^ *([+-]?[0-9]+) *\z"

# Plain decimal text: optional sign, digits with at most one point, outer blanks.
PLAIN_DECIMAL = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"

# Plain decimal text whose value truncates toward zero to 0: the integer part is
# all zeros or absent. Checked on the text so that no digit is ever rounded.
ZERO_DECIMAL = r"^ *[+-]?(0+\.?[0-9]*|\.[0-9]+) *\z"

# Integer part of plain decimal text, sign kept: group 1 sign, group 2 digits.
DECIMAL_PARTS = r"^ *([+-]?)([0-9]*)"

# Numeric text read as a double: optional sign, then digits with at most one
# point or a point then digits, optional exponent; or optional sign and inf or
# infinity; or nan. Case is ignored and outer blanks are allowed.
NUMERIC_TEXT = r"(?i)^ *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan) *\z"

# Event times are written exactly as yyyy-MM-dd HH:mm:ss, in UTC.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def fields_of(value: Column | str, sep: str = "\t") -> Column:
    """Split a line on a literal separator, keeping empty and trailing fields."""
    return F.split(_col(value), _regex_literal(sep), -1)


def field(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position of a split line, NULL when the line is too short."""
    return F.get(_col(fields), position)


def field_count(value: Column | str, sep: str = "\t") -> Column:
    """Number of ``sep``-separated fields of a line (an empty line has one)."""
    v = _col(value)
    return F.length(v) - F.length(F.replace(v, F.lit(sep), F.lit(""))) + 1


def raw_field(value: Column | str, position: int, sep: str = "\t") -> Column:
    """Field at a 0-based position for a line known to be wide enough.

    Plain string scans with no guard, so the generated code stays small.
    """
    return F.substring_index(F.substring_index(_col(value), sep, position + 1), sep, -1)


def tab_field(value: Column | str, position: int, sep: str = "\t") -> Column:
    """Field at a 0-based position, read straight from the line text.

    No array is built, so the expression stays cheap when the optimizer
    repeats it in several predicates. NULL when the line is too short.
    """
    v = _col(value)
    piece = F.substring_index(F.substring_index(v, sep, position + 1), sep, -1)
    return F.when(field_count(v, sep) > position, piece)


def is_integer_text(text: Column) -> Column:
    """True when text is integer text of any length; NULL text is not."""
    return F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False))


def integer_value(text: Column) -> Column:
    """The 64-bit value of integer text; NULL for other text or on overflow.

    Once the guard has admitted only blanks, a sign and digits, Spark's cast
    reads the text exactly (it ignores the outer blanks).
    """
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def is_plain_decimal(text: Column) -> Column:
    """True when text is plain decimal text; NULL text is not."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def is_zero_decimal(text: Column) -> Column:
    """True when text is plain decimal text whose value truncates to 0."""
    return F.coalesce(text.rlike(ZERO_DECIMAL), F.lit(False))


def truncated_decimal(text: Column) -> Column:
    """Plain decimal text truncated toward zero as a bigint (NULL on overflow)."""
    sign = F.regexp_extract(text, DECIMAL_PARTS, 1)
    digits = F.regexp_extract(text, DECIMAL_PARTS, 2)
    whole = F.when(digits == "", F.lit("0")).otherwise(digits)
    return F.when(is_plain_decimal(text), F.concat(sign, whole).try_cast("bigint"))


def is_numeric_text(text: Column) -> Column:
    """True when text reads as a double under the numeric-text rule."""
    return F.coalesce(text.rlike(NUMERIC_TEXT), F.lit(False))


def numeric_value(text: Column, default: float = 0.0) -> Column:
    """Read numeric text as a double; any other text, NULL included, is ``default``.

    ``inf``, ``infinity`` and ``nan`` keep their special values (Spark's cast
    reads them in any case). The guard runs first because the cast alone would
    also accept forms such as ``1d``.
    """
    return F.when(is_numeric_text(text), text.try_cast("double")).otherwise(F.lit(default))


def utc_timestamp_of(text: Column) -> Column:
    """Timestamp of exact ``yyyy-MM-dd HH:mm:ss`` UTC text, NULL otherwise.

    The zone is part of the parsed text, so the result does not depend on the
    session time zone; impossible dates such as February 30 give NULL.
    """
    exact = F.coalesce(text.rlike(EVENT_TIME_PATTERN), F.lit(False))
    return F.when(exact, utc_timestamp_unchecked(text))


def utc_timestamp_unchecked(text: Column) -> Column:
    """Timestamp of text already known to have the exact event-time shape.

    The cast validates the calendar (February 30 and hour 24 give NULL) and
    the appended ``Z`` fixes the zone to UTC.
    """
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def utc_date_of(text: Column) -> Column:
    """UTC calendar date of exact event-time text (its first ten characters)."""
    return F.when(utc_timestamp_of(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_literal(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
