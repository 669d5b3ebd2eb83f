"""Strict number parsing for raw text and lenient coercion for decoded JSON values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .text import strip

INT_TEXT = r"^[-+]?[0-9]+$"
# A decimal number with optional exponent, or a named special value, as the motion lines allow.
FLOAT_TEXT = r"(?i)^[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf|infinity|nan)$"
# A whole-cell decimal with a dot, as the weather cleaner accepts once commas became dots.
DOTTED_FLOAT_TEXT = r"^[-+]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"
# The numeric prefix the weather cleaner falls back to.
NUMERIC_PREFIX = r"^[-+]?[0-9]*\.?[0-9]+"

def try_cast(col: Column, type_name: str) -> Column:
    """Cast that gives NULL instead of failing."""
    return col.try_cast(type_name)


def special_or_double(s: Column) -> Column:
    """Cast text to DOUBLE, reading nan and inf/infinity with any sign and case. The cast knows all of these but a nan with a sign."""
    return F.when(F.lower(s).isin("+nan", "-nan"), F.lit(float("nan"))).otherwise(try_cast(s, "double"))


def strict_int(s: Column) -> Column:
    """ASCII integer text within INT range, else NULL."""
    return F.when(s.rlike(INT_TEXT), try_cast(s, "int"))


def strict_bigint(s: Column) -> Column:
    """ASCII integer text within BIGINT range, else NULL."""
    return F.when(s.rlike(INT_TEXT), try_cast(s, "bigint"))


def strict_double(s: Column) -> Column:
    """Decimal text (5., .5, -1.2e-3) or nan/inf/infinity, else NULL."""
    return F.when(s.rlike(FLOAT_TEXT), special_or_double(s))


def dotted_number(s: Column) -> Column:
    """Weather cell whose commas are already dots, to DOUBLE.

    With a dot the whole cell must be a decimal; without one it must be an integer. Failing
    that the numeric prefix is taken, and with no prefix the value is NULL.
    """
    has_dot = s.contains(".")
    whole = (F.when(has_dot & s.rlike(DOTTED_FLOAT_TEXT), try_cast(s, "double"))
             .when(~has_dot & s.rlike(INT_TEXT), try_cast(s, "double")))
    prefix = F.regexp_extract(s, NUMERIC_PREFIX, 0)
    return F.coalesce(whole, F.when(prefix != "", try_cast(prefix, "double")))


def dotted_int(s: Column) -> Column:
    """As ``dotted_number`` for an INT column: a fraction truncates toward zero, and a value
    outside INT range is NULL."""
    exact = F.when(~s.contains(".") & s.rlike(INT_TEXT), try_cast(s, "int"))
    return F.coalesce(exact, try_cast(dotted_number(s), "int"))


def weather_number(cell: Column) -> Column:
    """Weather cell (already cleaned of sentinels) to DOUBLE; commas read as dots."""
    return dotted_number(F.replace(cell, F.lit(","), F.lit(".")))


def weather_int(cell: Column) -> Column:
    """Weather cell to INT, truncating a fraction toward zero; NULL outside INT range."""
    return dotted_int(F.replace(cell, F.lit(","), F.lit(".")))


def unquote_special(s: Column) -> Column:
    """Undo the quotes Spark adds when a JSON NaN or Infinity token is read as a string."""
    return F.when(s.startswith('"'), F.regexp_replace(s, r'^"(NaN|[-+]?Infinity)"$', "$1")).otherwise(s)


# The following take the text of a decoded JSON value, without the quotes above and stripped.

def json_int(t: Column) -> Column:
    """INT: integers, numeric strings, fractions truncated toward zero; anything that is not a decimal
    number (such as ``1.5d`` or ``0x10``) is NULL."""
    return (F.when(t.rlike(INT_TEXT), try_cast(t, "int"))
            .when(t.rlike(FLOAT_TEXT), try_cast(special_or_double(t), "int")))


def json_bigint(t: Column) -> Column:
    """BIGINT, exact for integers, fractions truncated toward zero."""
    return (F.when(t.rlike(INT_TEXT), try_cast(t, "bigint"))
            .when(t.rlike(FLOAT_TEXT), try_cast(special_or_double(t), "bigint")))


def json_double(t: Column) -> Column:
    """DOUBLE, NaN and infinities included."""
    return strict_double(t)
