"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space as Python's str.strip() sees it: the Unicode White_Space characters plus the
# four information separators U+001C to U+001F.
# The trailing part only starts where a run of white space starts, so a long run inside a
# line is scanned once instead of once per position.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]++|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++$"

# Cell values that mean "no value" in the station files, compared in lower case.
NULL_SENTINELS = ("", "null", "none", "nan", "-", "varias")


_SPACE_CHAR = r"(?U)[\s\x1c-\x1f]"


def strip(col: Column) -> Column:
    """Remove white space at both ends (Spark's trim only removes spaces).

    Most values have none, so the end characters are looked at first and the full pattern
    runs only when one of them is white space.
    """
    ends = F.concat(F.substring(col, 1, 1), F.substring(col, -1, 1))
    return F.when(ends.rlike(_SPACE_CHAR), F.regexp_replace(col, _EDGE_SPACE, "")).otherwise(col)


# Runs of white space next to a comma or at an end; each run is looked at once, from its start.
_CELL_SPACE = r"(?U)(?<=,)[\s\x1c-\x1f]++|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++(?=,|\z)|^[\s\x1c-\x1f]++"


def strip_cells(line: Column) -> Column:
    """Remove white space at both ends of every cell of a comma-separated line."""
    return F.regexp_replace(line, _CELL_SPACE, "")


def clean_text(col: Column) -> Column:
    """Strip a cell and turn the null sentinels (any case) into NULL."""
    s = strip(col)
    return F.when(~F.lower(s).isin(*NULL_SENTINELS), s)
