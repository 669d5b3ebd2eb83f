"""Splitting one CSV line into cells with Spark expressions.

Cells are separated by commas outside double quotes. A cell that starts with a quote runs to
its closing quote, with a doubled quote standing for one quote character; any text after the
closing quote is kept as it is, up to the next comma. A quote inside an unquoted cell is an
ordinary character. These are the rules of Python's csv reader in its default dialect.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# One cell per match, each taking the comma in front of it; a comma is put before the line so
# the first cell has one too. No match is ever empty, so none is skipped or added at the end.
# Possessive quantifiers keep the Java regex engine from backtracking on long cells.
_CELL = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def raw_cells(line: Column) -> Column:
    """ARRAY<STRING> of the cells of ``line`` as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)


def unquote(cell: Column) -> Column:
    """The value of one raw cell: quotes removed and doubled quotes made single."""
    inner = F.regexp_extract(cell, _QUOTED, 1)
    tail = F.regexp_extract(cell, _QUOTED, 2)
    return F.when(cell.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)) \
        .otherwise(cell)


def cells(line: Column) -> Column:
    """ARRAY<STRING> of cell values of one CSV line."""
    return F.transform(raw_cells(line), unquote)
