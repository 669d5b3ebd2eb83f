"""CSV records whose quoted cells run over several lines, put together without reading a file in one task.

Whether a line starts within a quoted cell depends on all lines before it. But a line can only do two things:
lead from outside such a cell to one of both states, and from inside to one of both. Runs of lines combine to the
same kind of step, so each chunk of a file is worked out on its own, and a row for each chunk tells where it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_INNER = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INNER}"[^,]*+|(?!")[^,]*+)'
# Lines that end within a quoted cell, if they start outside of one and if they start inside.
_OPENS = rf'(?s)^(?:{_CELL},)*+"{_INNER}$'
_STAYS = rf'(?s)^{_INNER}(?:"[^,]*+(?:,{_CELL})*+,"{_INNER})?$'


def _starts_inside(steps: DataFrame, by: list[str], order: str) -> DataFrame:
    """``steps`` (``opens``, ``stays``) with where each starts: ``fixed`` whatever came before the group, or else
    inside if ``turned`` and the group starts outside, or the other way round."""
    upto = Window.partitionBy(*by).orderBy(order)
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.when(F.col("opens") & ~F.col("stays"), 1).otherwise(0)
    turns = steps.withColumn("n", F.sum(turn).over(upto.rowsBetween(Window.unboundedPreceding, 0)))
    known = F.when(F.col("opens") == F.col("stays"), F.struct("opens", "n"))
    last, n = F.last(known, ignorenulls=True).over(before), F.coalesce(F.max("n").over(before), F.lit(0))
    return (turns.withColumns({"last": last, "so_far": n})
            .withColumn("fixed", F.col("last.opens") != ((F.col("so_far") - F.col("last.n")) % 2 == 1))
            .withColumn("turned", F.col("so_far") % 2 == 1).drop("n", "last", "so_far"))


def _end(start: Column) -> Column:
    """Whether a step ends inside, by where its group starts."""
    return F.when(F.coalesce("fixed", F.col("turned") != start), F.col("stays")).otherwise(F.col("opens"))


def join_quoted_lines(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Line table (path, line_no, value) in which each record is one row, at the number of its first line.

    The lines of a quoted cell are joined by LF. Only a quote that is the first character of a cell opens one,
    and a cell that is never closed runs to the end of its file. Files without such cells stay as they are.
    """
    quoted = F.col("value").contains('"')
    opening = lines.where(quoted & F.col("value").rlike(_OPENS)).select("path").distinct()
    some = (lines.join(opening, "path", "left_semi").select("path", "line_no", "value")
            .withColumn("chunk", F.floor(F.col("line_no") / chunk_lines))
            .withColumn("opens", quoted & F.col("value").rlike(_OPENS)).withColumn("stays", ~quoted | F.col("value").rlike(_STAYS)))
    some = _starts_inside(some, ["path", "chunk"], "line_no")
    ends = some.groupBy("path", "chunk").agg(*[F.max_by(_end(F.lit(start)), "line_no").alias(name) for name, start in (("opens", False), ("stays", True))])
    chunks = _starts_inside(ends, ["path"], "chunk").select("path", "chunk", F.coalesce("fixed", "turned").alias("inside"))
    placed = some.join(chunks, ["path", "chunk"]).withColumn("first", F.when(~F.coalesce("fixed", F.col("turned") != F.col("inside")), F.col("line_no")))
    # The first line of a record may lie in an earlier chunk.
    earlier = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("path", "chunk").agg(F.max("first").alias("latest"))
               .select("path", "chunk", F.max("latest").over(earlier).alias("carried")))
    so_far = F.max("first").over(Window.partitionBy("path", "chunk").orderBy("line_no"))
    records = (placed.withColumn("so_far", so_far).join(carried, ["path", "chunk"])
               .groupBy("path", F.coalesce("so_far", "carried").alias("line_no"))
               .agg(F.array_join(F.sort_array(F.collect_list(F.struct(F.col("line_no").alias("n"), "value")))["value"], "\n").alias("value")))
    return lines.join(opening, "path", "left_anti").select("path", "line_no", "value").unionByName(records)
