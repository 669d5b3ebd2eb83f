"""Cleaning raw weather-station CSV files held as line tables.

Line 1 of each path is its header; later non-empty lines are records. Header names lose a
leading byte-order mark, are stripped and lower-cased, and three text and eight numeric
columns are kept; when two header cells give one name the later cell wins. A kept column the
header lacks, or a cell a short row lacks, is NULL, and extra cells are ignored. Each cell is
stripped and the null sentinels become NULL; numeric cells go through ``weather_number``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .. import schemas
from ..config import written
from ..functions import csv, numbers, text

KEPT_COLUMNS = schemas.WEATHER_COLUMNS


def _pos_col(name: str) -> str:
    return f"pos_{name}"


def header_names(lines: DataFrame) -> DataFrame:
    """(path, names): the normalised header names of every file, in header order."""
    header = lines.where(F.col("line_no") == 1)
    names = F.transform(csv.cells(F.regexp_replace("value", "^\ufeff", "")),
                        lambda c: F.lower(text.strip(c)))
    return header.select("path", names.alias("names"))


def header_positions(lines: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per file: ``header_cells``, the 1-based position of the last header cell of each
    kept column (NULL when absent), its number of ``matches``, and ``kept_columns``. ``also`` names
    further columns to find; they don't count as kept."""
    h = header_names(lines)
    cols = [F.col("path"), F.size("names").alias("header_cells")]
    for name in [*KEPT_COLUMNS, *also]:
        from_end = F.array_position(F.reverse(F.col("names")), F.lit(name))
        cols.append(F.when(from_end > 0, F.size("names") - from_end + 1).cast("int").alias(_pos_col(name)))
        cols.append(F.size(F.filter("names", lambda n: n == F.lit(name))).alias(f"matches_{name}"))
    kept = F.size(F.array_distinct(F.filter("names", lambda n: n.isin(*KEPT_COLUMNS))))
    cols.append(kept.alias("kept_columns"))
    return h.select(*cols)


def weather_records(lines: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned weather records, one per non-empty record line of a file whose header keeps at
    least one column. Carries ``path`` and ``line_no`` besides the eleven typed columns, and the
    columns named in ``also`` as cleaned text.

    The per-file header table is written first, so that the join is planned with its real size and
    the lines are not shuffled to meet a small table.
    """
    positions = written(header_positions(lines, also).where(F.col("kept_columns") > 0)
                        .select("path", *[_pos_col(n) for n in (*KEPT_COLUMNS, *also)]), "weather_headers")
    records = lines.where((F.col("line_no") > 1) & (F.col("value") != ""))
    return clean_cells(records.join(positions, "path", "inner"), also)


def clean_cells(records: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned values of record lines that carry the position of every wanted column in their file."""
    names = [*KEPT_COLUMNS, *also]
    as_text = [*schemas.WEATHER_TEXT, *also]
    # Only the kept cells are unquoted and cleaned, each once, in its own projection.
    raw = records.withColumn("_cells", csv.raw_cells(F.col("value"))).select("path", "line_no", *[
        F.get(F.col("_cells"), F.col(_pos_col(n)) - 1).alias(n) for n in names])
    picked = raw.select("path", "line_no", *[text.clean_text(csv.unquote(F.col(n))).alias(n) for n in names])
    dotted = picked.select("path", "line_no", *[
        (F.col(n) if n in as_text else F.replace(F.col(n), F.lit(","), F.lit("."))).alias(n)
        for n in names])
    out = [F.col("path"), F.col("line_no")]
    for name in names:
        if name in as_text:
            out.append(F.col(name))
        elif name in schemas.WEATHER_INT:
            out.append(numbers.dotted_int(F.col(name)).alias(name))
        else:
            out.append(numbers.dotted_number(F.col(name)).alias(name))
    return dotted.select(*out)


def clean_weather(lines: DataFrame) -> DataFrame:
    """The eleven typed weather columns of every record (repeats and all-NULL rows kept)."""
    return weather_records(lines).select(*KEPT_COLUMNS)


def line_shapes(lines: DataFrame) -> DataFrame:
    """Lines counted per file and shape: (path, place, cells, n, header_cells, kept_columns), where place
    is header, empty or record and ``cells`` is NULL but for records. Only counts are joined with the headers."""
    place = F.when(F.col("line_no") == 1, "header").when(F.col("value") == "", "empty").otherwise("record")
    counts = (lines.select("path", place.alias("place"), "value")
              .groupBy("path", "place", F.when(F.col("place") == "record", F.size(csv.raw_cells(F.col("value")))).alias("cells"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.join(header_positions(lines).select("path", "header_cells", "kept_columns"), "path", "left")


# The lines of a file are dealt over this many groups, each of which keeps the file's header, so that no task
# gets all lines of a large file. Neighbouring lines stay together, as small files then fill one group.
FILE_PARTS = 16
LINES_TOGETHER = 1000
_STREAMED = "path string, line_no int, value string, places array<int>"


def _meet_header(key, batches, state):
    """Give the lines of one group the places that their file's header names; they wait until it has come."""
    places, held = map(json.loads, state.get) if state.exists else (None, [])
    known, waiting = places is not None, [pd.DataFrame(held, columns=["line_no", "value"])]
    for lines in batches:
        header = lines["line_no"] == 1
        if places is None and header.any():
            places = [None if p is None or p != p else int(p) for p in lines.loc[header, "places"].iloc[0]]
        waiting.append(lines.loc[~header, ["line_no", "value"]])
        if places is None:
            continue
        for rows in waiting:
            if places and len(rows):
                yield pd.DataFrame({"path": key[0], "line_no": rows["line_no"], "value": rows["value"], "places": [places] * len(rows)})
        waiting = []
    if places is None:
        state.update(("null", pd.concat(waiting).to_json(orient="values")))
    elif not known:
        state.update((json.dumps(places), "[]"))


def streamed_records(lines: DataFrame) -> DataFrame:
    """``weather_records`` of a stream of lines, whichever of a file's lines come first.

    The stream's state holds, for each file, where its header puts the kept columns, and the records that came
    before it. So a micro-batch costs what its own lines cost, however many there were before."""
    found = header_positions(lines)
    places = F.when(F.col("kept_columns") > 0, F.array(*[_pos_col(n) for n in KEPT_COLUMNS])).otherwise(F.array().cast("array<int>"))
    headers = found.select("path", F.explode(F.sequence(F.lit(0), F.lit(FILE_PARTS - 1))).alias("part"),
                           F.lit(1).alias("line_no"), F.lit(None).cast("string").alias("value"), places.alias("places"))
    records = lines.where((F.col("line_no") > 1) & (F.col("value") != "")).select(
        "path", F.pmod(F.floor(F.col("line_no") / LINES_TOGETHER), F.lit(FILE_PARTS)).cast("int").alias("part"),
        "line_no", "value", F.lit(None).cast("array<int>").alias("places"))
    met = headers.unionByName(records).groupBy("path", "part").applyInPandasWithState(
        _meet_header, _STREAMED, "places string, waiting string", "append", "NoTimeout")
    return clean_cells(met.select("path", "line_no", "value", *[F.col("places")[i].alias(_pos_col(n)) for i, n in enumerate(KEPT_COLUMNS)]))
