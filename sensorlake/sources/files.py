"""Reading raw text and CSV files from a dataset folder into line tables.

The jobs work on line tables (path, line_no, value). These readers build such tables from
files: paths are relative to the dataset root and lines are numbered from 1 within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..config import written


def _with_path(df: DataFrame, root: str) -> DataFrame:
    """Add ``path``, that of ``file`` relative to ``root``."""
    base = F.lit("/" + root.split(":", 1)[-1].strip("/") + "/")
    return df.withColumn("base", base).withColumn("path", F.expr("substring(file, locate(base, file) + length(base))")).drop("base")


def _numbered(lines: DataFrame, extra: list) -> tuple[DataFrame, DataFrame]:
    """``lines`` with their number in their file as ``line_no``, and the blocks of the files with aggregates ``extra``.

    The line counts of the blocks before it give each line its number, so large files are read in many tasks."""
    lines = written(lines, "text_lines")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written(lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), *extra)
                     .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "text_blocks")
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return lines.join(blocks.select("file", "block", "first", "before"), ["file", "block"]).withColumn("line_no", number.cast("int")), blocks


def read_text_lines(spark: SparkSession, root: str, folders: tuple[str, ...] = ("",), name_glob: str = "*",
                    numbered: bool = True, files: list[str] | None = None) -> DataFrame:
    """Every line of every file below ``folders`` of ``root`` whose name matches ``name_glob``, as
    (path, line_no, value); ``files`` names the files themselves instead.

    LF, CR and CRLF each end a line, undecodable bytes become U+FFFD, and Spark skips names that
    start with '.' or '_'. Large files are read in many tasks. With ``numbered`` the lines are first
    copied to a shared folder with their place in their block of the file. Without it ``line_no`` is
    NULL, which suits the motion files, whose rules never look at line numbers.
    """
    root = root.rstrip("/")
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob)
             .text(files or [f"{root}/{folder}" for folder in folders])
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place"), F.make_valid_utf8("value").alias("value")))
    if not numbered:
        return _with_path(lines, root).select("path", F.lit(None).cast("int").alias("line_no"), "value")
    return _with_path(_numbered(lines, [])[0], root).select("path", "line_no", "value")


def file_lengths(spark: SparkSession, root: str, folders: tuple[str, ...]) -> DataFrame:
    """path, file (its full name) and length in bytes of every file below ``folders``; no file is opened."""
    root = root.rstrip("/")
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f"{root}/{folder}" for folder in folders])
             .select(F.col("_metadata.file_path").alias("file"), "length"))
    return _with_path(found, root).select("path", "file", "length")


def measured_lines(spark: SparkSession, root: str, files: list[str]) -> tuple[DataFrame, DataFrame]:
    """The lines of ``files`` (path, line_no, value), and how much of each is complete: path, complete_lines, complete_bytes.

    Only LF ends a line here. The last line of a file is complete if the file ends with one."""
    # Spark leaves out a byte-order mark, so the lines may be 3 bytes shorter than the file.
    lines = (spark.read.option("lineSep", "\n").text(files)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.col("_metadata.file_size").alias("length"), F.monotonically_increasing_id().alias("place"),
                     F.make_valid_utf8("value").alias("value"), (F.octet_length("value") + 1).alias("size")))
    lines, blocks = _numbered(lines, [F.sum("size").alias("bytes"), F.max("length").alias("length"), F.max_by("size", "place").alias("last")])
    ends = blocks.groupBy("file").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.max("length").alias("length"),
                                      F.max_by("last", "block").alias("last"))
    whole = (F.col("bytes") - F.col("length")).isin(0, -3)
    ends = ends.select("file", F.when(whole, F.col("n")).otherwise(F.col("n") - 1).alias("complete_lines"),
                       F.when(whole, F.col("length")).otherwise(F.col("length") - F.col("last") + 1).alias("complete_bytes"))
    root = root.rstrip("/")
    return _with_path(lines, root).select("path", "line_no", "value"), _with_path(ends, root).drop("file")
