"""Ingestion jobs: raw motion text files and weather CSV files to JSON messages, and the
audits that account for every line."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F

from .. import schemas
from ..config import run_folder, written
from ..functions import numbers
from ..operators import messages as msg, motion_lines as ml, weather_csv as wc
from ..operators.csv_lines import join_quoted_lines
from ..operators.latest import latest_per_key
from ..sinks import tables as sink, topics
from ..sinks.fs import exists, is_dir
from ..sources.files import read_text_lines
from ..sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def motion_folder_lines(spark: SparkSession, root: str, numbered: bool = False) -> DataFrame:
    """Lines of the files in those of the four sensor folders that exist below ``root``."""
    folders = tuple(f for f in ml.SENSOR_FOLDERS if is_dir(spark, f"{root}/{f}"))
    return read_text_lines(spark, root, folders, numbered=numbered) if folders \
        else spark.createDataFrame([], schemas.LINES)


def weather_folder_lines(spark: SparkSession, root: str, folder: str = "aemet/") -> DataFrame:
    """Lines of the station CSV files in ``folder`` below ``root``."""
    return read_text_lines(spark, root, (folder,)) if is_dir(spark, f"{root}/{folder}") \
        else spark.createDataFrame([], schemas.LINES)


def _motion_lines(spark: SparkSession, tables_dir: str, numbered: bool = True) -> DataFrame:
    """Table ``motion_lines``, or the raw sensor files below ``tables_dir`` if there is no such table."""
    if exists(spark, table_path(tables_dir, "motion_lines")):
        return read_table(spark, tables_dir, "motion_lines")
    return motion_folder_lines(spark, tables_dir, numbered)


def _weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table ``weather_lines``, or the raw CSV files below ``tables_dir`` if there is no such table."""
    if exists(spark, table_path(tables_dir, "weather_lines")):
        return read_table(spark, tables_dir, "weather_lines")
    return weather_folder_lines(spark, tables_dir)


def _publish(records: DataFrame, topic: str, columns: list[str], target: str, fmt: str, options: dict | None) -> int:
    counted = Observation("published")
    messages = topics.as_messages(records, topic, columns).observe(counted, F.count(F.lit(1)).alias("n"))
    topics.write_topic(messages, target, fmt, options)
    return counted.get["n"]


def _capped(records: DataFrame, max_rows: int) -> DataFrame:
    """``max_rows`` of the records, or all if there are fewer, left in the partitions they come from.

    Unlike ``limit``, which sends them all through one task, this writes the records once, numbered
    by partition, and keeps of each partition what its predecessors leave of the cap.
    """
    # The lower 33 bits number the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = written(records.withColumn("__part", F.spark_partition_id()).withColumn("__place", place)
                   .where(F.col("__place") < max_rows), "capped")
    before = F.sum("n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    shares = (rows.groupBy("__part").agg(F.count(F.lit(1)).alias("n"))
              .select("__part", (max_rows - F.coalesce(before, F.lit(0))).alias("__share")))
    return rows.join(F.broadcast(shares), "__part").where(F.col("__place") < F.col("__share")).select(*records.columns)


# ---- motion -------------------------------------------------------------------------------

def publish_motion(records: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> int:
    """Publish one JSON message with all seven keys per record to topic smart; returns the
    number of messages published."""
    return _publish(records, schemas.MOTION_TOPIC, schemas.MOTION_COLUMNS, target, fmt, options)


def ingest_motion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the motion lines of the four sensor folders and publish them to topic smart.
    Returns the published messages decoded back into the seven typed columns."""
    target = run_folder(spark, "ingest_motion")
    published = publish_motion(ml.motion_records(_motion_lines(spark, tables_dir, numbered=False)), target)
    log.info("published %d motion messages to topic smart at %s", published, target)
    return msg.decode_motion(topics.read_topic_folder(spark, target, schemas.MOTION_TOPIC))


def _file_groups(spark: SparkSession, tables_dir: str) -> Iterator[DataFrame]:
    """The motion lines in groups of one file, two files, four files and so on."""
    table = exists(spark, table_path(tables_dir, "motion_lines"))
    files, size = sorted(_motion_lines(spark, tables_dir, numbered=False).inputFiles()), 1
    while files:
        group, files, size = files[:size], files[size:], size * 2
        yield spark.read.schema(schemas.LINES).parquet(*group) if table else read_text_lines(spark, tables_dir, numbered=False, files=group)


def capped_ingest_motion(spark: SparkSession, tables_dir: str, max_rows: int = 10000) -> DataFrame:
    """Motion ingestion that publishes at most ``max_rows`` validated records and then stops reading.

    Files are read in growing groups until the cap is reached, so the others are never opened, while a high
    cap still reads most files at once. All tasks that hold records within the cap publish their own.
    """
    target = run_folder(spark, "capped_ingest_motion")
    published = 0
    for lines in _file_groups(spark, tables_dir):
        published += publish_motion(_capped(ml.motion_records(lines), max_rows - published), target)
        if published >= max_rows:
            break
    log.info("published %d of at most %d motion messages to topic smart at %s", published, max_rows, target)
    if not published:
        return spark.createDataFrame([], schemas.MOTION)
    return msg.decode_motion(topics.read_topic_folder(spark, target, schemas.MOTION_TOPIC))


def motion_to_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write validated motion records, without the sensor tag, as a folder of JSON Lines."""
    target = f"{run_folder(spark, 'motion_to_jsonl')}/jsonl"
    cols = [c for c in schemas.MOTION_COLUMNS if c != "sensor"]
    (ml.motion_records(_motion_lines(spark, tables_dir, numbered=False)).select(*cols)
     .write.option("ignoreNullFields", "false").json(target))
    schema = schemas.struct(*[(f.name, f.dataType) for f in schemas.MOTION.fields if f.name != "sensor"])
    return spark.read.schema(schema).json(target)


def motion_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines of sensor files that the motion rules reject, with path and line."""
    lines = ml.classify(ml.sensor_files(_motion_lines(spark, tables_dir)))
    return lines.where(F.col("line_kind") == ml.REJECTED).select("path", "line_no", "value")


def motion_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor file: lines, blank lines, rejected lines and records."""
    lines = ml.classify(ml.sensor_files(_motion_lines(spark, tables_dir)))
    kind = F.col("line_kind")
    return lines.groupBy("path", "sensor").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == ml.BLANK).alias("blank_lines"),
        F.count_if(kind == ml.REJECTED).alias("rejected_lines"),
        F.count_if(kind == ml.RECORD).alias("records"),
    )


def motion_clock_regressions(spark: SparkSession, tables_dir: str, chunk_lines: int = 1 << 16) -> DataFrame:
    """Accepted motion records whose device clock ``ts`` is below that of the previous accepted
    record of the same file, in line order: clocks that ran backwards or reordered lines.

    The previous record is found per chunk of ``chunk_lines`` consecutive line numbers, and a
    small table of each chunk's last record carries the value across chunk borders, so one
    large file is never a single task.
    """
    lines = ml.classify(ml.sensor_files(_motion_lines(spark, tables_dir)))
    recs = (lines.where(F.col("line_kind") == ml.RECORD).select("path", "line_no", "ts")
            .withColumn("chunk", F.floor(F.col("line_no") / chunk_lines)))
    in_chunk = Window.partitionBy("path", "chunk").orderBy("line_no")
    local = recs.withColumn("prev_local", F.lag("ts").over(in_chunk))
    last = recs.groupBy("path", "chunk").agg(F.max_by("ts", "line_no").alias("last_ts"))
    before = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("carry", F.last("last_ts", ignorenulls=True).over(before)).drop("last_ts")
    prev = F.coalesce(F.col("prev_local"), F.col("carry"))
    return (local.join(carry, ["path", "chunk"], "left").withColumn("prev_ts", prev)
            .where(F.col("ts") < F.col("prev_ts"))
            .select("path", "line_no", "ts", "prev_ts", (F.col("prev_ts") - F.col("ts")).alias("back_ns")))


# ---- weather ------------------------------------------------------------------------------

def publish_weather(records: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> int:
    """Publish one JSON message per cleaned record to topic aemet; returns the count."""
    return _publish(records, schemas.WEATHER_TOPIC, schemas.WEATHER_COLUMNS, target, fmt, options)


def ingest_weather(spark: SparkSession, tables_dir: str, max_rows: int | None = None, spanning: bool = False) -> DataFrame:
    """Clean the weather CSV lines to the eleven whitelisted columns and publish them, or at most
    ``max_rows`` of them, to topic aemet. With ``spanning``, a quoted cell may run over several lines.
    Returns the published messages decoded back."""
    target = run_folder(spark, "ingest_weather")
    lines = _weather_lines(spark, tables_dir)
    records = wc.clean_weather(join_quoted_lines(lines) if spanning else lines)
    published = publish_weather(records if max_rows is None else _capped(records, max_rows), target)
    log.info("published %d weather messages to topic aemet at %s", published, target)
    return msg.decode_weather(topics.read_topic_folder(spark, target, schemas.WEATHER_TOPIC))


def weather_header_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV file and whitelisted column: the position of the header cell that supplies it
    (the last one with that name) and how many header cells carry that name."""
    pos = wc.header_positions(_weather_lines(spark, tables_dir))
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"pos_{n}").alias("position"),
                                 F.col(f"matches_{n}").cast("int").alias("matches"))
                        for n in wc.KEPT_COLUMNS])
    return pos.select("path", F.inline(entries))


def weather_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV file: header cells, kept columns, records, empty lines, short and long rows."""
    shapes = wc.line_shapes(_weather_lines(spark, tables_dir))
    record, cells, header = F.col("place") == "record", F.col("cells"), F.col("header_cells")

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return shapes.groupBy("path").agg(
        F.max("header_cells").cast("int").alias("header_cells"),
        F.max("kept_columns").cast("int").alias("kept_columns"),
        total(record).alias("records"),
        total(F.col("place") == "empty").alias("empty_lines"),
        total(record & (cells < header)).alias("short_rows"),
        total(record & (cells > header)).alias("long_rows"),
    )


def weather_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per whitelisted column: cleaned records and how many of them hold NULL there."""
    rec = wc.clean_weather(_weather_lines(spark, tables_dir))
    agg = rec.agg(F.count(F.lit(1)).alias("records"),
                  *[F.count_if(F.col(n).isNull()).alias(n) for n in wc.KEPT_COLUMNS])
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("nulls")) for n in wc.KEPT_COLUMNS])
    return agg.select("records", F.inline(entries)).select("column_name", "records", "nulls")


# Columns of the daily table in order, with the types of those that publishing discards.
_DAILY = {"tmin": "double", "horatmin": "string", "tmax": "double", "horatmax": "string", "horaracha": "string", "presmax": "double",
          "horapresmax": "string", "presmin": "double", "horapresmin": "string", "hrmax": "int", "horahrmax": "string", "hrmin": "int",
          "horahrmin": "string"}
DAILY_COLUMNS = ["indicativo", "fecha", "nombre", "provincia", "altitud", "tmed", "prec", "tmin", "horatmin", "tmax", "horatmax", "dir", "velmedia",
                 "racha", "horaracha", "sol", "presmax", "horapresmax", "presmin", "horapresmin", "hrmedia", "hrmax", "horahrmax", "hrmin", "horahrmin"]


def weather_daily_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One row per station and day with every column of the weather files, extremes, pressures and hours included.

    Quoted cells may run over several lines. Records without a station or a valid date go to ``set_aside``. Of several
    records of one day, the last one of the last file by name counts, whichever run brought it, so loading a file
    again into the same ``target`` changes nothing."""
    target = target or run_folder(spark, "weather_daily_table")
    records = wc.weather_records(join_quoted_lines(_weather_lines(spark, tables_dir)), ("fecha", *_DAILY))
    typed = {name: (numbers.weather_number if kind == "double" else numbers.weather_int)(F.col(name)) for name, kind in _DAILY.items() if kind != "string"}
    day = F.when(F.col("fecha").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("fecha").try_cast("date"))
    rows = written(records.withColumns(typed).withColumn("day", day), "weather_days")
    complete = F.col("indicativo").isNotNull() & F.col("day").isNotNull()
    rows.where(~complete).drop("day").write.mode("append").parquet(f"{target}/set_aside")
    days, key, order = f"{target}/days", ["indicativo", "fecha"], ["path", "line_no"]
    latest = latest_per_key(rows.where(complete).drop("fecha").withColumnRenamed("day", "fecha"), key, order)
    sink.upsert_batch(latest, days, sink.next_batch_id(spark, days), key, order)
    return sink.read_latest(spark, days, key, order).select(*DAILY_COLUMNS)
