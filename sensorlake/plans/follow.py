"""Ingesting motion files that are still being written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..config import run_folder
from ..operators import motion_lines as ml
from ..sinks import runs, topics
from ..sinks.fs import is_dir
from ..sources.files import file_lengths, measured_lines

PROGRESS = schemas.struct(("path", schemas.S), ("run", schemas.I), ("lines", schemas.L), ("read_to", schemas.L))
MESSAGES = schemas.struct(("path", schemas.S), ("run", schemas.I), ("topic", schemas.S), ("payload", schemas.B))


def publish_completed_lines(spark: SparkSession, root: str, index: str) -> int:
    """Publish the records of all lines below ``root`` that were completed since the last run; returns the run's number.

    How far each file was read is kept with the messages and counts from the same moment on, so a run that
    stops half-way and is repeated publishes each line once. Only files that have grown are opened.
    """
    folders = tuple(f for f in ml.SENSOR_FOLDERS if is_dir(spark, f"{root}/{f}"))
    known = (runs.read(spark, index, "progress", PROGRESS).groupBy("path").agg(F.max("lines").alias("lines"), F.max("read_to").alias("read_to")))
    run = max(runs.last_run(spark, index), 0) + 1
    if not folders:
        runs.commit(spark, index, {"progress": spark.createDataFrame([], PROGRESS)}, run)
        return run
    files = ml.sensor_files(file_lengths(spark, root, folders)).select("path", "file", "length")
    states = files.join(known, "path", "left").na.fill(0, ["lines", "read_to"])
    grown = [r["file"] for r in states.where("length > read_to").select("file").collect()]  # names of files, as Spark's reader needs them
    if grown:
        lines, ends = measured_lines(spark, root, grown)
        done = states.join(ends, "path", "left").select(
            "path", F.greatest("lines", F.coalesce("complete_lines", F.lit(0))).alias("lines"), F.greatest("read_to", F.coalesce("complete_bytes", F.lit(0))).alias("read_to"))
        limits = states.select("path", F.col("lines").alias("after")).join(done.select("path", F.col("lines").alias("until")), "path")
        fresh = lines.join(limits, "path").where((F.col("line_no") > F.col("after")) & (F.col("line_no") <= F.col("until")))
        records = ml.classify(ml.sensor_files(fresh.select("path", "line_no", "value"))).where(F.col("line_kind") == ml.RECORD)
        messages = topics.as_messages(records, schemas.MOTION_TOPIC, schemas.MOTION_COLUMNS, keep=("path",))
    else:
        done, messages = states.select("path", "lines", "read_to"), spark.createDataFrame([], "path string, topic string, payload binary")
    number = F.lit(run).alias("run")
    runs.commit(spark, index, {"messages": messages.select("path", number, "topic", "payload"), "progress": done.select("path", number, "lines", "read_to")}, run)
    return run


def follow_motion_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish what was added to the motion files below ``root`` since the last run with this ``target``.

    Returns, for every file and run so far, the number of records published and the bytes read: up to and
    including the last line end, as a line without one may still be being written."""
    index = f"{target or run_folder(spark, 'follow_motion_files')}/followed"
    publish_completed_lines(spark, root, index)
    counts = runs.read(spark, index, "messages", MESSAGES).groupBy("path", "run").agg(F.count("*").alias("records"))
    return (runs.read(spark, index, "progress", PROGRESS).join(counts, ["path", "run"], "left")
            .select("path", "run", F.coalesce("records", F.lit(0)).alias("records"), "read_to"))


def published_messages(spark: SparkSession, target: str) -> DataFrame:
    """Topic and payload of all messages that runs with this ``target`` published."""
    return runs.read(spark, f"{target}/followed", "messages", MESSAGES).select("topic", "payload")
