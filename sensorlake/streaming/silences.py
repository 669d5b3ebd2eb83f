"""Devices that stop sending, found in the live motion feed.

The stream keeps no state. Each micro-batch adds, per device and minute, the first and the last arrival.
Arrivals within a minute are never a silence apart, so these rows tell every silence, however many messages a
device sends, and rows of different batches merge by minimum and maximum. A late message thus shortens,
splits or removes a silence that was reported before, and the order of batches doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import schemas
from ..config import run_folder
from ..operators import messages as msg
from ..plans.window_index import MERGE_EVERY
from ..sinks import runs
from ..sources.tables import stream_table
from .jobs import FILES_PER_BATCH, await_all, trigger

# The longest pause between two messages that is no silence; at least a minute, the unit of ``presence``.
PAUSE = "INTERVAL 60 SECONDS"
PRESENCE = schemas.struct(("msg_key", schemas.B), ("minute", schemas.TS), ("first", schemas.TS), ("last", schemas.TS))


def presence(messages: DataFrame) -> DataFrame:
    """First and last arrival per message key and minute. Messages without a key have rows too, as they tell the time."""
    return (messages.groupBy("msg_key", F.date_trunc("minute", "arrival_time").alias("minute"))
            .agg(F.min("arrival_time").alias("first"), F.max("arrival_time").alias("last")))


def merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("msg_key", "minute").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silences(parts: DataFrame) -> DataFrame:
    """Every silence of every device; one that still lasts at the latest arrival of all has no end."""
    now = parts.agg(F.max("last")).first()[0]
    follows = F.lead("first").over(Window.partitionBy("msg_key").orderBy("minute"))
    return (merged(parts.where(F.col("msg_key").isNotNull()))
            .select("msg_key", F.col("last").alias("silent_from"), follows.alias("silent_until"))
            .where(F.coalesce("silent_until", F.lit(now)) > F.col("silent_from") + F.expr(PAUSE)))


def read_silences(spark: SparkSession, index: str) -> DataFrame:
    """The silences as they stand after the batches so far."""
    return silences(runs.read(spark, index, "presence", PRESENCE))


def start_silent_devices(messages: DataFrame, root: str, live: bool = False):
    """Add the presence of devices in each micro-batch of motion messages; a repeated batch adds nothing."""
    index = f"{root}/silent_devices"

    def add(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        if runs.commit(spark, index, {"presence": presence(batch)}, number) and len(runs.folders(spark, index)) > MERGE_EVERY:
            runs.commit(spark, index, {"presence": merged(runs.read(spark, index, "presence", PRESENCE))}, number, whole=True)

    w = (msg.of_topic(messages, schemas.MOTION_TOPIC).select("msg_key", "arrival_time")
         .writeStream.option("checkpointLocation", f"{root}/_checkpoints/silent_devices").foreachBatch(add))
    return [trigger(w, live, "5 seconds").start()]


def stream_silent_devices(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Watch the motion feed for devices that send nothing for over a minute, with start and end of each silence."""
    root = target or run_folder(spark, "stream_silent_devices")
    await_all(*start_silent_devices(stream_table(spark, tables_dir, "keyed_messages", FILES_PER_BATCH), root))
    return read_silences(spark, f"{root}/silent_devices")
