"""The whole feed in one run: raw folders to topics, topics to every result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..config import run_folder, written
from ..functions import json
from ..operators import messages as msg, motion_lines as ml, weather_csv as wc, windows
from ..sinks import tables as sink, topics
from .ingest import motion_folder_lines, weather_folder_lines
from .topics import documents, with_body
from .weather import stamp


def publish_folders(spark: SparkSession, root: str, target: str) -> None:
    """Publish the motion and weather files below ``root`` to topics smart and aemet in ``target``."""
    for records, topic, columns in (
            (ml.motion_records(motion_folder_lines(spark, root)), schemas.MOTION_TOPIC, schemas.MOTION_COLUMNS),
            (wc.clean_weather(weather_folder_lines(spark, root)), schemas.WEATHER_TOPIC, schemas.WEATHER_COLUMNS)):
        (topics.as_messages(records, topic, columns).drop("topic")
         .write.mode("append").parquet(f"{target}/topic={topic}"))


def replay(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the raw files below ``root``, fill the six result tables in ``target`` from the topics, and
    count the records that each table holds per source (the sensor, or the province of weather tables).

    Windows are of processing time. Tables fed by one topic must agree on every source.
    """
    target = target or run_folder(spark, "replay")
    publish_folders(spark, root, f"{target}/topics")
    smart = topics.read_topic_folder(spark, f"{target}/topics", schemas.MOTION_TOPIC)
    aemet = topics.read_topic_folder(spark, f"{target}/topics", schemas.WEATHER_TOPIC)
    # Written, so that the tables filled from them do not each decode the messages again.
    motion = windows.with_arrival_time(written(msg.decode_motion(smart), "replay_motion"))
    weather = windows.with_arrival_time(written(msg.decode_weather(aemet), "replay_weather"))

    motion.drop("arrival_time").write.mode("append").parquet(f"{target}/data")
    sink.upsert(windows.activity_counts(motion), f"{target}/activity_count", schemas.ACTIVITY_KEY)
    sink.upsert(windows.signal_stats(motion), f"{target}/signal_stats", schemas.SIGNAL_KEY)
    unplaced = smart.withColumn("part_no", F.lit(None).cast("int")).withColumn("msg_offset", F.lit(None).cast("long"))
    with_body(documents(unplaced)).write.mode("append").parquet(f"{target}/archive")
    stamp(weather.drop("arrival_time")).write.mode("append").parquet(f"{target}/aemet")
    windows.province_stats(weather).write.mode("append").parquet(f"{target}/aemet_stats_por_provincia")

    # Only documents without a body, such as those with NaN, are parsed again.
    parsed = json.first_object(F.col("doc").cast("binary"), json.string_fields(["sensor"]))["sensor"]
    archived = spark.read.parquet(f"{target}/archive").withColumn(
        "sensor", F.when(F.col("body").isNull(), parsed).otherwise(F.try_variant_get("body", "$.sensor", "string")))
    filled = {
        "data": (spark.read.parquet(f"{target}/data"), "sensor", F.lit(1)),
        "activity_count": (sink.read_latest(spark, f"{target}/activity_count", schemas.ACTIVITY_KEY), "sensor", F.col("cnt")),
        "signal_stats": (sink.read_latest(spark, f"{target}/signal_stats", schemas.SIGNAL_KEY), "sensor", F.col("sample_cnt")),
        "archive": (archived, "sensor", F.lit(1)),
        "aemet": (spark.read.parquet(f"{target}/aemet"), "provincia", F.lit(1)),
        "aemet_stats_por_provincia": (spark.read.parquet(f"{target}/aemet_stats_por_provincia"), "provincia",
                                      F.col("num_lecturas")),
    }
    counts = [rows.groupBy(F.lit(name).alias("target"), F.col(source).alias("source")).agg(F.sum(n).alias("records"))
              for name, (rows, source, n) in filled.items()]
    total = counts[0]
    for part in counts[1:]:
        total = total.unionByName(part)
    return total
