"""Checks of what producers delivered: keys that changed partition, records lost or sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..operators import messages as msg, motion_lines as ml
from ..sources.tables import read_table


def split_keys(messages: DataFrame) -> DataFrame:
    """Message keys found in more than one partition, their home (the partition with most of their messages,
    the smallest of equals) and the producers of the messages elsewhere.

    Messages are counted per key, partition and producers before the partitions of a key are compared.
    """
    named = F.filter("headers", lambda h: (h["name"] == "producer") & h["value"].isNotNull())
    producers = F.coalesce(F.transform(named, lambda h: h["value"]), F.array().cast("array<string>"))
    places = (messages.where(F.col("msg_key").isNotNull())
              .groupBy("topic", "msg_key", "part_no", producers.alias("producers")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("topic", "msg_key", "part_no")
              .agg(F.sum("n").alias("n"), F.array_distinct(F.flatten(F.collect_list("producers"))).alias("producers")))
    keys = places.groupBy("topic", "msg_key").agg(
        F.sum("n").alias("messages"), F.array_sort(F.collect_list("part_no")).alias("partitions"),
        F.max(F.struct("n", (-F.col("part_no")).alias("rank"))).alias("home"),
        F.collect_list(F.struct("part_no", "producers")).alias("places")).where(F.size("partitions") > 1)
    keys = keys.withColumn("home_part_no", -F.col("home.rank"))
    stray = F.filter("places", lambda p: p["part_no"] != F.col("home_part_no"))
    return keys.select("topic", "msg_key", "messages", "partitions", "home_part_no",
                       (F.col("messages") - F.col("home.n")).alias("stray_messages"),
                       F.array_sort(F.array_distinct(F.flatten(F.transform(stray, lambda p: p["producers"]))))
                       .alias("stray_producers"))


def split_message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys spread over several partitions, where their order is lost, and who sent them astray."""
    return split_keys(read_table(spark, tables_dir, "keyed_messages"))


def differing_counts(in_files: DataFrame, in_topic: DataFrame) -> DataFrame:
    """Distinct motion records that the files and the topic hold a different number of times."""
    sides = (in_files.select(*schemas.MOTION_COLUMNS, F.lit(1).alias("f"), F.lit(0).alias("t"))
             .unionByName(in_topic.select(*schemas.MOTION_COLUMNS, F.lit(0).alias("f"), F.lit(1).alias("t"))))
    return (sides.groupBy(*schemas.MOTION_COLUMNS).agg(F.sum("f").alias("in_files"), F.sum("t").alias("in_topic"))
            .where(F.col("in_files") != F.col("in_topic")))


def reconcile_motion_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motion records lost or sent more than once between the raw files and topic smart."""
    sent = msg.of_topic(read_table(spark, tables_dir, "keyed_messages"), schemas.MOTION_TOPIC)
    return differing_counts(ml.motion_records(read_table(spark, tables_dir, "motion_lines")), msg.decode_motion(sent))
