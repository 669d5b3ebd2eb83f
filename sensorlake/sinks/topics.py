"""Publishing JSON messages to topics and relaying topics.

A topic target is either a Kafka cluster (``fmt='kafka'``; the connector must be on the
class path) or a folder of files partitioned by ``topic`` holding the message bytes in
``payload``. Both take the same frame: one ``topic`` and one ``payload`` per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..functions import json


def as_messages(records: DataFrame, topic: str, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One message per record: topic name and the record as a JSON object in UTF-8 bytes.
    Every column is written, NULLs as null, and non-ASCII text unescaped. ``keep`` names columns to carry along."""
    return records.select(*keep, F.lit(topic).alias("topic"),
                          F.encode(json.to_message(columns), "UTF-8").alias("payload"))


def write_topic(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
                mode: str = "append") -> None:
    """Write (topic, payload) rows to their topics."""
    if fmt == "kafka":
        (messages.select("topic", F.col("payload").alias("value")).write.format("kafka")
         .options(**(options or {})).save())
        return
    messages.write.mode(mode).format(fmt).options(**(options or {})).partitionBy("topic").save(target)


def read_topic_folder(spark: SparkSession, target: str, topic: str, fmt: str = "parquet") -> DataFrame:
    """Payloads published to ``topic`` in a topic folder.

    The folder is read as a whole, as only then does Spark leave out files of a stream's unfinished batches."""
    return (spark.read.format(fmt).schema("payload binary, topic string").load(target)
            .where(F.col("topic") == topic).select("topic", "payload"))


def relay(messages: DataFrame, routes: dict[str, str]) -> DataFrame:
    """Messages of the routed source topics with their target topic and untouched payload."""
    mapping = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])
    return (messages.where(F.col("topic").isin(*routes.keys()))
            .select(mapping[F.col("topic")].alias("topic"), F.col("part_no").alias("source_part_no"),
                    F.col("msg_offset").alias("source_offset"), "payload"))


# Source topic to target topic of the relay.
DEFAULT_ROUTES = {schemas.MOTION_TOPIC: schemas.MOTION_TOPIC, schemas.WEATHER_TOPIC: schemas.WEATHER_TOPIC}
