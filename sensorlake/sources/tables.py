"""Reading the feed tables stored as Parquet under one folder, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..sinks.fs import is_dir

TABLE_SCHEMAS = {
    "motion_lines": schemas.LINES,
    "weather_lines": schemas.LINES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "keyed_messages": schemas.KEYED_MESSAGES,
    "stat_writes": schemas.STAT_WRITES,
    "consumer_offsets": schemas.CONSUMER_OFFSETS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of ``<tables_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table: every Parquet file of that name landing in ``tables_dir``.

    The stream source watches the folder and picks up ``<name>.parquet`` files, or files under a
    ``<name>.parquet`` folder, as they appear; the checkpoint of the query records which files
    were processed.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_dir(spark, path):
        return reader.parquet(path)
    # A single file cannot be a stream source by itself; watch its folder for that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def read_topic(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
               options: dict | None = None, streaming: bool = False) -> DataFrame:
    """Broker records as (topic, part_no, msg_offset, arrival_time, payload).

    ``fmt='kafka'`` reads a Kafka cluster (the connector must be on the class path; options
    such as ``kafka.bootstrap.servers`` and ``subscribe`` pass through, and the stream starts
    at the earliest offset). Any other format reads files holding those five columns.
    """
    options = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        raw = reader.format("kafka").options(**options).load()
        return raw.selectExpr("topic", "partition AS part_no", "offset AS msg_offset",
                              "timestamp AS arrival_time", "value AS payload")
    return reader.format(fmt).schema(schemas.TOPIC_MESSAGES).options(**options).load(path)
