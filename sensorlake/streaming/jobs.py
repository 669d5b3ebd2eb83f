"""Continuous jobs over the broker topics and the landing folders of raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..config import run_folder
from ..operators import messages as msg, motion_lines as ml, offsets, weather_csv as wc, window_parts as wp
from ..operators.latest import latest_per_key
from ..plans import window_index
from ..plans.topics import documents, with_body
from ..plans.weather import stamp
from ..sinks import runs, tables as sink, topics
from ..sources.tables import stream_table

# Every job takes a ``target`` folder for its results and checkpoints. Started again with the same folder, it
# goes on where it stopped; without one, each start is a run of its own.
#
# The window aggregates keep no state in the stream: each micro-batch adds its parts of windows to an index whose
# readers merge them. So a message counts in its window however late it comes, and nothing has to be evicted.

# New files that a micro-batch takes at most, so that a backlog is worked off in many batches.
FILES_PER_BATCH = 1000


def trigger(writer, live: bool, interval: str):
    return writer.trigger(processingTime=interval) if live else writer.trigger(availableNow=True)


def append_stream(df: DataFrame, path: str, checkpoint: str, live: bool = False, interval: str = "5 seconds",
                  partition_by: list[str] | None = None, name: str | None = None):
    """Start an exactly-once append of ``df`` into a Parquet folder."""
    w = df.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return trigger(w, live, interval).start()


def window_stream(messages: DataFrame, kind: wp.WindowKind, index: str, checkpoint: str, live: bool = False, interval: str = "5 seconds"):
    """Start a query that adds each micro-batch to a window index; a repeated batch adds nothing."""
    wanted = messages.where(F.col("topic") == kind.topic)
    w = (wanted.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, number: window_index.add_messages(batch, kind, index, run=number)))
    return trigger(w, live, interval).start()


def await_all(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "topic_messages", FILES_PER_BATCH)


# ---- jobs ---------------------------------------------------------------------------------

def raw_rows(messages: DataFrame) -> DataFrame:
    return msg.sort_out(msg.of_topic(messages, schemas.MOTION_TOPIC), msg.decode_motion)


def start_motion_raw(messages: DataFrame, root: str, live: bool = False):
    return [append_stream(raw_rows(messages), f"{root}/data", f"{root}/_checkpoints/data", live, partition_by=["kind"])]


def stream_motion_raw(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Decode topic smart continuously into the raw index ``data``, each message once."""
    root = target or run_folder(spark, "stream_motion_raw")
    src = _topic_stream(spark, tables_dir)
    await_all(*start_motion_raw(src, root))
    return msg.read_sorted(raw_rows(src), f"{root}/data")


def start_activity_counts(messages: DataFrame, root: str, live: bool = False):
    return [window_stream(messages, wp.ACTIVITY, f"{root}/activity_count", f"{root}/_checkpoints/activity_count", live)]


def stream_activity_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Count motion samples per sensor, action and minute continuously, upserted by key."""
    root = target or run_folder(spark, "stream_activity_counts")
    await_all(*start_activity_counts(_topic_stream(spark, tables_dir), root))
    return window_index.read_index(spark, wp.ACTIVITY, f"{root}/activity_count")


def start_signal_stats(messages: DataFrame, root: str, live: bool = False):
    return [window_stream(messages, wp.SIGNAL, f"{root}/signal_stats", f"{root}/_checkpoints/signal_stats", live)]


def stream_signal_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The ten signal measures per sensor, action and minute, continuously, exact distinct users."""
    root = target or run_folder(spark, "stream_signal_stats")
    await_all(*start_signal_stats(_topic_stream(spark, tables_dir), root))
    return window_index.read_index(spark, wp.SIGNAL, f"{root}/signal_stats")


def corrected_stats(spark: SparkSession, index: str, finished: bool = False) -> DataFrame:
    """Signal statistics by revision: 0 as published when the minute was over, 1 with the messages that came late.

    A minute is over once every broker partition has passed its end, or at once if the input has ``finished``."""
    parts = runs.read(spark, index, "parts", _late_parts(spark.createDataFrame([], schemas.TOPIC_MESSAGES).withColumn("late", F.lit(False))).schema)
    if not finished:
        passed = runs.read(spark, index, "progress", PROGRESS).groupBy("part_no").agg(F.max("latest").alias("latest")).agg(F.min("latest")).first()[0]
        parts = parts.where(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= F.lit(passed))
    late = parts.where("late").select(*schemas.SIGNAL_KEY).distinct()
    corrected = parts.alias("p").join(late.alias("l"), [F.col(f"p.{k}").eqNullSafe(F.col(f"l.{k}")) for k in schemas.SIGNAL_KEY], "left_semi")
    both = [wp.signal_rows(rows.drop("late")).withColumn("revision", F.lit(number))
            for number, rows in enumerate((parts.where("not late"), corrected))]
    return both[0].unionByName(both[1]).select(*schemas.SIGNAL_KEY, "revision", *schemas.SIGNAL_MEASURES)


PROGRESS = schemas.struct(("part_no", schemas.I), ("latest", schemas.TS))


def _late_parts(messages: DataFrame) -> DataFrame:
    motion = msg.decode_motion(messages, keep=("arrival_time", "late"))
    return wp.motion_parts(motion, [F.col("sensor"), F.col("action"), F.date_trunc("minute", "arrival_time").alias("window_start"), F.col("late")])


def start_corrected_stats(messages: DataFrame, root: str, live: bool = False):
    """Add each micro-batch's parts of windows, late messages apart, and how far each partition has got.

    A message is late if its partition had passed the end of its minute before it came."""
    index = f"{root}/corrected_stats"

    def add(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # One row for each broker partition.
        known = (runs.read(spark, index, "progress", PROGRESS).groupBy(F.col("part_no").alias("known_part"))
                 .agg(F.max("latest").alias("known")))
        placed = offsets.with_latest_before(batch).join(F.broadcast(known), F.col("part_no") == F.col("known_part"), "left")
        end = F.date_trunc("minute", "arrival_time") + F.expr("INTERVAL 1 MINUTE")
        late = F.coalesce(F.greatest("latest_before", "known") >= end, F.lit(False))
        progress = batch.groupBy("part_no").agg(F.max("arrival_time").alias("latest"))
        runs.commit(spark, index, {"parts": _late_parts(placed.withColumn("late", late)), "progress": progress}, number)

    w = (msg.of_topic(messages, schemas.MOTION_TOPIC).writeStream.option("checkpointLocation", f"{root}/_checkpoints/corrected_stats")
         .foreachBatch(add))
    return [trigger(w, live, "5 seconds").start()]


def stream_corrected_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish each minute's signal statistics once it is over, and a corrected row if late messages follow."""
    root = target or run_folder(spark, "stream_corrected_stats")
    await_all(*start_corrected_stats(_topic_stream(spark, tables_dir), root))
    return corrected_stats(spark, f"{root}/corrected_stats", finished=True)


def stamped_rows(messages: DataFrame) -> DataFrame:
    return stamp(msg.sort_out(msg.of_topic(messages, schemas.WEATHER_TOPIC), msg.decode_weather))


def start_weather_stamped(messages: DataFrame, root: str, live: bool = False):
    return [append_stream(stamped_rows(messages), f"{root}/aemet", f"{root}/_checkpoints/aemet", live,
                          partition_by=["kind"])]


def stream_weather_stamped(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Decode topic aemet continuously, stamp each row with its batch's processing time."""
    root = target or run_folder(spark, "stream_weather_stamped")
    src = _topic_stream(spark, tables_dir)
    await_all(*start_weather_stamped(src, root))
    return msg.read_sorted(stamped_rows(src), f"{root}/aemet")


def start_province_stats(messages: DataFrame, root: str, live: bool = False):
    return [window_stream(messages, wp.PROVINCE, f"{root}/aemet_stats_por_provincia", f"{root}/_checkpoints/aemet_stats_por_provincia", live)]


def stream_province_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Province summaries per minute, one row per (provincia, window_end) however often the
    job is restarted."""
    root = target or run_folder(spark, "stream_province_stats")
    await_all(*start_province_stats(_topic_stream(spark, tables_dir), root))
    return window_index.read_index(spark, wp.PROVINCE, f"{root}/aemet_stats_por_provincia")


def stream_archive_documents(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Archive smart messages continuously as schemaless documents, each exactly once."""
    root = target or run_folder(spark, "stream_archive_documents")
    src = _topic_stream(spark, tables_dir)
    smart = msg.of_topic(src, schemas.MOTION_TOPIC)
    await_all(append_stream(with_body(documents(src)), f"{root}/documents", f"{root}/_checkpoints/documents"),
           append_stream(msg.malformed(smart).select("topic", "part_no", "msg_offset", "payload"),
                         f"{root}/undecodable", f"{root}/_checkpoints/undecodable"))
    return spark.read.parquet(f"{root}/documents").select("part_no", "msg_offset", "doc", "keys")


def stream_relay_topics(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Relay smart and aemet continuously to same-named targets, payload untouched."""
    root = target or run_folder(spark, "stream_relay_topics")
    relayed = topics.relay(_topic_stream(spark, tables_dir), topics.DEFAULT_ROUTES)
    await_all(append_stream(relayed, f"{root}/topics", f"{root}/_checkpoints/topics", partition_by=["topic"]))
    return spark.read.parquet(f"{root}/topics").select("topic", "source_part_no", "source_offset", "payload")


STATION_ORDER = ["arrival_time", "part_no", "msg_offset"]


def start_station_latest(messages: DataFrame, root: str, live: bool = False):
    """Upsert each micro-batch's newest message per station. The log is read by message time, not by
    batch, so neither a late message nor a repeated batch replaces a newer reading."""
    aemet = msg.decode_weather(msg.of_topic(messages, schemas.WEATHER_TOPIC), keep=tuple(STATION_ORDER)) \
        .where(F.col("indicativo").isNotNull())

    def upsert_newest(batch: DataFrame, batch_id: int) -> None:
        sink.upsert_batch(latest_per_key(batch, ["indicativo"], STATION_ORDER), f"{root}/stations", batch_id,
                          ["indicativo"], STATION_ORDER)

    w = aemet.writeStream.option("checkpointLocation", f"{root}/_checkpoints/stations").foreachBatch(upsert_newest)
    return [trigger(w, live, "5 seconds").start()]


def stream_station_latest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep the current reading of every weather station while messages stream in."""
    root = target or run_folder(spark, "stream_station_latest")
    await_all(*start_station_latest(_topic_stream(spark, tables_dir), root))
    return sink.read_latest(spark, f"{root}/stations", ["indicativo"], STATION_ORDER) \
        .select(*schemas.WEATHER_COLUMNS, "arrival_time")


def stream_ingest_motion(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Validate motion lines as their files land and publish them to topic smart."""
    root = target or run_folder(spark, "stream_ingest_motion")
    lines = stream_table(spark, tables_dir, "motion_lines", FILES_PER_BATCH)
    out = topics.as_messages(ml.motion_records(lines), schemas.MOTION_TOPIC, schemas.MOTION_COLUMNS)
    await_all(append_stream(out, f"{root}/topics", f"{root}/_checkpoints/topics", partition_by=["topic"]))
    return msg.decode_motion(topics.read_topic_folder(spark, f"{root}/topics", schemas.MOTION_TOPIC))


def start_ingest_weather(lines: DataFrame, root: str, live: bool = False):
    out = topics.as_messages(wc.streamed_records(lines), schemas.WEATHER_TOPIC, schemas.WEATHER_COLUMNS)
    return [append_stream(out, f"{root}/topics", f"{root}/_checkpoints/topics", live, partition_by=["topic"])]


def stream_ingest_weather(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Clean weather CSV lines as their files land and publish the records to topic aemet."""
    root = target or run_folder(spark, "stream_ingest_weather")
    await_all(*start_ingest_weather(stream_table(spark, tables_dir, "weather_lines", FILES_PER_BATCH), root))
    return msg.decode_weather(topics.read_topic_folder(spark, f"{root}/topics", schemas.WEATHER_TOPIC))


def run_all_streams(spark: SparkSession, tables_dir: str, live: bool = False, target: str | None = None) -> DataFrame:
    """Start the five continuous queries together over the topic stream, each with its own
    checkpoint: raw motion, activity counts, signal statistics, stamped weather and province
    summaries. With ``live`` they keep running on a processing-time trigger; otherwise they
    process what is available and stop. Returns the row count of every target."""
    root = target or run_folder(spark, "run_all_streams")
    src = _topic_stream(spark, tables_dir)
    queries = (start_motion_raw(src, f"{root}/motion_raw", live)
               + start_activity_counts(src, f"{root}/activity_counts", live)
               + start_signal_stats(src, f"{root}/signal_stats", live)
               + start_weather_stamped(src, f"{root}/weather_stamped", live)
               + start_province_stats(src, f"{root}/province_stats", live))
    if live:
        return spark.createDataFrame([(q.name or q.id, q.status["message"]) for q in queries],
                                     "query string, status string")
    await_all(*queries)
    targets = {
        "data": msg.read_sorted(raw_rows(src), f"{root}/motion_raw/data"),
        "activity_count": window_index.read_index(spark, wp.ACTIVITY, f"{root}/activity_counts/activity_count"),
        "signal_stats": window_index.read_index(spark, wp.SIGNAL, f"{root}/signal_stats/signal_stats"),
        "aemet": msg.read_sorted(stamped_rows(src), f"{root}/weather_stamped/aemet"),
        "aemet_stats_por_provincia": window_index.read_index(spark, wp.PROVINCE, f"{root}/province_stats/aemet_stats_por_provincia"),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("target"), "rows")
              for name, df in targets.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
