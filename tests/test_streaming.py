"""Streams over landing folders equal the batch jobs, across micro-batches and restarts.

The broker records are invented for the test; files land one at a time and the query is
stopped and restarted between them.
"""

import json
import tempfile
from datetime import datetime, timedelta

from sensorlake import schemas
from sensorlake.operators import messages as msg, window_parts, windows
from sensorlake.plans import window_index
from sensorlake.sinks import tables as sink
from sensorlake.sources.tables import stream_table
from sensorlake.streaming import jobs

from .conftest import assert_same_rows

BASE = datetime(2026, 3, 2, 9, 0, 0)


def records(n, start):
    out = []
    for i in range(start, start + n):
        sensor = ["phone_accel", "watch_gyro", None][i % 3]
        body = {"sensor": sensor, "usid": 1600 + i % 4, "action": "AB"[i % 2], "ts": i, "x": i % 7 - 3.0,
                "y": 0.5 * (i % 5), "z": None if i % 11 == 0 else 1.0}
        payload = json.dumps(body).encode() if i % 13 else b"{broken"
        topic = "smart" if i % 17 else "aemet"
        if topic == "aemet":
            payload = json.dumps({"provincia": ["MADRID", None][i % 2], "tmed": 1.0 * i, "prec": None,
                                  "racha": 2.0}).encode()
        out.append((topic, i % 2, i, BASE + timedelta(seconds=7 * i), payload))
    return out


def land(spark, folder, rows, n):
    spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).coalesce(1).write.mode("append") \
        .parquet(f"{folder}/topic_messages.parquet")


def run(spark, landing, root, starter):
    src = stream_table(spark, landing, "topic_messages", max_files_per_trigger=1)
    for q in starter(src, root):
        q.awaitTermination()


def test_signal_stats_stream_restarts(spark):
    landing, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    first, second, third = records(40, 0), records(40, 40), records(40, 80)
    land(spark, landing, first, 0)
    land(spark, landing, second, 1)
    run(spark, landing, root, jobs.start_signal_stats)
    land(spark, landing, third, 2)
    run(spark, landing, root, jobs.start_signal_stats)
    run(spark, landing, root, jobs.start_signal_stats)
    streamed = window_index.read_index(spark, window_parts.SIGNAL, f"{root}/signal_stats")
    batch = windows.signal_stats(msg.motion_messages(spark.createDataFrame(first + second + third,
                                                                           schemas.TOPIC_MESSAGES)))
    assert_same_rows(streamed.collect(), batch.collect())


def test_province_and_raw_streams_restart(spark):
    landing, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    first, second = records(60, 0), records(60, 60)
    land(spark, landing, first, 0)
    run(spark, landing, root, jobs.start_province_stats)
    run(spark, landing, root, jobs.start_motion_raw)
    land(spark, landing, second, 1)
    run(spark, landing, root, jobs.start_province_stats)
    run(spark, landing, root, jobs.start_motion_raw)
    every = spark.createDataFrame(first + second, schemas.TOPIC_MESSAGES)
    prov = window_index.read_index(spark, window_parts.PROVINCE, f"{root}/aemet_stats_por_provincia")
    assert_same_rows(prov.collect(), windows.province_stats(msg.weather_messages(every)).collect())
    raw = msg.read_sorted(jobs.raw_rows(every), f"{root}/data")
    assert_same_rows(raw.collect(), msg.decode_motion(msg.of_topic(every, "smart")).collect())
    bad = msg.read_sorted(jobs.raw_rows(every), f"{root}/data", msg.MALFORMED)
    expected = msg.malformed(msg.of_topic(every, "smart")).select("topic", "part_no", "msg_offset", "payload")
    assert_same_rows(bad.collect(), expected.collect())


def test_run_all_streams_live_keeps_five_queries(spark, root):
    status = jobs.run_all_streams(spark, f"{root}/sf0.001", live=True)
    try:
        assert status.count() == 5
        for q in spark.streams.active:
            q.processAllAvailable()
            assert q.exception() is None
    finally:
        for q in spark.streams.active:
            q.stop()


def test_late_messages_never_replace_newer_station_readings(spark):
    def reading(offset, seconds, station, tmed):
        body = json.dumps({"indicativo": station, "tmed": tmed}).encode()
        return "aemet", 0, offset, BASE + timedelta(seconds=seconds), body

    landing, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    land(spark, landing, [reading(0, 50, "S", 1.0), reading(1, 60, "S", None), reading(2, 60, None, 9.0)], 0)
    run(spark, landing, root, jobs.start_station_latest)
    land(spark, landing, [reading(3, 10, "S", 3.0), reading(4, -9000, "T", 4.0)], 1)
    run(spark, landing, root, jobs.start_station_latest)
    latest = sink.read_latest(spark, f"{root}/stations", ["indicativo"], jobs.STATION_ORDER)
    assert {(r["indicativo"], r["tmed"], r["msg_offset"]) for r in latest.collect()} == {("S", None, 1), ("T", 4.0, 4)}


def test_registered_streams_go_on_where_they_stopped(spark):
    landing, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    everything = records(90, 0)
    for n in range(3):  # the second start finds a minute half full
        land(spark, landing, everything[30 * n:30 * n + 30], n)
        counts = jobs.stream_activity_counts(spark, landing, f"{root}/counts")
        raw = jobs.stream_motion_raw(spark, landing, f"{root}/raw")
        relayed = jobs.stream_relay_topics(spark, landing, f"{root}/relay")
        every = spark.createDataFrame(everything[:30 * n + 30], schemas.TOPIC_MESSAGES)
        assert_same_rows(counts.collect(), windows.activity_counts(msg.motion_messages(every)).collect())
        assert_same_rows(raw.collect(), msg.decode_motion(msg.of_topic(every, "smart")).collect())
        assert relayed.count() == 30 * n + 30
