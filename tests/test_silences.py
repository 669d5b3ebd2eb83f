from datetime import datetime, timedelta, timezone
from itertools import permutations

from sensorlake.config import run_folder
from sensorlake.sources.tables import stream_table
from sensorlake.streaming.silences import merged, presence, read_silences, silences, start_silent_devices

START = datetime(2026, 3, 2, 9, 0, tzinfo=timezone.utc)


def at(seconds):
    return START + timedelta(seconds=seconds)


def messages(spark, *rows):
    return spark.createDataFrame([(key, at(s)) for key, s in rows], "msg_key binary, arrival_time timestamp")


def found(df):
    def seconds(t):
        return None if t is None else (t.astimezone(timezone.utc) - START).total_seconds()
    return {(r.msg_key and bytes(r.msg_key), seconds(r.silent_from), seconds(r.silent_until)) for r in df.collect()}


def test_a_silence_is_longer_than_a_minute(spark):
    rows = messages(spark, (b"a", 0), (b"a", 60), (b"a", 120.000001), (b"", 0), (b"", 120), (None, 130))
    assert found(silences(presence(rows))) == {(b"a", 60.0, 120.000001), (b"", 0.0, 120.0)}


def test_messages_without_a_key_tell_the_time(spark):
    assert found(silences(presence(messages(spark, (b"a", 0), (None, 61))))) == {(b"a", 0.0, None)}
    assert found(silences(presence(messages(spark, (None, 0), (None, 500))))) == set()


def test_late_messages_split_and_remove_silences_in_any_order(spark):
    batches = [presence(messages(spark, *rows)) for rows in ([(b"a", 0), (b"a", 300)], [(b"a", 150)], [(b"a", 200), (b"a", 250)])]
    assert found(silences(batches[0])) == {(b"a", 0.0, 300.0)}
    assert found(silences(batches[0].union(batches[1]))) == {(b"a", 0.0, 150.0), (b"a", 150.0, 300.0)}
    for a, b, c in permutations(batches):
        assert found(silences(merged(a.union(b)).union(c))) == {(b"a", 0.0, 150.0)}


def test_stream_goes_on_after_a_stop(spark):
    root = run_folder(spark, "silences")

    def land(*rows):
        (messages(spark, *rows).selectExpr("'smart' AS topic", "0L AS part_no", "0L AS msg_offset", "arrival_time", "msg_key",
                                           "CAST(NULL AS ARRAY<STRUCT<name: STRING, value: STRING>>) AS headers", "CAST(NULL AS BINARY) AS payload")
         .coalesce(1).write.mode("append").parquet(f"{root}/keyed_messages.parquet"))

    def run():
        for query in start_silent_devices(stream_table(spark, root, "keyed_messages", 1), f"{root}/out"):
            query.awaitTermination()
        return found(read_silences(spark, f"{root}/out/silent_devices"))

    land((b"a", 0), (b"b", 0), (b"b", 100))
    assert run() == {(b"a", 0.0, None), (b"b", 0.0, 100.0)}
    land((b"a", 200), (b"b", 50))
    land((b"b", 150))
    assert run() == {(b"a", 0.0, 200.0)}
    assert run() == {(b"a", 0.0, 200.0)}
