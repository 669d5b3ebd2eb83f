"""Jobs on small tables whose results can be worked out by hand. All rows are made up for the tests."""

import json
from datetime import datetime

import pytest

from sensorlake import schemas
from sensorlake.plans import delivery, index, ingest, motion, weather

from .conftest import assert_same_rows


def at(clock: str) -> datetime:
    return datetime.fromisoformat(f"2026-03-02T{clock}")


def body(**fields) -> bytes:
    return json.dumps(fields, ensure_ascii=False).encode()


STILL = body(sensor="a", usid=1, action="A", ts=2, x=0, y=0, z=2, battery=7)
MESSAGES = [
    ("smart", 0, 0, at("09:59:10"), body(sensor="a", usid=1, action="A", ts=1, x=3, y=4, z=0)),
    ("smart", 0, 1, at("10:00:10"), STILL),
    ("smart", 1, 5, at("10:00:50"), STILL),
    ("smart", 1, 9, at("10:30:00"), body(sensor="a")),
    ("smart", 1, 10, at("10:31:00"), b"{broken"),
    ("aemet", 0, 0, at("10:00:00"), body(provincia="ÁVILA", tmed=1)),
    ("aemet", 0, 3, at("10:00:30"), body(provincia=" Avila ")),
    ("aemet", 0, 4, at("10:01:30"), body(provincia="LUGO")),
    ("other", 0, 0, at("10:00:00"), b""),
]
OFFSETS = [
    ("rewound", "smart", 0, 1, at("11:00:00")), ("rewound", "smart", 0, 0, at("11:05:00")),
    ("tied", "smart", 1, 9, at("11:00:00")), ("tied", "smart", 1, 6, at("11:00:00")),
    ("ahead", "aemet", 0, 100, at("11:00:00")),
]


def write(number, batch, written, action, window, samples):
    return (number, batch, at(written), "a", action, at(window), *[1.0] * 8, 1, samples)


WRITES = [
    write(1, 1, "12:00:00", "A", "09:00:00", 1), write(2, 2, "12:01:00", "A", "09:00:00", 2),
    write(3, 2, "12:01:00", "A", "10:00:00", 99), write(4, 2, "12:01:00", None, "10:05:00", 7),
    write(5, 5, "12:00:00", "late", "08:00:00", 5), write(6, 4, "12:05:00", "late", "08:00:00", 4),
    write(7, 5, "12:00:00", "same", "08:00:00", 3), write(8, 4, "12:05:00", "same", "08:00:00", 3),
]
WALK = "1600,A,1,0.5,1,2;"
MOTION = [("raw/phone/accel/f.txt", n, line) for n, line in enumerate([WALK, WALK, "", ";", "1600,A,1"], 1)] + [("elsewhere/f.txt", 1, WALK)]
WEATHER = [("aemet/f.csv", n, line) for n, line in enumerate(["﻿Indicativo, tmed ,TMED,foo", 'S1,"1,5",2', "", "S2,-,3,x,y"], 1)]


def keyed(offset, usid):
    return "smart", 0, offset, at("10:00:00"), None, None, body(sensor="phone_accel", usid=usid, action="A", ts=1, x=0.5, y=1, z=2)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in [
            ("topic_messages", MESSAGES, schemas.TOPIC_MESSAGES), ("consumer_offsets", OFFSETS, schemas.CONSUMER_OFFSETS),
            ("stat_writes", WRITES, schemas.STAT_WRITES), ("motion_lines", MOTION, schemas.LINES), ("weather_lines", WEATHER, schemas.LINES),
            ("keyed_messages", [keyed(0, 1600), keyed(1, 1601)], schemas.KEYED_MESSAGES)]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_windows_that_end_later_are_not_closed(spark, tables):
    assert_same_rows(motion.closed_windows(spark, tables).collect(), [
        ("a", "A", 5.0, 7 / 3, *[0.0] * 6, 1, 1, at("09:59:00")), ("a", "A", 2.0, 2 / 3, *[0.0] * 6, 1, 2, at("10:00:00"))])


def test_backfill_replaces_one_hour(spark, tables):
    rows = motion.backfill_signal_stats(spark, tables).select("action", "window_start", "sample_cnt").collect()
    assert_same_rows(rows, [("A", at("09:00:00"), 2), ("late", at("08:00:00"), 5), ("same", at("08:00:00"), 3),
                            ("A", at("10:00:00"), 2), (None, at("10:30:00"), 1)])


def test_stale_writes_differ_from_the_survivor(spark, tables):
    assert_same_rows(index.stale_writes(spark, tables).collect(), [("a", "late", at("08:00:00"), 5, 5, 6, 4)])


def test_drift_between_index_and_topic(spark, tables):
    found = {(r["action"], r["window_start"].strftime("%H:%M")) for r in index.index_drift(spark, tables).collect()}
    assert found == {("A", "09:00"), ("A", "09:59"), ("A", "10:00"), (None, "10:05"), (None, "10:30"), ("late", "08:00"), ("same", "08:00")}


def test_names_that_differ_in_case_accents_and_space(spark, tables):
    assert_same_rows(weather.province_name_variants(spark, tables).collect(), [("AVILA", [" Avila ", "ÁVILA"], 2)])


def test_records_lost_and_sent_without_a_file(spark, tables):
    assert_same_rows(delivery.reconcile_motion_topic(spark, tables).collect(), [
        ("phone_accel", 1600, "A", 1, 0.5, 1.0, 2.0, 2, 1), ("phone_accel", 1601, "A", 1, 0.5, 1.0, 2.0, 0, 1)])


def test_every_line_is_accounted_for(spark, tables):
    assert_same_rows(ingest.motion_ingest_audit(spark, tables).collect(), [("raw/phone/accel/f.txt", "phone_accel", 5, 2, 1, 2)])
    assert_same_rows(ingest.weather_ingest_audit(spark, tables).collect(), [("aemet/f.csv", 4, 2, 2, 1, 1, 1)])


def test_headers_and_nulls_of_weather_files(spark, tables):
    places = {"indicativo": (1, 1), "tmed": (3, 2)}
    assert_same_rows(ingest.weather_header_map(spark, tables).collect(), [("aemet/f.csv", c, *places.get(c, (None, 0))) for c in schemas.WEATHER_COLUMNS])
    assert_same_rows(ingest.weather_null_counts(spark, tables).collect(), [(c, 2, 0 if c in places else 2) for c in schemas.WEATHER_COLUMNS])
