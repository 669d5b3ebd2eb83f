import random
from decimal import Decimal

from sensorlake.plans import six_axis
from sensorlake.plans.six_axis import nearest, six_axes

RECORD = "path string, line_no int, sensor string, usid int, action string, ts bigint, x double, y double, z double"
ACCEL, GYRO = "raw/phone/accel/a_accel.txt", "raw/phone/gyro/a_gyro.txt"


def accel(line, ts, action="A", path=ACCEL):
    return (path, line, "phone_accel", 1, action, ts, 1.0 * line, 0.0, 0.0)


def gyro(line, ts, action="A"):
    return (GYRO, line, "phone_gyro", 1, action, ts, 1.0 * line, 0.0, 0.0)


def joined(spark, rows):
    return {(r.path, r.line_no): (int(r.elapsed), r.gyro_x) for r in six_axes(spark.createDataFrame(rows, RECORD)).collect()}


def test_clocks_start_with_each_activity(spark):
    rows = [accel(1, 1000), accel(2, 2000), accel(3, 9000, "B"), gyro(1, 500_000), gyro(2, 501_100), gyro(3, 7, "B")]
    assert joined(spark, rows) == {(ACCEL, 1): (0, 1.0), (ACCEL, 2): (1000, 2.0), (ACCEL, 3): (0, 3.0)}


def test_ties_go_to_the_earlier_reading_then_the_earlier_line(spark):
    rows = [accel(1, 0), accel(2, 100), gyro(1, 0), gyro(2, 110), gyro(3, 90), gyro(4, 90)]
    assert joined(spark, rows)[ACCEL, 2] == (100, 3.0)


def test_records_without_a_near_reading_stay(spark):
    alone = "raw/watch/accel/b.txt"
    rows = [accel(1, 0), accel(2, 50_000_000), accel(3, 50_000_001), accel(1, 5, path=alone), gyro(1, 0)]
    assert joined(spark, rows) == {(ACCEL, 1): (0, 1.0), (ACCEL, 2): (50_000_000, 1.0), (ACCEL, 3): (50_000_001, None), (alone, 1): (0, None)}


def test_clock_range_does_not_overflow(spark):
    rows = [accel(1, -2**63), accel(2, 2**63 - 1), gyro(1, 0)]
    assert joined(spark, rows)[ACCEL, 2] == (2**64 - 1, None)


def test_chunks_give_the_brute_force_answer(spark):
    draw = random.Random(5)
    moments = [(draw.randrange(-300, 300), i) for i in range(200)]
    readings = [(draw.randrange(-300, 300), i) for i in range(60)]
    schema = "path string, usid int, action string, elapsed decimal(20,0), line_no int, x double, y double, z double"

    def table(rows):
        return spark.createDataFrame([("p", 1, "A", Decimal(t), i, float(i), 0.0, 0.0) for t, i in rows], schema)

    found = {int(r.elapsed): r.gyro and r.gyro.line_no for r in nearest(table(moments), table(readings), reach=8, chunk_ticks=20).collect()}

    def best(t):
        near = [(abs(t - g), g, i) for g, i in readings if abs(t - g) <= 8]
        return min(near)[2] if near else None

    assert found == {t: best(t) for t, _ in moments}


def test_larger_tables_are_dealt_over_more_tasks(spark, monkeypatch):
    key, dealt, written = "spark.sql.shuffle.partitions", [], six_axis.written
    before = spark.conf.get(key)
    monkeypatch.setattr(six_axis, "ROWS_PER_TASK", 2, raising=False)
    monkeypatch.setattr(six_axis, "written", lambda *a: dealt.append(spark.conf.get(key)) or written(*a))
    rows = [accel(n, n) for n in range(30)] + [gyro(n, n) for n in range(11)]
    assert len(joined(spark, rows)) == 30
    assert dealt == ["21", "21"] and spark.conf.get(key) == before
