import json
from datetime import datetime, timedelta, timezone

from sensorlake import schemas
from sensorlake.config import run_folder, shared_root
from sensorlake.plans.erasure import erase_subject, fill_motion_tables, forget_subject
from sensorlake.sinks import fs

from .conftest import assert_same_rows

START = datetime(2026, 3, 2, 9, 0, tzinfo=timezone.utc)
TABLES = ["data", "archive", "activity_count", "signal_stats"]


def topic(spark, rows):
    """Messages of (subject, activity, minute); a subject may be written as text or be absent."""
    made = []
    for i, (usid, action, minute) in enumerate(rows):
        body = {"sensor": "phone_accel", "usid": usid, "action": action, "ts": i, "x": i, "y": 0.5, "z": 1}
        made.append(("smart", 0, i, START + timedelta(minutes=minute, seconds=i), json.dumps(body).encode()))
    return spark.createDataFrame(made, schemas.TOPIC_MESSAGES)


ROWS = [(7, "A", 0), (8, "A", 0), (7, "B", 0), ("7", "B", 0), (None, "A", 1), (8, None, 2), (7, None, 2), (9, "C", 5)]


def tables(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}").drop("body").collect() for t in TABLES}


def test_tables_are_as_if_the_subject_had_never_sent(spark):
    full, erased, never = (run_folder(spark, "erasure") for _ in range(3))
    messages = topic(spark, ROWS)
    fill_motion_tables(messages, full)
    counts = {tuple(r) for r in erase_subject(spark, full, erased, 7).collect()}
    assert counts == {("data", 4, 0, 4), ("archive", 4, 0, 4), ("activity_count", 1, 2, 2), ("signal_stats", 1, 2, 2)}
    fill_motion_tables(messages.where("msg_offset NOT IN (0, 2, 3, 6)"), never)
    expected = tables(spark, never)
    for name, rows in tables(spark, erased).items():
        assert_same_rows(rows, expected[name])

    again = run_folder(spark, "erasure")
    assert all(r.removed == r.changed == 0 for r in erase_subject(spark, erased, again, 7).collect())
    for name, rows in tables(spark, again).items():
        assert_same_rows(rows, expected[name])


def test_no_version_with_the_subject_is_left(spark, root):
    target = run_folder(spark, "erased")
    report = forget_subject(spark, f"{root}/sf0.001", usid=1600, target=target).collect()
    assert {r.target for r in report} == set(TABLES) and all(r.removed + r.changed > 0 for r in report)
    assert spark.read.parquet(f"{target}/data").where("usid = 1600").isEmpty()
    assert not [n for n in fs.list_names(spark, f"{shared_root(spark)}/sensorlake") if n.startswith("forget_subject_full")]
