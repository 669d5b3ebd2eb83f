"""The whole feed in one run. The sensor lines are made up for the test."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from sensorlake.plans import replay


def test_each_message_is_decoded_once(spark, monkeypatch):
    root, seen, decode = tempfile.mkdtemp(dir="/tmp"), spark.sparkContext.accumulator(0), replay.msg.decode_motion
    folder = Path(root, "raw/phone/accel")
    folder.mkdir(parents=True)
    (folder / "a.txt").write_text("".join(f"1600,A,{n},{x},2,3;\n" for n, x in enumerate(["1.5", "nan", "2", "inf", "7"])))
    (Path(root) / "aemet").mkdir()
    (Path(root) / "aemet" / "a.csv").write_text("provincia,tmed\nSORIA,1\n")

    @F.udf("boolean")
    def count(payload):
        seen.add(1)
        return True

    monkeypatch.setattr(replay.msg, "decode_motion", lambda messages: decode(messages.where(count.asNondeterministic()("payload"))))
    found = {tuple(r) for r in replay.replay(spark, root).collect()}
    assert found == {(t, "phone_accel", 5) for t in ("data", "activity_count", "signal_stats", "archive")} | {(t, "SORIA", 1) for t in ("aemet", "aemet_stats_por_provincia")}
    assert seen.value == 5
