"""Activity recognition is judged on subjects it never trained on."""

from pyspark.sql import functions as F

from sensorlake.plans import recognition


def test_held_out_accuracy_beats_chance(spark, root):
    preds = recognition.activity_recognition(spark, f"{root}/sf0.01")
    stats = preds.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("correct").cast("double")).alias("acc"),
                      F.count_distinct("action").alias("classes")).collect()[0]
    assert stats["n"] > 0
    assert stats["acc"] > 1.5 / stats["classes"]


def test_held_out_subjects_are_not_trained_on(spark):
    rows = [(u, "A", None, f) for u in range(1600, 2000) for f in (1.0, 2.0)]
    feats = spark.createDataFrame(rows, "usid int, action string, window_start timestamp, f double")
    split = recognition.split_subjects(feats, holdout_every=4).collect()
    held, trained = ({r["usid"] for r in split if r["held_out"] == side} for side in (True, False))
    assert not held & trained and len(held | trained) == 400 and 70 <= len(held) <= 130
