"""Activity recognition: learn the activity code from one-minute motion signal windows.

Each example is one subject's activity in one arrival minute, described by per-sensor signal
features (means, spreads and sample counts of the three axes and of the vector magnitude) of
the four sensors. Subjects, not windows, are split between training and evaluation, so the
model is judged on people it has never seen: subjects are ranked by a hash of their id and
every ``holdout_every``-th one is held out. Training and scoring run on Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import messages as msg
from ..operators.windows import magnitude
from ..functions.timefmt import minute_window
from ..operators.motion_lines import SENSOR_FOLDERS
from ..config import run_folder
from ..sources.tables import read_table

SENSORS = list(SENSOR_FOLDERS.values())
_STATS = {
    "mx": lambda: F.avg("x"), "my": lambda: F.avg("y"), "mz": lambda: F.avg("z"),
    "sx": lambda: F.stddev_pop("x"), "sy": lambda: F.stddev_pop("y"), "sz": lambda: F.stddev_pop("z"),
    "mm": lambda: F.avg("mag"), "sm": lambda: F.stddev_pop("mag"), "n": lambda: F.count(F.lit(1)),
}


def window_features(motion: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per (usid, action, window_start) with the per-sensor feature columns."""
    clean = motion.where(F.col("usid").isNotNull() & F.col("action").isNotNull()
                         & F.col("sensor").isin(*SENSORS)
                         & ~F.isnan("x") & ~F.isnan("y") & ~F.isnan("z")) \
        .withColumn("mag", magnitude())
    clean = clean.where(~F.isnan("mag") & (F.abs("mag") < float("inf")))
    grouped = clean.groupBy("usid", "action", minute_window("arrival_time").start.alias("window_start")) \
        .pivot("sensor", SENSORS).agg(*[f().alias(k) for k, f in _STATS.items()])
    feats = [c for c in grouped.columns if c not in ("usid", "action", "window_start")]
    return grouped.fillna(0.0, subset=feats), feats


def split_subjects(features: DataFrame, holdout_every: int = 4) -> DataFrame:
    """Add ``held_out``: True for about one subject in ``holdout_every``, chosen by a hash."""
    return features.withColumn("held_out", F.pmod(F.xxhash64("usid"), F.lit(holdout_every)) == 0)


def activity_recognition(spark: SparkSession, tables_dir: str, holdout_every: int = 4,
                         num_trees: int = 20, max_depth: int = 8, seed: int = 7) -> DataFrame:
    """Train on the windows of most subjects and predict the activity of the held-out ones.
    Returns one row per held-out window: subject, window, recorded and predicted action."""
    motion = msg.motion_messages(read_table(spark, tables_dir, "topic_messages"))
    feats, cols = window_features(motion)
    # Training passes over its input several times; the features are written once to the
    # shared folder so that those passes (and any retried task) read them, not the topic.
    path = f"{run_folder(spark, 'activity_recognition')}/features"
    split_subjects(feats, holdout_every).write.parquet(path)
    data = spark.read.parquet(path)
    train, test = data.where(~F.col("held_out")), data.where(F.col("held_out"))
    indexer = StringIndexer(inputCol="action", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_action", labels=labels).transform(scored)
    return scored.select("usid", "window_start", "action", "predicted_action",
                         (F.col("action") == F.col("predicted_action")).alias("correct"))
