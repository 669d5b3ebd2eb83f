"""Session settings and the shared scratch location used for job outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock (ISO texts carry a literal Z), adaptive
# execution so that shuffle partitions coalesce and small join sides broadcast only after
# their real size is measured, skew splitting for hot keys, and a state store that keeps
# large window state off the heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Window state of the continuous queries lives off the JVM heap and spills to local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sensorlake", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    On a cluster that setting must name storage every executor can reach. Only a local
    session without it gets a fresh private folder, made the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job; Spark creates it."""
    return f"{shared_root(spark)}/sensorlake/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: later steps do not compute it again,
    and the planner knows its real size when it chooses how to join it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Steps that run inside have these session settings; afterwards those from before hold again."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions_for(spark: SparkSession, rows: int, rows_per_task: int) -> AbstractContextManager[None]:
    """Steps that run inside deal ``rows`` over partitions of about ``rows_per_task``, which are not merged again.

    Spark merges partitions by their compressed size, so tables that compress well would fill a task's memory."""
    return settings(spark, {"spark.sql.shuffle.partitions": str(max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))),
                            "spark.sql.adaptive.coalescePartitions.enabled": "false"})


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Shuffle files of steps that run inside go as soon as their step is over, not only when the driver collects garbage."""
    return settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})
