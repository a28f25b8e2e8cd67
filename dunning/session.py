"""Session helpers: a recommended session and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "dunning", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins at run time (broadcasting sides whose measured size is
    under the threshold, splitting skewed partitions), and the session time
    zone is UTC so timestamps print as the instants they hold.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the
    one set on the context). Only a local-mode session without one gets a
    fresh private folder, because local mode has no cluster to share with.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="dunning-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


#: Rows that a task sorts at once, at some hundred bytes each.
TASK_ROWS = 500_000


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt to tasks by ``keys``, over so many that each gets some `TASK_ROWS` rows.

    The session's number of shuffle partitions is the least for a large table;
    a small one is left to AQE. The rows are counted first, so ``df`` should be
    cheap to count, as a table is."""
    spark = df.sparkSession
    tasks = -(-df.count() // TASK_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used for results that several later steps read, such as run verdicts:
    they are computed once instead of once per use, and the lineage (and so
    the plan every later step analyses) is cut. The folder survives executor
    loss, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
