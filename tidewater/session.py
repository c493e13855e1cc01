"""Session settings and shared work folders.

``configure`` applies the runtime SQL settings the jobs rely on to any session, including one
created elsewhere.  ``work_dir`` hands out a fresh folder under the cluster's shared checkpoint
location for stores, stream checkpoints and lineage cuts.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Enable adaptive execution (runtime join choice, partition coalescing, skew splits)."""
    for key, value in RUNTIME_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass
    return spark

#: Keeps tasks small: files are read in small parts, adaptive execution joins small shuffle partitions
#: only up to a small size and splits those that a frequent key makes large, and Python gets few rows at a time.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
}


def with_small_tasks(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session like ``spark`` whose tasks need little memory, however large the input is.

    More input gives more tasks instead of larger ones.  Settings made in ``spark`` hold here too, and
    ``spark`` itself stays as it is.  ``partitions`` is how many partitions a shuffle has before small ones
    are joined.  Many suit large tables of short rows; beyond 200, Spark holds and sorts what a task writes,
    which takes much memory if rows are long.
    """
    session = spark.newSession()
    settings = SMALL_TASKS | ({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)} if partitions else {})
    for key, value in (settings | spark.conf.getAll).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def local_session(cores: int = 8, partitions: int = 8, app: str = "tidewater") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  A local session without it gets a fresh
    temporary folder, which is then recorded in the session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = _LOCAL_ROOTS.get(id(spark.sparkContext))
        if root is None:
            root = tempfile.mkdtemp(prefix="tidewater-")
            _LOCAL_ROOTS[id(spark.sparkContext)] = root
            try:
                spark.conf.set("spark.checkpoint.dir", root)
            except Exception:
                pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def spread(df, key: str | None = None):
    """Give CPU-heavy per-row work (HTML parsing, text scans) at least one partition per core.

    A small input stored as one Parquet row group scans as a single task; it is repartitioned
    (by ``key`` when given) before the expensive step.  Inputs that already have as many
    partitions as the cluster has cores are returned unchanged.  Streams are always repartitioned,
    as a micro-batch often is a single file.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key) if key else df.repartition(cores)
