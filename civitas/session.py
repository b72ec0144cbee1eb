"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "civitas", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the web UI stays off.  Streaming state (per-key folds of edges,
    route figures and evidence operations) is kept in RocksDB on the
    executors' disks with changelog checkpointing, so state can outgrow
    memory and each batch uploads only the state it changed.  ``shuffle_partitions`` is left to the cluster's
    own setting unless given: on a large cluster it should be high (a few
    times the core count, or enough for ~128 MB partitions at the largest
    shuffle) and AQE merges the partitions that turn out small.
    """
    builder = SparkSession.builder.master(master).appName(app)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  When
    it is unset and the session runs in local mode, a fresh local folder is
    taken and recorded in the session, so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) that every executor can reach")
        root = tempfile.mkdtemp(prefix="civitas-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
