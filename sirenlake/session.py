"""Session-level helpers: where jobs may write, and recommended settings.

Jobs that store results (archives, stream checkpoints, quarantine tables)
write below the shared folder the cluster names in ``spark.checkpoint.dir``.
It must be reachable from every executor (HDFS, S3, a shared mount); a
machine-local temporary folder would lose data when an executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment of these jobs should carry.  They are applied by the
# caller when building the session; the library never overrides a setting
# the session already has.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One-pass correlation matrices carry a few buffers per column pair;
    # above 100 fields Spark would give up whole-stage code generation.
    "spark.sql.codegen.maxFields": "1000",
    # Sorted copies behind global positions go once their result is out of use.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(builder):
    """Add ``RECOMMENDED_CONF`` to a ``SparkSession.Builder`` and return it."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode, where every executor shares one machine, an unset folder
    is replaced by a fresh temporary one.  On a cluster an unset folder
    raises: writing jobs need a folder every executor can reach, and a
    machine-local guess would not survive a lost executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not conf_dir and sc is not None:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        if not conf_dir and sc.getCheckpointDir():
            # getCheckpointDir() adds a per-context folder below the one set,
            # and the one set here for local mode ends in rdd-checkpoints.
            conf_dir = sc.getCheckpointDir().rsplit("/", 1)[0]
            if conf_dir.endswith("/rdd-checkpoints"):
                conf_dir = conf_dir[: -len("/rdd-checkpoints")]
            # A local folder comes back as a file: URI; keep the plain path.
            if conf_dir.startswith("file://"):
                conf_dir = conf_dir[len("file://"):]
            elif conf_dir.startswith("file:"):
                conf_dir = conf_dir[len("file:"):]
        if not conf_dir and sc.master.startswith("local"):
            # Local mode runs every executor in one process, so a local folder
            # is shared by all of them.  Keep it for the rest of the session.
            conf_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            sc.setCheckpointDir(f"{conf_dir}/rdd-checkpoints")
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; writing jobs need a shared folder "
            "that every executor can reach"
        )
    return conf_dir.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/sirenlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    folder = shared_dir(spark)
    sc = _context(spark)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{folder}/sirenlake/rdd-checkpoints")


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is never collected on the driver.

    Spark sends a side to every task by way of the driver when its files are
    small.  Packed numbers take many times their file size there, and a join that
    is repeated in rounds keeps several such copies.
    """
    return df.hint("merge")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
