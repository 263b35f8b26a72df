"""Session settings, table access and shared scratch space.

Jobs never hard-code a cluster or a path: the caller owns the session and
passes the folders.  Intermediate and output folders that a job makes for
itself live below the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage that
survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins (it
# picks a broadcast only when the runtime size of a side is under the
# threshold), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "songlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a CPU-heavy input over the cluster's cores.

    A table stored in a few large files is read in as few partitions; when
    each row costs much CPU (whole JSON documents to parse) it is cheaper to
    shuffle the raw rows once than to parse on a handful of cores.  Inputs
    that already have enough partitions are returned unchanged.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    It is read from the session.  Only a local-mode session without one gets
    a fresh temporary folder, since there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="songlake-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder: jobs keep their "
        "intermediate tables and outputs there"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the checkpoint directory and read back.

    Spark then knows how small the table is, and can send it to all tasks
    instead of moving the rows of a large one to meet it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint directory.

    Used by the iterative graph jobs so that each round starts from stored
    data instead of an ever longer plan; the stored copy survives executor
    loss, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
