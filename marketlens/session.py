"""Spark session settings and shared output folders.

Jobs write intermediate tables and outputs under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder, so that a lost executor's work can be recomputed or re-read
by any other executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are designed for: AQE re-plans joins from runtime
# sizes (broadcast only below the measured threshold), splits skewed join
# partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


# Additional settings for a large cluster reading tens of terabytes: enough
# shuffle partitions that each holds a few hundred MB of the largest shuffle
# (AQE coalesces the small ones back), larger scan splits, an explicit
# broadcast ceiling (runtime-measured by AQE), and RocksDB for stream state,
# which keeps one row per user or professional without expiry.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "marketlens",
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Session with the recommended settings (plus ``CLUSTER_CONF`` when ``cluster``)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    base = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {})}
    for k, v in {**base, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                           "intermediate tables and outputs")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint(eager=True)`` into the session's shared checkpoint folder.

    When the folder is only given as the ``spark.checkpoint.dir`` setting of a
    running session, it is handed to the SparkContext first.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/marketlens/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting the lineage.

    Used where one decided set feeds several outputs, so the decision is
    computed once and a lost executor re-reads the written table instead of
    recomputing the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, for loops whose rounds build on each other.

    A checkpoint cuts the lineage too, but keeps what Spark knows of the rows' order and constraints.
    Joins and windows multiply that, so that after some rounds planning takes far longer than the work.
    """
    return materialize(df, run_folder(df.sparkSession, "round"))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that fit a glob pattern, on the file system that holds them, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` below ``path`` unless a completed write is already there.

    Every write goes to an attempt folder of its own, and Spark's commit protocol
    writes ``_SUCCESS`` into it last.  Files of an interrupted write therefore
    never mix with those of the write that replaces it; ``read_written`` leaves
    them out.
    """
    if not matching_paths(df.sparkSession, f"{path}/attempt=*/_SUCCESS"):
        df.write.mode("errorifexists").parquet(f"{path}/attempt={uuid.uuid4().hex[:12]}")


def read_written(spark: SparkSession, pattern: str) -> DataFrame:
    """All rows that ``write_once`` completed below the paths that fit ``pattern``."""
    done = matching_paths(spark, f"{pattern}/attempt=*/_SUCCESS")
    return spark.read.parquet(*(p.removesuffix("/_SUCCESS") for p in done))
