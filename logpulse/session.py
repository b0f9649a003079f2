"""Session-level helpers: where jobs keep intermediate output, and table paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table_file(spark: SparkSession, tables_dir: str, name: str, spread_out: bool = False) -> DataFrame:
    """Read one Parquet table from a folder of tables.

    With ``spread_out``, a scan that yields fewer splits than the cluster has
    cores is spread over all cores before the per-row parsing (see :func:`spread`).
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if spread_out else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than cores.

    Large inputs already scan as many splits as there are cores or more, so this
    adds a round-robin shuffle only for small files (such as one row group),
    where the CPU-heavy parsing would otherwise run in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and job outputs below it,
    so they survive the loss of any executor. On a cluster the setting must be
    present; only a local session without it gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a shared folder; a machine-local folder is not safe on a cluster"
        )
    local = tempfile.mkdtemp(prefix="logpulse-")
    sc.setCheckpointDir(local)
    # getCheckpointDir returns a per-application subfolder of what was set.
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder, for one run of one job."""
    root = shared_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:") :]
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["cluster_settings", "fresh_dir", "path_exists", "read_table_file", "shared_dir", "spread", "table_path"]


def cluster_settings(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for a job reading ``input_bytes`` on ``cores`` cores.

    Scan splits of ``partition_bytes`` keep each task's input in memory; the
    initial shuffle partition count gives shuffle blocks of roughly the same
    size (adaptive execution then coalesces small ones and splits skewed
    ones), and never fewer than two waves of tasks. Apply with
    ``spark.conf.set`` before building the job.
    """
    shuffle = max(2 * cores, input_bytes // partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
    }
