"""Session helpers: a configured SparkSession and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """A starting shuffle partition count for a job reading ``input_bytes``.

    Aggregates shrink their input long before the shuffle, but the full-row
    shuffles (de-duplication, repeated-row counts, merges) move about the input
    size; one partition per ``partition_bytes`` keeps each reduce task within
    executor memory.  Adaptive execution then merges partitions that end up small.
    """
    return max(1, -(-int(input_bytes) // int(partition_bytes)))


def build_session(master: str | None = None, app_name: str = "aerolap",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset and let spark-submit supply it.  The
    shuffle partition count is a starting point (see ``shuffle_partitions_for``);
    adaptive execution coalesces small partitions toward 256 MB and splits skewed
    ones at run time.  Scans split files into 256 MB input partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClassName":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a fresh local folder is
    created and registered; on a cluster an unset folder is an error, because a
    machine-local path is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="aerolap-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared scratch folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage: what follows reads files that outlive any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_os_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists where Spark itself would look for it."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """(file system, path) as Hadoop objects."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its final name in one step; fail if ``target`` exists."""
    fs, new = _file_system(spark, target)
    if fs.exists(new) or not fs.rename(_file_system(spark, source)[1], new):
        raise FileExistsError(f"cannot rename {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling function has made itself."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names directly inside ``path``."""
    fs, hpath = _file_system(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and without relative parts."""
    fs, hpath = _file_system(spark, path)
    return fs.makeQualified(hpath).toString()
