"""Shared storage for intermediate results, and file system helpers.

All intermediate data is written under ``spark.checkpoint.dir``, which every executor can access,
so an executor failure never causes data loss.
"""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import default_settings, is_local

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temp directory removed on exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(prefix="tiffin-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the checkpoint directory."""
    return (
        f"{parent or get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize_as_table(
    df: DataFrame, prefix: str, parent: str | None = None
) -> DataFrame:
    """Write a DataFrame to a Parquet table in a new work directory and read it back.

    Unlike a checkpoint, a table gives the planner accurate size statistics, so joins broadcast it
    exactly when it is small enough. Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, prefix, parent)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Works on any file system that Spark can read."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Adapt ``path`` for the file stream source, which only accepts a single file as a glob."""
    fs, fs_path = hadoop_path(spark, path)
    parent, sep, name = path.rpartition("/")
    return f"{parent}{sep}{{{name}}}" if fs.isFile(fs_path) else path


def list_dirs_containing(spark: SparkSession, parent: str, file_name: str) -> list[str]:
    """Return the sorted names of the direct subdirectories of ``parent`` containing ``file_name``."""
    fs, pattern = hadoop_path(spark, f"{parent}/*/{file_name}")
    statuses = fs.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def list_partition_dirs(spark: SparkSession, parent: str) -> list[tuple[str, str]]:
    """List the first two levels of ``name=value`` directories under ``parent`` as sorted pairs."""
    fs, pattern = hadoop_path(spark, f"{parent}/*=*/*=*")
    statuses = fs.globStatus(pattern) or []
    return sorted(
        tuple(status.getPath().toString().split("/")[-2:]) for status in statuses
    )


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path
