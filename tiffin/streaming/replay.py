"""Run a streaming job once over an archived log."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tiffin.sources.messages import ArchiveSource, StartPosition
from tiffin.sources.tables import LOG_TABLE, resolve_table_path
from tiffin.storage import new_work_dir
from tiffin.streaming.runtime import (
    AVAILABLE_NOW,
    QueryIterator,
    StreamConfig,
    supervise_queries,
)


def create_replay_setup(spark: SparkSession, data_dir: str) -> StreamConfig:
    """Create a config that replays the full log in ``data_dir`` into a new directory, then stops."""
    source = ArchiveSource(
        resolve_table_path(spark, data_dir, LOG_TABLE), StartPosition.EARLIEST
    )
    work_dir = new_work_dir(spark, "replay")
    return StreamConfig(
        source, f"{work_dir}/tables", f"{work_dir}/checkpoints", AVAILABLE_NOW
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., QueryIterator],
    **options,
) -> StreamConfig:
    """Run ``start_job`` over the full log and return the config with its output paths."""
    setup = create_replay_setup(spark, data_dir)
    supervise_queries(start_job(spark, setup, **options))
    return setup
