"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tradewind.storage.folders import Folder, TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new, empty folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends or, outside any, until the application does.
    """
    folder = TemporaryFolder(
        Folder(spark, _get_checkpoint_dir(spark)), f"tradewind-{purpose}"
    )
    folder.remove_at_exit()
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's or job's scratch folders on exit. They must not be read afterwards."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to scratch storage and read them back.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    Joins then broadcast the result if it is under `spark.sql.autoBroadcastJoinThreshold`, and
    shuffle it otherwise.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, "rows"))


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job and keep only its final result in scratch storage.

    Shuffle files are deleted after each step, and intermediate results when the job ends.
    """
    folder = scratch_folder(spark, "result")
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope():
            return _write_and_read_back(job(), folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, original_setting)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    location = f"{folder.uri}/data"
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradewind-"))
    return sc.getCheckpointDir()
