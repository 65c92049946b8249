"""Intermediate tables on cluster-wide shared storage.

Tables are stored in one directory per application under ``spark.checkpoint.dir``, so they survive
executor loss. The library creates that directory and deletes it when the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import overridden, run_concurrently
from tillroll.sources import filesystem

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the scratch directory."""
    return f"{_step_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``read_session`` if given.

    This truncates the lineage, lets several steps reuse the result, and gives Spark accurate size
    statistics for deciding whether to broadcast.
    """
    return _store(rows, new_path(rows.sparkSession, "table"), read_session)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    return run_concurrently(
        spark, [partial(_store, df, new_path(spark, "table")) for df in dfs]
    )


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its size on disk in bytes."""
    path = new_path(rows.sparkSession, "table")
    return _store(rows, path), filesystem.total_bytes(rows.sparkSession, path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables and shuffle files."""
    with workspace(spark) as materialize_result:
        return materialize_result(compute())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``short_lived`` scope and yield a function that materializes one result outside it.

    Shuffle files are deleted as soon as each step finishes. By default, Spark keeps them until
    the next garbage collection.
    """
    path = new_path(spark, "table")
    with short_lived(spark), overridden(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        yield partial(_store, path=path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    with filesystem.temporary_folder(
        spark, _get_application_folder(spark), "step"
    ) as step_dir:
        token = _step_folder.set(step_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def _store(
    rows: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    key = spark.sparkContext.applicationId, checkpoint_dir
    if key not in _application_folders:
        _application_folders[key] = filesystem.make_temp_folder(
            spark, checkpoint_dir, "tillroll"
        )
    return _application_folders[key]
