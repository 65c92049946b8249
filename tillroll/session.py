"""Spark session configuration and concurrent execution of independent Spark actions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import lru_cache, wraps

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Applied only to sessions created by this library.
_STARTUP_CONFIG = {
    # Recording the Python call site of every column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job with many steps would evict its own generated code from the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default INT96, this type has the min/max statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Applied only to keys that are not already set on the session.
_DEFAULT_CONFIG = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by day or by month and country; the default falls back to sorting at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Omitting the codegen stage ID from the class name lets iterative steps reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # By default, listing a batch of many small files launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Several copies of each Arrow batch are held off-heap, so the default 64 MB is costly.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Feed jobs keep every line ID in state, which outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply defaults to an existing session and enforce UTC, since invoice timestamps are naive UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    name: str = "tillroll", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master, memory and checkpoint dir via spark-submit or ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map=_STARTUP_CONFIG | (settings or {})
    )
    return configure(builder.getOrCreate())


def built_once[**P, T](func: Callable[P, T]) -> Callable[P, T]:
    """Cache the column expressions that ``func`` builds from hashable arguments, per SparkContext.

    Each expression node takes several JVM calls, so rebuilding the cleaning rules can take longer
    than running a short report or a micro-batch. Cached expressions hold no data.
    """

    @lru_cache
    def build_cached(sc: SparkContext, /, *args: P.args, **kwargs: P.kwargs) -> T:
        return func(*args, **kwargs)

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps that fan out rows and must not be coalesced."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def partitions_for(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return enough partitions for ``total_size`` and all cores, capped at the shuffle partition count."""
    num_partitions = max(
        math.ceil(total_size / size_per_task), spark.sparkContext.defaultParallelism
    )
    return min(num_partitions, shuffle_partitions(spark))


def partitions_at_least(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return the shuffle partition count, increased if needed to keep tasks within ``size_per_task``."""
    return max(math.ceil(total_size / size_per_task), shuffle_partitions(spark))


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``settings``, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited | settings).items():
        new_session.conf.set(key, value)
    return new_session


def broadcast_limit(spark: SparkSession) -> int:
    """spark.sql.autoBroadcastJoinThreshold in bytes; negative if nothing may be broadcast."""
    return spark._jconf.autoBroadcastJoinThreshold()
