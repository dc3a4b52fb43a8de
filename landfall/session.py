"""Helpers for creating a Spark session and running jobs in a caller-managed session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution checks a join side's size before broadcasting it and splits skewed shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Deduplication aggregates nearly unique rows, so the small first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Both are one eighth of Spark's defaults, so small files are bin-packed into partitions as usual.
_SPLIT_BYTES = 16 << 20
_OPEN_COST_BYTES = 512 << 10


def start_session(
    app_name: str = "landfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Master, memory and credentials come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the actions run inside the block, then restore the original values.

    Settings that already have the requested value are skipped, so threads can safely reapply an enclosing override.
    """
    current_settings = {key: spark.conf.get(key, None) for key in settings}
    settings_to_restore = {
        key: value for key, value in current_settings.items() if value != settings[key]
    }
    try:
        for key in settings_to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in settings_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit input splits to 16 MB inside the block, for actions whose tasks buffer their input in memory.

    Tasks do so when writing more than 200 shuffle partitions, and a buffered record takes ten times its on-disk size.
    """
    split_key = "spark.sql.files.maxPartitionBytes"
    open_cost_key = "spark.sql.files.openCostInBytes"
    current_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(split_key)
        )
    )
    overrides = {split_key: str(_SPLIT_BYTES), open_cost_key: str(_OPEN_COST_BYTES)}
    return overriding(spark, overrides if current_bytes > _SPLIT_BYTES else {})


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs can use task slots left idle by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
