"""Write large Parquet tables with low disk and memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_WRITE_OPTIONS = {
    "compression": "zstd",
    # The default level is slower and does not compress event tables any better.
    "parquet.compression.codec.zstd.level": "1",
    # Each open file buffers one row group in memory.
    "parquet.block.size": str(32 * 1024 * 1024),
}

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 64

# One session entry per in-progress write that relies on the raised writer limit.
_active_writes: list[object] = []
_lock = Lock()


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Iterable[str] = (),
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Write a DataFrame as compressed Parquet, passing any extra options to the writer.

    By default, each task first sorts its rows by partition, which fills memory and spills to disk.
    This function keeps one file open per partition instead, and falls back to sorting only above
    the concurrent writer limit. A limit already set on the session takes precedence.
    """
    writer = rows.write.options(**_WRITE_OPTIONS, **options).partitionBy(*partition_by)
    with _enable_concurrent_writers(rows.sparkSession):
        writer.parquet(path, mode)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Raise the session's concurrent writer limit until the last write using it finishes.

    Spark reads the setting during both planning and execution, and fails if it is unset in between.
    """
    session = spark._jsparkSession
    with _lock:
        if (
            managed := session in _active_writes
            or spark.conf.get(_MAX_WRITERS_CONF, None) is None
        ):
            spark.conf.set(_MAX_WRITERS_CONF, _MAX_CONCURRENT_WRITERS)
            _active_writes.append(session)
    try:
        yield
    finally:
        if managed:
            with _lock:
                _active_writes.remove(session)
                if session not in _active_writes:
                    spark.conf.unset(_MAX_WRITERS_CONF)
