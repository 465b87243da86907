"""Estimate DataFrame sizes from query plans and file metadata, without running a Spark job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

# Above this many files, reading footers sequentially is slower than running a Spark job.
_MAX_FOOTERS = 32

# Target number of rows per task for sorts and aggregations.
ROWS_PER_TASK_CONF = "spark.stockwarden.shuffle.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000
# Above this many shuffle partitions, Spark also sorts on the map side, which spills. Partitions
# are therefore allowed to grow to a few times their target size before more are added.
_UNSORTED_SHUFFLE_TASKS = 200
_MAX_TASK_MULTIPLE = 3


def get_row_count_bound(df: DataFrame) -> int | None:
    """Return the total row count of a DataFrame's source tables, or None if not cheaply available.

    Byte size is not a usable proxy: millions of duplicate rows compress to almost nothing.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    row_count, files = 0, []
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.maxRows().isDefined():
            row_count += leaf.maxRows().get()
        elif _is_parquet(leaf):
            input_files = leaf.relation().inputFiles()
            if len(files) + len(input_files) > _MAX_FOOTERS:
                return None
            files += input_files
        else:
            return None
    return row_count + sum(count for count, _ in _read_footer_stats(spark, files))


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the total row count of a DataFrame's source tables, treating unknown sizes as zero.

    For tables with many files, the count is extrapolated from the rows per byte of a file sample.
    """
    row_count = 0
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.maxRows().isDefined():
            row_count += leaf.maxRows().get()
        elif _is_parquet(leaf) and (files := leaf.relation().inputFiles()):
            sample = (
                files[i] for i in range(0, len(files), ceil(len(files) / _MAX_FOOTERS))
            )
            counts, sizes = zip(*_read_footer_stats(df.sparkSession, sample))
            row_count += sum(counts) * leaf.relation().sizeInBytes() // sum(sizes)
    return row_count


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count that keeps the rows per task bounded at any input size."""
    spark = df.sparkSession
    rows_per_task = max(
        int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK))), 1
    )
    num_tasks = estimate_row_count(df) / rows_per_task
    cores = spark.sparkContext.defaultParallelism
    if num_tasks <= 1:
        return 1
    full_wave_tasks = min(ceil(num_tasks / cores) * cores, _UNSORTED_SHUFFLE_TASKS)
    return max(full_wave_tasks, cores, ceil(num_tasks / _MAX_TASK_MULTIPLE))


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by the given keys, choosing the partition count from the estimated row count.

    Spark sizes partitions by compressed bytes, but the data can take tens of times as much memory
    during a sort. The partition count is therefore left to Spark only for small tables.
    """
    num_partitions = estimate_partition_count(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1
        else df.repartition(*keys)
    )


def _is_parquet(plan) -> bool:
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _read_footer_stats(
    spark: SparkSession, files: Iterable[str]
) -> Iterator[tuple[int, int]]:
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    to_uri = spark._jvm.java.net.URI
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    from_path = parquet.util.HadoopInputFile.fromPath
    open_reader = parquet.ParquetFileReader.open
    for file in files:
        input_file = from_path(to_path(to_uri(file)), hadoop_conf)
        with closing(open_reader(input_file)) as reader:
            yield reader.getRecordCount(), input_file.getLength()


def is_size_estimated(df: DataFrame) -> bool:
    """Return whether the plan is more than a projected or filtered scan, whose size is known."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().nonEmpty()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
