"""Materialize intermediate results so that they survive executor loss.

Results are stored in the shared folder set by ``spark.checkpoint.dir``. Only a local session
without that setting falls back to a temporary folder, which is deleted when the process exits.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stockwarden.sources.files import Folder
from stockwarden.sources.parquet_files import write_parquet

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Paths written by ``materialize`` in this process, oldest first.
_materialized_paths: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors."""
    directory = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if directory:
        return directory.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return _get_process_temp_folder()


@cache
def _get_process_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="stockwarden-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{Path(folder).as_posix()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back to truncate its lineage.

    Unlike an RDD checkpoint, this allows column pruning on later reads and gives the planner
    accurate size statistics. Partition columns must come last in the schema.
    """
    path = new_scratch_path(df.sparkSession, "stash")
    if partition_by:
        write_parquet(df, path, partition_by)
    else:
        df.write.parquet(path)
    _materialized_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def clearing_stashes(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that this process materialized during the block.

    DataFrames backed by them are unusable afterwards, so write or collect results inside the block,
    and do not run other jobs concurrently with it.
    """
    initial_count = len(_materialized_paths)
    try:
        yield
    finally:
        while len(_materialized_paths) > initial_count:
            Folder(spark, _materialized_paths.pop()).remove()
