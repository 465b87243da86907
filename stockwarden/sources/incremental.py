"""Incremental Parquet tables with idempotent batch writes."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.sources.files import Folder
from stockwarden.sources.parquet_files import write_parquet
from stockwarden.sources.schemas import Schema, to_ddl
from stockwarden.sources.scratch import materialize
from stockwarden.sources.sizes import fits_broadcast, repartition_by_keys
from stockwarden.sources.tables import empty_table

# Fewer parts than this are not worth compacting.
_COMPACTION_BATCH_SIZE = 4


class AppendTable:
    """A table partitioned by ``batch``, so a replayed batch overwrites only its own rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = {**schema, "batch": "bigint"}
        self._partition_by = [*partition_by, "batch"]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch using dynamic partition overwrite."""
        batch_df = df.withColumn("batch", F.lit(batch_id)).select(*self._schema)
        write_options = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
        write_parquet(batch_df, self._folder.path, self._partition_by, **write_options)

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the table with its ``batch`` column, optionally pruning top-level partitions."""
        prefix = f"{self._partition_by[0]}="
        folders = self._folder.names(f"{prefix}*")
        if partitions is not None:
            folders = sorted(
                {f"{prefix}{value}" for value in partitions}.intersection(folders)
            )
        if not folders:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(to_ddl(self._schema)).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*(f"{self._folder.path}/{folder}" for folder in folders))


class MergeTable:
    """A merge-on-read table with one row per key. Upsert cost scales with batch, not table, size.

    Each merge writes its changes as a new part, and readers combine the parts. Once newer parts
    add up to the size of an older one, they are compacted with it, so a row is rewritten a
    logarithmic number of times. The merge commits by publishing a manifest that lists the current
    parts and the caller's progress. A run that fails before the commit changes neither, so no
    batch is applied twice. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        combine: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ) -> None:
        """Open the table. ``combine`` must be an associative reduction to one row per key.

        Pass ``keys`` if only a few keys are ever updated. Rows for all other keys then skip the
        shuffle when parts are read or compacted.
        """
        self._spark = spark
        self._folder = Folder(spark, path)
        self._manifests = Folder(spark, f"{path}/_manifests")
        self._schema = schema
        self._combine = combine
        self._keys = keys
        versions = (
            int(name.removesuffix(".json")) for name in self._manifests.names("*.json")
        )
        self._version = max(versions, default=0)

    def _manifest(self) -> dict:
        version = self._version
        while self._manifests.has(f"{version + 1}.json"):
            version += 1
        self._version = version
        if version == 0:
            return {"version": 0, "parts": {}, "progress": {}}
        return json.loads(self._manifests.read_text(f"{version}.json"))

    @property
    def progress(self) -> dict:
        """The progress metadata recorded by committed merges."""
        return self._manifest()["progress"]

    def _read_parts(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            return empty_table(self._spark, self._schema)
        paths = (f"{self._folder.path}/{part}" for part in parts)
        return self._spark.read.schema(to_ddl(self._schema)).parquet(*paths)

    def _combined(self, df: DataFrame) -> DataFrame:
        typed_columns = (
            F.col(name).cast(data_type) for name, data_type in self._schema.items()
        )
        return self._combine(df).select(*typed_columns)

    def _reconciled(self, df: DataFrame) -> DataFrame:
        """Combine the rows of several stored parts, each of which has one row per key."""
        if not self._keys:
            return self._combined(df)
        # Hash collisions are harmless: those rows just go through the combine step too.
        hashed_df = df.withColumn("_hash", F.xxhash64(*self._keys))
        counts_df = (
            repartition_by_keys(hashed_df.select("_hash"), "_hash")
            .groupBy("_hash")
            .count()
        )
        duplicate_hashes_df = materialize(
            counts_df.filter(F.col("count") > 1).select("_hash")
        )
        if not fits_broadcast(duplicate_hashes_df):
            return self._combined(df)
        unique_df = hashed_df.join(duplicate_hashes_df, "_hash", "left_anti").drop(
            "_hash"
        )
        duplicates_df = hashed_df.join(duplicate_hashes_df, "_hash", "left_semi").drop(
            "_hash"
        )
        return unique_df.unionByName(self._combined(duplicates_df))

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        parts = self._manifest()["parts"]
        df = self._read_parts(parts)
        return self._reconciled(df) if len(parts) > 1 else df

    def merge(self, changes_df: DataFrame, progress: Mapping[str, object]) -> None:
        """Upsert the changes and record ``progress`` in the same atomic commit."""
        manifest = self._manifest()
        names = list(manifest["parts"])
        sizes = list(manifest["parts"].values())
        candidates = range(len(names) - _COMPACTION_BATCH_SIZE + 1)
        cutoff = next(
            (i for i in candidates if sizes[i] <= sum(sizes[i + 1 :])), len(names)
        )
        existing_df = self._read_parts(names[cutoff:])
        changes_df = changes_df.select(*self._schema)
        if self._keys and names[cutoff:]:
            df = self._reconciled(
                existing_df.unionByName(materialize(self._combined(changes_df)))
            )
        else:
            df = self._combined(existing_df.unionByName(changes_df))

        version = manifest["version"] + 1
        part = f"part-{version}-{uuid4().hex}"
        write_parquet(df, f"{self._folder.path}/{part}")
        parts = dict(zip(names[:cutoff], sizes)) | {part: self._folder.size(part)}
        updated = {
            "version": version,
            "parts": parts,
            "progress": manifest["progress"] | progress,
        }
        self._manifests.publish_text(f"{version}.json", json.dumps(updated, indent=1))

    def merge_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge a streaming micro-batch, skipping it if it was already committed."""
        if batch_id > self.progress.get("batch", -1):
            self.merge(changes_df, {"batch": batch_id})

    def superseded(self) -> list[str]:
        """Return the paths of compacted or orphaned parts, for a retention job to delete."""
        manifest = self._manifest()
        return [
            f"{self._folder.path}/{part}"
            for part in self._folder.names("part-*")
            if part not in manifest["parts"]
            and int(part.split("-")[1]) <= manifest["version"]
        ]
