"""Deterministic sampling: a seed selects the same rows regardless of order or partitioning."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.draws import hash_to_fraction, seeded_hash


class SampleSize(Protocol):
    """Sampling strategy that determines how many eligible rows are selected."""

    def chosen(self, eligible_df: DataFrame, key: Column, seed: object) -> Column:
        """Return a predicate that is true for sampled rows. ``key`` must be unique."""


@dataclass(frozen=True)
class FractionSample:
    """Bernoulli sample. Needs no pass over the data, but the sample size is approximate."""

    probability: float

    def chosen(self, eligible_df: DataFrame, key: Column, seed: object) -> Column:
        return hash_to_fraction(seeded_hash(seed, key)) < self.probability


@dataclass(frozen=True)
class FixedSizeSample:
    """Select exactly ``rows`` rows by lowest seeded hash, or all rows if there are fewer."""

    rows: int

    def chosen(self, eligible_df: DataFrame, key: Column, seed: object) -> Column:
        sort_key = (seeded_hash(seed, key).alias("drawn"), key.alias("key"))
        sampled_df = (
            eligible_df.select(*sort_key).orderBy("drawn", "key").limit(self.rows)
        )
        (cutoff,) = sampled_df.agg(F.max(F.struct("drawn", "key"))).first()
        if cutoff is None:
            return F.lit(False)
        upper_bound = (
            F.lit(cutoff.drawn).cast("bigint").alias("drawn"),
            F.lit(cutoff.key).alias("key"),
        )
        return F.struct(*sort_key) <= F.struct(*upper_bound)


@dataclass(frozen=True, eq=False)
class FullSample:
    """Select all eligible rows, optionally filtered by a condition."""

    where: Column | bool = True

    def chosen(self, eligible_df: DataFrame, key: Column, seed: object) -> Column:
        return F.lit(self.where)


def pick_rows(
    eligible_df: DataFrame, sample_size: SampleSize, seed: object, key: str = "event_id"
) -> DataFrame:
    """Return a uniform sample without replacement."""
    return eligible_df.filter(sample_size.chosen(eligible_df, F.col(key), seed))
