"""Input tables of a data directory and the derived DataFrames that jobs share."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators.bronze import flag_events
from stockwarden.operators.ingest import Lineage, accept_events, cast_events
from stockwarden.operators.traits import device_traits, build_product_traits
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.tables import read_table, resolve_table_path


@dataclass(frozen=True)
class Inputs:
    """Lazy table loader. The data directory only needs to contain the tables that a job reads."""

    spark: SparkSession
    data_dir: str
    policy: Policy = DEFAULT_POLICY
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.data_dir, name)
        return self._opened[name]

    def lineage(self, name: str) -> Lineage:
        """Return lineage metadata for the current read of a table."""
        return Lineage(resolve_table_path(self.spark, self.data_dir, name))

    @cached_property
    def events(self) -> DataFrame:
        """All rows of the scanner feed, cast to their column types."""
        return cast_events(self["raw_events"])

    @cached_property
    def accepted(self) -> DataFrame:
        """The typed events that have the required identifiers."""
        return accept_events(self.events)

    @cached_property
    def devices(self) -> DataFrame:
        """The traits of each device id."""
        return device_traits(self["dim_scanner"], self.policy)

    @cached_property
    def formats(self) -> DataFrame:
        """The supplier feed format of each product."""
        return build_product_traits(
            self["dim_product"], self["dim_supplier"], self.policy
        )

    @cached_property
    def flagged(self) -> DataFrame:
        """The accepted events with their bronze flags, computed on the fly for reports."""
        return flag_events(self.accepted, self.devices, self.formats, self.policy)
