"""Streaming sinks whose results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwarden.functions.clock import event_date, year_month
from stockwarden.functions.events import is_type
from stockwarden.functions.logic import (
    labels_where,
    narrow_to_bigint,
    null_as_zero,
    sort_prefix,
)
from stockwarden.operators import flags
from stockwarden.operators.clocks import arrived_late, is_future_dated, reported_late
from stockwarden.operators.ingest import (
    CAST_COLUMNS,
    with_pushdown_barrier,
    rejection_reason,
    filter_timestamped,
)
from stockwarden.operators.ledger import get_latest_stock_reports
from stockwarden.operators.traits import with_traits
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.incremental import AppendTable, MergeTable
from stockwarden.sources.schemas import ARRIVED_EVENTS, get_event_schema
from stockwarden.sources.scratch import materialize
from stockwarden.sources.warehouse import Warehouse
from stockwarden.streaming.feed import CHECKPOINTS, LIVE, is_timely, start
from stockwarden.vocabulary import RETURN, SALE, SHELF_KEYS

_RECEIVED_SCHEMA = {
    name: ARRIVED_EVENTS.get(name, "string") for name in (*CAST_COLUMNS, "arrived_at")
}


class Sink(ABC):
    """Base class for a streaming sink that stores its table and checkpoint in a warehouse.

    The table and checkpoint track the same batch IDs, so they must always be reset together.
    """

    name: str

    def __init__(self, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
        self.store = warehouse
        self.policy = policy
        self.path = warehouse.path(LIVE, self.name)

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates the table from typed events; see ``feed.start``."""
        writer = self.prepare(events).writeStream.foreachBatch(self.write_batch)
        return start(writer, self.store.path(CHECKPOINTS, self.name), every)

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Filter and project the stream, since Spark cannot push either down from ``foreachBatch``."""

    @abstractmethod
    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of prepared events. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""


class QuarantiningSink(Sink):
    """Base class for a sink that routes events with implausible timestamps to a quarantine table."""

    def __init__(self, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
        super().__init__(warehouse, policy)
        self._quarantine = AppendTable(
            warehouse.spark, f"{self.path}_quarantine", _RECEIVED_SCHEMA
        )

    def admits(self) -> Column:
        """Return a non-null predicate that is true for events admitted to the main table."""
        return is_timely(self.policy)

    @abstractmethod
    def needs(self) -> list[str | Column]:
        """Return the columns to select from admitted events."""

    @abstractmethod
    def write_admitted(self, events: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of admitted events, projected to the columns from ``needs``."""

    def prepare(self, events: DataFrame) -> DataFrame:
        validated_df = with_pushdown_barrier(events, "event_timestamp").withColumn(
            "admitted", self.admits()
        )
        quarantine_record = F.when(~F.col("admitted"), F.struct(*_RECEIVED_SCHEMA))
        return validated_df.select(
            *self.needs(), "admitted", quarantine_record.alias("refused")
        )

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        # Persist so both outputs share one source scan. Lost partitions are recomputed.
        events.persist()
        try:
            self._quarantine.append(
                events.filter("NOT admitted").select("refused.*"), batch_id
            )
            self.write_admitted(
                events.filter("admitted").drop("admitted", "refused"), batch_id
            )
        finally:
            events.unpersist()

    def quarantined(self) -> DataFrame:
        """Return all events quarantined so far."""
        return self._quarantine.read().drop("batch")


class BronzeSink(Sink):
    """Flags incoming events and writes them partitioned by ``route``: bronze, late or rejected.

    Duplicate flags are omitted, since a row's duplicate may not have arrived yet.
    """

    name = "routed_events"
    _RULES = tuple(
        rule for rule in flags.EVENT_FLAGS if rule not in flags.DUPLICATE_FLAGS
    )

    def __init__(
        self,
        warehouse: Warehouse,
        devices: DataFrame,
        formats: DataFrame,
        medians: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(warehouse, policy)
        self._devices = materialize(devices)
        self._formats = formats
        self._medians = medians
        schema = {
            **_RECEIVED_SCHEMA,
            "rejection_reason": "string",
            "flags": "array<string>",
            "route": "string",
        }
        self._table = AppendTable(
            warehouse.spark, self.path, schema, partition_by=["route"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.withColumn("rejection_reason", rejection_reason())

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        enriched_df = with_traits(events, self._formats)
        enriched_df = flags.with_clock_traits(enriched_df, self._devices, self.policy)
        enriched_df = flags.with_tax_medians(enriched_df, self._medians)
        is_rejected = F.isnotnull("rejection_reason")
        route = F.when(is_rejected, "rejected").when(reported_late(self.policy), "late")
        flag_names = labels_where(dict(sorted(flags.decode_flag_bits("bits").items())))
        output_columns = {
            "route": route.otherwise("bronze"),
            "flags": F.when(is_rejected | (F.col("bits") == 0), F.array()).otherwise(
                flag_names
            ),
        }
        enriched_df = enriched_df.withColumn(
            "bits", flags.encode_flag_bits(self._RULES, self.policy)
        )
        self._table.append(enriched_df.withColumns(output_columns), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")


class DedupSink(QuarantiningSink):
    """Appends timely events, deduplicating within and across micro-batches.

    Map-side aggregation removes duplicates first, so a burst of them does not skew a single task.
    The remaining rows are anti-joined only against stored events in the batch's time range, which
    the lateness threshold limits to a few days regardless of table size.
    """

    name = "unique_events"
    _KEY = (*SHELF_KEYS, "units_sold", "event_timestamp")

    def __init__(self, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
        super().__init__(warehouse, policy)
        schema = {**get_event_schema(*self._KEY, "event_id"), "month": "int"}
        self._table = AppendTable(
            warehouse.spark, self.path, schema, partition_by=["month"]
        )

    def needs(self) -> list[str | Column]:
        return [*self._KEY, "event_id"]

    def write_admitted(self, events: DataFrame, batch_id: int) -> None:
        grouped = events.groupBy(sort_prefix(*self._KEY), *self._KEY)
        deduped_df = grouped.agg(F.min("event_id").alias("event_id"))
        if batch_id > 0:
            join_key = F.struct(*self._KEY).alias("key")
            existing_df = self._stored_in_time_range_of(events).filter(
                F.col("batch") < batch_id
            )
            deduped_df = deduped_df.select("*", join_key).join(
                existing_df.select(join_key), "key", "left_anti"
            )
        self._table.append(
            deduped_df.withColumn("month", year_month("event_timestamp")), batch_id
        )

    def _stored_in_time_range_of(self, events: DataFrame) -> DataFrame:
        """Read stored events in the batch's time range, using partition pruning and file skipping."""
        event_time = F.col("event_timestamp")
        bound_exprs = (
            F.min(event_time).cast("string"),
            F.max(event_time).cast("string"),
        )
        months, *bounds = events.agg(
            F.collect_set(year_month(event_time)), *bound_exprs
        ).first()
        min_time, max_time = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        return self._table.read(months).filter(event_time.between(min_time, max_time))

    def read(self) -> DataFrame:
        return self._table.read().select(*self._KEY, "event_id")


class DailyTotalsSink(QuarantiningSink):
    """Aggregates totals per store and day, attributing late-arriving events to their event date."""

    name = "daily_totals"
    _FIGURES = ("events", "units_sold", "units_rto", "late_events")

    def __init__(self, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
        super().__init__(warehouse, policy)
        metric_types = dict.fromkeys(self._FIGURES, "bigint") | {
            "units_sold": "decimal(38,0)"
        }
        schema = {"node_id": "string", "event_date": "date", **metric_types}
        self._table = MergeTable(warehouse.spark, self.path, schema, self._add_up)

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (null_as_zero(F.sum(metric)).alias(metric) for metric in self._FIGURES)
        return df.groupBy("node_id", "event_date").agg(*sums)

    def admits(self) -> Column:
        return super().admits() & F.isnotnull("node_id")

    def needs(self) -> list[str | Column]:
        return [
            "node_id",
            event_date().alias("event_date"),
            F.lit(1).alias("events"),
            F.when(is_type(SALE), F.col("units_sold")).alias("units_sold"),
            F.when(is_type(RETURN), F.col("units_rto")).alias("units_rto"),
            arrived_late(self.policy).cast("int").alias("late_events"),
        ]

    def write_admitted(self, events: DataFrame, batch_id: int) -> None:
        self._table.merge_batch(events, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().withColumn(
            "units_sold", narrow_to_bigint("units_sold")
        )


class LatestStockSink(Sink):
    """Upserts the latest stock per node and product, ignoring stale and future-dated reports."""

    name = "current_stock"

    def __init__(self, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
        super().__init__(warehouse, policy)
        self._schema = get_event_schema(
            *SHELF_KEYS, "event_id", "event_timestamp", "stock_on_hand"
        )
        self._table = MergeTable(warehouse.spark, self.path, self._schema, self._latest)

    def _latest(self, reports: DataFrame) -> DataFrame:
        return get_latest_stock_reports(reports, self.policy)

    def prepare(self, events: DataFrame) -> DataFrame:
        return (
            filter_timestamped(events).filter(~is_future_dated()).select(*self._schema)
        )

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        self._table.merge_batch(events, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
