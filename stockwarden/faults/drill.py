"""Inject faults into a copy of a clean event log and track which modes affect each row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.faults.catalogue import fault_catalogue
from stockwarden.faults.sampling import SampleSize
from stockwarden.functions.draws import hash_to_integer, seeded_hash
from stockwarden.functions.logic import null_as_false, labels_where
from stockwarden.operators.traits import with_traits
from stockwarden.session import run_concurrently
from stockwarden.sources.schemas import EVENTS
from stockwarden.sources.scratch import materialize


def row_key() -> Column:
    """Return the unique row key, needed because duplicates share their original's event id."""
    return F.col("row_key")


def is_injected(mode: int) -> Column:
    """Return whether the row was selected for a fault mode, or null if it was not eligible."""
    return F.col(f"mode_{mode}")


@dataclass(frozen=True, eq=False)
class Fault:
    """A fault mode's eligibility condition, sample size and column updates."""

    mode: int
    eligible: Column
    amount: SampleSize
    changes: Mapping[str, object]
    copies: bool = False


def update_fault(
    mode: int, eligible: Column, sample_size: SampleSize, **changes: object
) -> Fault:
    """Define a fault that updates a sample of the eligible rows."""
    return Fault(mode, eligible, sample_size, changes)


def drop_fault(mode: int, eligible: Column, sample_size: SampleSize) -> Fault:
    """Define a fault that drops a sample of the eligible rows."""
    return Fault(mode, eligible, sample_size, {"dropped_by": mode})


def duplicate_fault(
    mode: int, eligible: Column, sample_size: SampleSize, **changes: object
) -> Fault:
    """Define a fault that duplicates a sample of the eligible originals, with optional changes."""
    return Fault(mode, eligible, sample_size, changes, copies=True)


@dataclass(frozen=True)
class FaultInjector:
    """Immutable state of a fault injection run. Each update returns a new injector.

    No fault shuffles the log: sampling needs at most one narrow pass beforehand, and updating,
    duplicating or dropping rows is a projection. Dropped rows are soft-deleted so they can be
    counted. Numeric columns stay typed until ``to_raw_events`` applies their formatting faults.
    """

    rows: DataFrame
    seed: int
    # The modes with a selection flag column in the rows, and the subset that created duplicates.
    modes: tuple[int, ...] = ()
    copying_modes: tuple[int, ...] = ()
    # Injection log entries for modes that do not target individual events.
    tallies: Mapping[int, DataFrame] = field(default_factory=dict)

    @classmethod
    def start(cls, clean: DataFrame, seed: int, *traits: DataFrame) -> FaultInjector:
        """Create an injector from a typed log with unique event ids and traits for targeting."""
        tracking_columns = {
            "row_key": F.concat_ws("#", "event_id", F.lit("0")),
            "copied_by": F.lit(0),
            "dropped_by": F.lit(None).cast("int"),
            "unit_suffix": F.lit(False),
            "decimal_comma": F.lit(False),
        }
        return cls(
            reduce(with_traits, traits, clean).withColumns(tracking_columns), seed
        )

    @property
    def live(self) -> DataFrame:
        """The rows that have not been dropped."""
        return self.rows.filter(F.isnull("dropped_by"))

    def roll(self, mode: int, low: int, high: int) -> Column:
        """Return a seeded pseudorandom integer per row, independent of the mode's row sampling."""
        return hash_to_integer(
            seeded_hash((self.seed, mode, "size"), row_key()), low, high
        )

    def apply(self, *faults: Fault) -> FaultInjector:
        """Inject a batch of faults. No fault may modify data that another in the batch reads.

        If two faults set the same column of a row, the later one takes precedence.
        """
        sampling_tasks = (partial(self._verdict_on, fault) for fault in faults)
        selection_flags = run_concurrently(self.rows.sparkSession, sampling_tasks)
        df = self.rows.withColumns(
            {f"mode_{f.mode}": flag for f, flag in zip(faults, selection_flags)}
        )

        duplicate_flags = {
            fault.mode: is_injected(fault.mode) for fault in faults if fault.copies
        }
        if duplicate_flags:
            versions = F.concat(F.array("copied_by"), labels_where(duplicate_flags))
            df = df.withColumn("copied_by", F.explode(versions))
        injector = replace(
            self,
            modes=(*self.modes, *(fault.mode for fault in faults)),
            copying_modes=(*self.copying_modes, *duplicate_flags),
        )

        # Duplicates only get their own keys here, so random values still use the original's key.
        updates = (
            {"row_key": F.concat_ws("#", "event_id", "copied_by")}
            if duplicate_flags
            else {}
        )
        for fault in faults:
            for name, new_value in fault.changes.items():
                old_value = updates.get(name, F.col(name))
                updates[name] = F.when(
                    injector.was_hit(fault.mode), new_value
                ).otherwise(old_value)
        return replace(injector, rows=df.withColumns(updates))

    def _verdict_on(self, fault: Fault) -> Column:
        eligible = F.isnull("dropped_by") & fault.eligible
        if fault.copies:
            eligible &= F.col("copied_by") == 0
        seed = (self.seed, fault.mode)
        return F.when(
            eligible, fault.amount.chosen(self.rows.filter(eligible), row_key(), seed)
        )

    def tally(
        self, mode: int, eligible_df: DataFrame, is_affected: Column
    ) -> FaultInjector:
        """Record a mode's eligible and affected counts from a table of its targets."""
        counts = eligible_df.agg(
            F.lit(mode).alias("mode"),
            F.count("*").alias("eligible"),
            F.count_if(is_affected).alias("rows_affected"),
        )
        return replace(self, tallies={**self.tallies, mode: counts})

    def saved(self) -> FaultInjector:
        """Materialize the rows so that later sampling does not recompute earlier faults."""
        return replace(self, rows=materialize(self.rows))

    def was_hit(self, mode: int) -> Column:
        """Return whether the row has a mode's fault. For duplicating modes, only the copy does."""
        return (
            F.col("copied_by") == mode
            if mode in self.copying_modes
            else null_as_false(is_injected(mode))
        )

    def annotated(self) -> DataFrame:
        """Return all rows with a ``dropped`` flag and their injected ``modes``, ascending."""
        modes = labels_where({mode: self.was_hit(mode) for mode in sorted(self.modes)})
        return self.rows.withColumns(
            {"dropped": F.isnotnull("dropped_by"), "modes": modes}
        )

    def corrupted(self) -> DataFrame:
        """Return the corrupted log in raw feed format: all strings, without dropped rows."""
        return to_raw_events(self.live).select(*EVENTS)

    def log(self) -> DataFrame:
        """Return one row per mode with its eligible, affected and resulting row counts."""

        def build_mode_counts(mode: int) -> Column:
            # Duplicates inherit their original's selection flags but only count for later modes.
            copied_by = F.col("copied_by")
            in_mode_input = (
                copied_by == 0 if mode in self.copying_modes else copied_by < mode
            )
            selection_flag = F.when(in_mode_input, is_injected(mode))
            rows_added = F.count_if(copied_by == mode)
            return F.struct(
                F.lit(mode).alias("mode"),
                F.count(selection_flag).alias("eligible"),
                F.count_if(selection_flag).alias("rows_affected"),
                (rows_added - F.count_if(F.col("dropped_by") == mode)).alias("growth"),
            )

        # Mode 0 represents the input: its growth is the original row count.
        mode_counts = F.array(
            *(
                build_mode_counts(mode)
                for mode in (0, *self.modes)
                if mode not in self.tallies
            )
        )
        with_baseline = self.rows.withColumn("mode_0", F.lit(False))
        per_mode = with_baseline.agg(mode_counts.alias("lines")).select(
            F.inline("lines")
        )
        for log_entry in self.tallies.values():
            per_mode = per_mode.unionByName(log_entry, allowMissingColumns=True)
        return (
            per_mode.withColumn(
                "rows_after", F.sum("growth").over(Window.orderBy("mode"))
            )
            .join(fault_catalogue(self.rows.sparkSession), "mode")
            .select("mode", "category", "eligible", "rows_affected", "rows_after")
        )


def to_raw_events(df: DataFrame, columns: Iterable[str] = tuple(EVENTS)) -> DataFrame:
    """Cast event columns of an injector's rows to strings and apply their formatting faults."""
    string_columns = {name: F.col(name).cast("string") for name in EVENTS}
    suffix = F.when(F.col("unit_suffix"), " units").otherwise("")
    separator = F.when(F.col("decimal_comma"), ",").otherwise(".")
    string_columns["units_sold"] = F.concat(string_columns["units_sold"], suffix)
    lag = string_columns["processing_lag_hours"]
    without_exponent = F.expr(f"format_number(processing_lag_hours, '0.0{'#' * 30}')")
    lag = F.when(lag.contains("E"), without_exponent).otherwise(lag)
    string_columns["processing_lag_hours"] = F.replace(lag, F.lit("."), separator)
    return df.withColumns({name: string_columns[name] for name in columns})


def injection_totals(injection_log: DataFrame, clean: DataFrame) -> DataFrame:
    """Return one row with the total rows affected across modes and the net row count change."""
    final_rows = F.max_by("rows_after", "mode")
    return injection_log.agg(
        F.sum("rows_affected").alias("rows_touched"), final_rows.alias("final_rows")
    ).withColumn(
        "net_row_change", F.col("final_rows") - clean.agg(F.count("*")).scalar()
    )
