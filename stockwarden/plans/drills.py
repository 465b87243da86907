"""Fault injection jobs: corrupt a copy of a clean event log to measure what the checks detect.

Output is deterministic for a given seed, and the input tables are never modified.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.faults import accuracy, modes, phantoms, recall, sampling
from stockwarden.faults.drill import FaultInjector, to_raw_events, injection_totals
from stockwarden.functions.clock import midnight
from stockwarden.functions.events import is_type
from stockwarden.operators.healing import heal_events
from stockwarden.operators.ingest import accept_events, cast_events
from stockwarden.operators.profiles import visible_faults
from stockwarden.plans.inputs import Inputs
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.session import run_concurrently
from stockwarden.sources.csv_files import read_raw
from stockwarden.sources.schemas import EVENTS, NODES
from stockwarden.sources.warehouse import REPORTS, Warehouse
from stockwarden.vocabulary import SALE, SHELF_KEYS

DEFAULT_SEED = 42
_DRILLS = "drills"


def pick_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw two independent, reproducible samples of the clean sales: 2% and exactly 100 rows."""
    sales = Inputs(spark, data_dir)["clean_events"].filter(is_type(SALE))

    def sample(name: str, size: sampling.SampleSize) -> DataFrame:
        sampled = sampling.pick_rows(sales, size, (seed, name))
        return sampled.select(
            F.lit(name).alias("sample"), "event_id", *SHELF_KEYS, "event_timestamp"
        )

    return sample("share", sampling.FractionSample(0.02)).union(
        sample("count", sampling.FixedSizeSample(100))
    )


def _publish(
    name: str, injector: FaultInjector, warehouse: str | None, **copies: DataFrame
) -> DataFrame:
    """Write the corrupted tables and the injection log, and return the annotated rows."""
    store = Warehouse(injector.rows.sparkSession, warehouse)
    copies["events"] = injector.corrupted()
    writes = [
        partial(store.replace, _DRILLS, f"{name}_{k}", df) for k, df in copies.items()
    ]
    writes.append(partial(store.report, **{f"{name}_injection_log": injector.log()}))
    run_concurrently(store.spark, writes)
    return injector.annotated()


def inject_temporal_faults(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject six clock and delay faults, targeting the scanners that are prone to them."""
    inputs = Inputs(spark, data_dir, policy)
    injector = modes.temporal_faults(
        FaultInjector.start(inputs["clean_events"], seed, inputs.devices), policy
    )
    return _publish("temporal", injector, warehouse).select(
        "event_id",
        "node_id",
        "device_id",
        "event_timestamp",
        "processing_lag_hours",
        "modes",
    )


def inject_structural_faults(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject five format faults into events and nodes, targeted by supplier format and scanner."""
    inputs = Inputs(spark, data_dir, policy)
    cities = modes.corrupt_cities(
        inputs["dim_node"], inputs["dim_scanner"], seed, policy
    )
    injector = FaultInjector.start(
        inputs["clean_events"], seed, inputs.devices, inputs.formats
    )
    injector = modes.log_city_faults(modes.structural_faults(injector, policy), cities)
    annotated = _publish("structural", injector, warehouse, nodes=cities.select(*NODES))
    return to_raw_events(annotated, ["units_sold", "processing_lag_hours"]).select(
        *("event_id", "event_type", "device_id", "product_id"),
        *(
            "units_sold",
            "processing_lag_hours",
            "rto_reason",
            "units_transferred",
            "modes",
        ),
    )


def inject_operational_faults(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject ghost sales, two kinds of duplicate, an outage, void returns and orphan transfers."""
    inputs = Inputs(spark, data_dir, policy)
    injector = FaultInjector.start(inputs["clean_events"], seed, inputs.devices)
    return (
        _publish("operational", modes.operational_faults(injector, policy), warehouse)
        .filter(~F.col("dropped"))
        .select(
            *(
                "event_id",
                "event_type",
                "event_timestamp",
                "node_id",
                "device_id",
                "product_id",
            ),
            *("units_sold", "units_rto", "stock_on_hand", "source_node", "modes"),
        )
    )


def inject_market_faults(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject tax inflation, a SKU rename, data entry errors, noise, negative stock and throttling.

    Throttled rows are returned as ``dropped`` and excluded from the stored copy.
    """
    inputs = Inputs(spark, data_dir, policy)
    injector = FaultInjector.start(
        inputs["clean_events"], seed, inputs.devices, inputs.formats
    )
    injector = modes.market_faults(injector, inputs["dim_node"], policy)
    return _publish("market", injector, warehouse).select(
        *("event_id", "event_type", "event_timestamp", *SHELF_KEYS),
        *("units_sold", "stock_on_hand", "processing_lag_hours", "dropped", "modes"),
    )


def inject_late_faults(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject late uploads, and swap timestamps between deliveries and sales."""
    inputs = Inputs(spark, data_dir, policy)
    injector = modes.late_faults(
        FaultInjector.start(inputs["clean_events"], seed, inputs.devices), policy
    )
    return _publish("late", injector, warehouse).select(
        *("event_id", "event_type", *SHELF_KEYS),
        *("event_timestamp", "processing_lag_hours", "swapped_with", "modes"),
    )


def _run_full_drill(inputs: Inputs, seed: int) -> tuple[FaultInjector, DataFrame]:
    """Apply all 25 fault modes, and return the injector and the nodes with corrupted cities."""
    nodes = inputs["dim_node"]
    cities = modes.corrupt_cities(nodes, inputs["dim_scanner"], seed, inputs.policy)
    injector = FaultInjector.start(
        inputs["clean_events"], seed, inputs.devices, inputs.formats
    )
    return modes.all_faults(injector, nodes, cities, inputs.policy), cities


def inject_all_faults(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject all 25 faults, export the corrupted events and nodes as CSV, and return the log.

    Also reports the total rows affected and a recount of the faults visible in the exported files.
    """
    inputs = Inputs(spark, data_dir, policy)
    store = Warehouse(spark, warehouse)
    injector, cities = _run_full_drill(inputs, seed)

    def publish_log() -> DataFrame:
        log = store.replace(REPORTS, "injection_log", injector.log())
        store.report(injection_totals=injection_totals(log, inputs["clean_events"]))
        return log

    def publish_events() -> None:
        path = store.export(_DRILLS, "corrupted_events", injector.corrupted())
        store.report(
            visible_faults=visible_faults(read_raw(spark, path, EVENTS), policy)
        )

    publish_nodes = partial(
        store.export, _DRILLS, "corrupted_nodes", cities.select(*NODES)
    )
    log, *_ = run_concurrently(spark, [publish_log, publish_events, publish_nodes])
    return log


def phantom_delivery_drill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    seed: int = DEFAULT_SEED,
    deliveries: int = 10,
) -> DataFrame:
    """Inject phantom deliveries (logged but never received) and show which are detected.

    Returns every delivery followed by a stock snapshot. Also reports the detector's recall.
    """
    clean = Inputs(spark, data_dir)["clean_events"]
    store = Warehouse(spark, warehouse)
    sampled = phantoms.sample_phantoms(clean, deliveries, seed)
    corrupted = store.replace(
        _DRILLS, "phantom_events", phantoms.inject_phantoms(clean, sampled)
    )
    results = store.replace(
        _DRILLS,
        "phantom_verdicts",
        phantoms.evaluate_phantom_detection(corrupted, sampled),
    )
    store.report(phantom_score=phantoms.phantom_score(results))
    return results


def healing_accuracy(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject all 25 faults, heal the corrupted copy, and compare each event with the ground truth.

    Healing reads only the stored copy, which has string columns and no fault labels. Also reports
    event counts per outcome, overall and by fault mode.
    """
    inputs = Inputs(spark, data_dir, policy)
    store = Warehouse(spark, warehouse)
    injector, _ = _run_full_drill(inputs, seed)
    corrupted = store.replace(_DRILLS, "unhealed_events", injector.corrupted())
    typed = cast_events(corrupted).withColumn("arrived_at", midnight(policy.window_end))
    dimensions = (inputs["dim_product"], inputs["dim_node"])
    healed = heal_events(
        accept_events(typed), inputs.devices, inputs.formats, *dimensions, policy
    )
    observed = healed.events.filter(F.col("source") == "observed")
    evaluation = accuracy.evaluate_healing(
        inputs["clean_events"], injector.annotated(), observed
    )
    results = store.replace(_DRILLS, "healing_verdicts", evaluation)
    store.report(healing_outcomes=accuracy.healing_outcomes(results))
    return results


def detection_recall(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject all 25 faults, run the flags and detectors, and measure the recall of each."""
    inputs = Inputs(spark, data_dir, policy)
    injector, cities = _run_full_drill(inputs, seed)
    clean = inputs["clean_events"]
    return recall.detection_recall(
        injector, clean, cities, inputs.devices, inputs.formats, policy
    )
