"""Windows, joins and quantiles give exact results when one key or one row is a third of a table."""

from __future__ import annotations

import random
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwarden.operators import ordered, skew
from stockwarden.operators.statistics import (
    Median,
    compute_frequencies,
    compute_moments,
    compute_quantiles,
)
from tests.support import assert_same_rows, create_df, get_physical_plan

SCHEMA = {"key": "string", "time": "int", "value": "int"}


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: many small groups, a hot key, a hot null key and many duplicates."""
    rng = random.Random(3)
    keys = ["hot"] * 500 + [None] * 400 + [f"k{rng.randrange(60)}" for _ in range(300)]
    random_rows = [
        (key, rng.choice([None, *range(25)]), rng.choice([None, None, *range(-3, 6)]))
        for key in keys
    ]
    all_rows = random_rows + [("hot", 12, None)] * 600
    rng.shuffle(all_rows)
    return all_rows


def table(spark, rows):
    return create_df(spark, SCHEMA, (dict(zip(SCHEMA, row)) for row in rows))


def nulls_last(row):
    return [(value is None, value) for value in row]


def reference_running_metrics(group):
    values = [value for _, _, value in group]
    non_null_values = [value for value in values if value is not None]
    value_counts = Counter(values)
    running_counts = Counter()
    running_values, max_running_sum = [], None
    for index, (key, time, value) in enumerate(group):
        running_counts[value] += 1
        running_values += [] if value is None else [value]
        max_running_sum = (
            sum(running_values)
            if index == 0
            else max(max_running_sum, sum(running_values))
        )
        yield (
            *(key, time, value),
            values[index - 1] if index else None,
            index + 1,
            running_counts[value],
            sum(running_values),
            max(running_values, default=None),
            min((v for v in values[index:] if v is not None), default=None),
            running_values[-1] if running_values else None,
            sum(non_null_values),
            value_counts[value],
            float(statistics.median(non_null_values)) if non_null_values else None,
            max_running_sum,
        )


def test_window_metrics_match_python_reference(either_spark, rows):
    metrics = {
        "previous": ordered.previous("value"),
        "position": ordered.position(),
        "position_among_alike": ordered.position(by=["value"]),
        "sum": ordered.running_sum("value"),
        "max": ordered.running_max("value"),
        "min_ahead": ordered.running_min("value", backwards=True),
        "last_known": ordered.last_known("value"),
        "total": ordered.total("value"),
        "alike": ordered.total(F.lit(1), by=["value"]),
        "median": Median(F.col("value")),
    }
    dependent_metrics = {"largest_sum": ordered.running_max("sum")}
    order_by = ["time", "value"]
    result_df = ordered.scan(
        table(either_spark, rows), ["key"], order_by, metrics, dependent_metrics
    )

    groups = defaultdict(list)
    for row in sorted(rows, key=nulls_last):
        groups[row[0]].append(row)
    expected = [
        row for group in groups.values() for row in reference_running_metrics(group)
    ]
    actual = result_df.collect()
    # Each metric may break ties between duplicate rows differently, so compare them separately.
    for index in range(len(SCHEMA), len(result_df.columns)):
        assert_same_rows(
            [(*row[:3], row[index]) for row in actual],
            [(*row[:3], row[index]) for row in expected],
        )


def largest_task_share(df, *columns):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), *columns).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("by", [(), ("value",)])
def test_scan_redistributes_duplicate_rows_from_single_partition(spark_at_scale, by):
    duplicates_df = table(spark_at_scale, [("hot", 1, 1)] * 4000).coalesce(1)
    numbered_df = ordered.scan(
        duplicates_df, ["key"], ["time"], {"position": ordered.position(by)}
    )
    assert largest_task_share(numbered_df, "position") <= 0.2


def test_scan_avoids_broadcast_and_skew_when_many_groups_span_slices(spark_at_scale):
    interleaved_df = table(
        spark_at_scale, [("hot", time, time % 100) for time in range(4000)]
    )
    numbered_df = ordered.scan(
        interleaved_df, ["key"], ["time"], {"turn": ordered.position(["value"])}
    )
    assert "Broadcast" not in get_physical_plan(numbered_df)
    assert all(row.turn == row.time // 100 + 1 for row in numbered_df.collect())
    assert largest_task_share(numbered_df, "turn") <= 0.2


def test_lookup_join_distributes_duplicate_rows_evenly_across_partitions(
    spark_at_scale,
):
    duplicates_df = spark_at_scale.range(0, 4000, numPartitions=16).select(
        F.lit("hot").alias("key")
    )
    schema = {"key": "string", "name": "string"}
    lookup_df = create_df(spark_at_scale, schema, [{"key": "hot", "name": "x"}])
    joined_df = skew.join_lookup(duplicates_df, lookup_df, ["key"])
    assert [row.name for row in joined_df.collect()] == ["x"] * 4000
    assert largest_task_share(joined_df, "name") == 1 / skew.get_shuffle_partitions(
        duplicates_df
    )


def test_detects_hot_keys_only_above_row_threshold(spark, spark_at_scale, rows):
    skewed_df = table(spark_at_scale, rows)
    hot_keys, hot_times = skew.find_hot_keys_per_key_set(skewed_df, ["key"], ["time"])
    assert {
        row.key
        for row in skewed_df.filter(skew.is_hot_key(["key"], hot_keys)).collect()
    } == {"hot", None}
    assert {
        row.time
        for row in skewed_df.filter(skew.is_hot_key(["time"], hot_times)).collect()
    } == {12}
    assert skew.find_hot_keys(table(spark, rows), ["key"]) == []


def test_small_file_with_many_duplicates_is_split_under_default_config(spark, tmp_path):
    duplicates_df = spark.range(0, 400_000, numPartitions=1).select(
        F.lit("hot"), F.lit(1)
    )
    duplicates_df.toDF("key", "time").write.parquet(str(tmp_path / "odd name%"))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 20_000
    stored_df = spark.read.parquet(str(tmp_path / "odd name%"))
    numbered_df = ordered.scan(
        stored_df, ["key"], ["time"], {"position": ordered.position()}
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("position"))
        .collect()
    )
    assert (
        max(row[1] for row in partition_stats) <= 80_000
        and max(row[2] for row in partition_stats) == 400_000
    )


def test_lookup_join_preserves_all_rows_and_never_matches_null_keys(either_spark, rows):
    names = {"hot": "H", "k1": "one", None: "never matched", "absent": "unused"}
    lookup_rows = [{"key": key, "name": name} for key, name in names.items()]
    lookup_df = create_df(
        either_spark, {"key": "string", "name": "string"}, lookup_rows
    )
    is_early = F.col("time") < 20
    result_df = skew.join_lookup(
        table(either_spark, rows), lookup_df, ["key"], only=is_early
    )
    assert_same_rows(
        result_df.withColumn("name", F.when(is_early, F.col("name"))).collect(),
        [
            (k, t, v, names.get(k) if k and t is not None and t < 20 else None)
            for k, t, v in rows
        ],
    )


def test_lookup_uses_single_sort_merge_join_above_broadcast_threshold(
    spark, spark_at_scale, rows
):
    def get_join_plan(session, input_rows):
        counts_df = table(session, input_rows).groupBy("key").count()
        return get_physical_plan(
            skew.join_lookup(table(session, input_rows), counts_df, ["key"])
        )

    assert "SortMergeJoin" not in get_join_plan(spark, rows)
    for input_rows in (rows, [(f"k{n}", 0, 0) for n in range(500)]):
        operator_counts = Counter(
            re.findall(
                r"Broadcast|SortMergeJoin|Exchange",
                get_join_plan(spark_at_scale, input_rows),
            )
        )
        assert operator_counts == {"SortMergeJoin": 1, "Exchange": 2}


def test_quantiles_and_moments_match_reference(either_spark):
    rng = random.Random(5)
    samples = {
        "wide": [rng.randrange(-1000, 10**6) for _ in range(900)],
        "large_and_close": [2_000_000_000 + rng.randrange(3) for _ in range(50)],
        "pair": [1, 4],
    }
    input_rows = [
        (key, 0, value) for key, sample in samples.items() for value in [*sample, None]
    ]
    frequencies_df = compute_frequencies(
        table(either_spark, input_rows), ["key"], "value"
    )
    probabilities = {
        "low": 0.0,
        "quartile": 0.25,
        "median": 0.5,
        "tail": 0.999,
        "high": 1.0,
    }
    assert_same_rows(
        compute_quantiles(frequencies_df, ["key"], probabilities).collect(),
        [
            (key, *np.quantile(s, [*probabilities.values()]).tolist())
            for key, s in samples.items()
        ],
    )
    assert_same_rows(
        compute_moments(frequencies_df, ["key"])
        .select("key", "value_count", "mean", "stddev")
        .collect(),
        [
            (key, len(s), statistics.fmean(s), statistics.stdev(s))
            for key, s in samples.items()
        ],
    )
