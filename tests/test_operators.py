"""Compare the skew-safe operators with native Spark window functions on data with one hot key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tailback.operators import groups, ordered
from tailback.operators.ordered import Ordered
from tailback.sources.tables import repartition_by_size, create_small_dataframe
from tests.support import assert_same_table, collect_sorted_rows

NUM_ROWS = 2000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key and a run of null values longer than a slice."""
    rng = random.Random(3)
    keys = rng.choices(["busy", "a", "b", ""], weights=[80, 10, 9, 1], k=NUM_ROWS)
    values = [
        None if 600 < n < 1400 else rng.choice([None, *range(-5, n)])
        for n in range(NUM_ROWS)
    ]
    rows = [
        *zip(keys, range(-NUM_ROWS, NUM_ROWS, 2), values),
        ("alone", 1, 7),
        ("blank", 3, None),
    ]
    rng.shuffle(rows)
    return create_small_dataframe(spark, rows, "key string, serial long, value long")


@pytest.mark.parametrize(
    "cut",
    [
        lambda df: Ordered.by(df, ["key"], ["serial"]),
        lambda df: Ordered.by_serial(df, ["key"], "serial", bits=6),
    ],
    ids=["ranges", "serials"],
)
def test_scans_match_native_window_functions(skewed, cut):
    value, ordered_rows = F.col("value"), cut(skewed)
    window = Window.partitionBy("key").orderBy("serial")
    cases = {
        "previous": (ordered.previous(value), F.lag(value).over(window)),
        "following": (ordered.following(value), F.lead(value).over(window)),
        "last_known": (ordered.last_known(value), F.last(value, True).over(window)),
        "sum": (ordered.running_sum(value), F.zeroifnull(F.sum(value).over(window))),
        "count": (ordered.running_count(value > 9), F.count_if(value > 9).over(window)),
        "position": (ordered.position(), F.count("*").over(window)),
        "max": (ordered.running_max(value), F.max(value).over(window)),
        "total": (ordered.total(value), F.sum(value).over(Window.partitionBy("key"))),
    }
    result_df = ordered_rows.scan(
        **{name: scan for name, (scan, _) in cases.items()}
    ).rows
    expected_df = skewed.withColumns(
        {name: column for name, (_, column) in cases.items()}
    )

    assert_same_table(result_df.toArrow(), expected_df.toArrow())
    slice_sizes = collect_sorted_rows(
        ordered_rows.sliced.groupBy("_slice").count(), "count"
    )
    assert max(slice_sizes)[0] < NUM_ROWS / 4


def test_exact_quantiles_match_native_percentile(skewed):
    df = skewed.dropna().withColumn("value", F.col("value") % 50)
    histogram_df = groups.with_cumulative_counts(
        df.groupBy("key", "value").count(), ["key"], "value"
    )

    def compute_quantiles(input_df, quantile_fn):
        fractions = {"lowest": 0.0, "median": 0.5, "high": 0.95, "highest": 1.0}
        columns = [
            quantile_fn("value", fraction).alias(name)
            for name, fraction in fractions.items()
        ]
        return input_df.groupBy("key").agg(*columns).toArrow()

    assert_same_table(
        compute_quantiles(histogram_df, groups.exact_quantile),
        compute_quantiles(df, F.percentile),
    )


def test_group_totals_match_native_window_aggregates(skewed):
    aggregations = {"size": (F.sum, F.lit(1)), "lowest": (F.min, F.col("value"))}
    window_cols = {
        name: agg_fn(value).over(Window.partitionBy("key"))
        for name, (agg_fn, value) in aggregations.items()
    }
    salted_df = groups.with_group_totals(skewed, ["key"], ["serial"], **aggregations)
    assert_same_table(salted_df.toArrow(), skewed.withColumns(window_cols).toArrow())


def test_first_and_last_per_key_return_complete_rows(skewed):
    rows = collect_sorted_rows(skewed)
    first_by_key = {row[0]: row for row in rows[::-1]}
    last_by_key = {row[0]: row for row in rows}
    assert collect_sorted_rows(
        groups.first_per_key(skewed, ["key"], ["serial"])
    ) == sorted(first_by_key.values())
    assert collect_sorted_rows(
        groups.last_per_key(skewed, ["key"], ["serial"])
    ) == sorted(last_by_key.values())


def test_global_index_is_ordered_and_contiguous(skewed):
    indexed_df, count = ordered.with_global_index(skewed, ["key", "serial"], "number")
    assert count == skewed.count()
    assert [
        row[-1] for row in collect_sorted_rows(indexed_df, "key", "serial", "number")
    ] == list(range(count))


def test_repartition_by_size_uses_row_count_without_input_files(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr("tailback.sources.tables.ROWS_PER_TASK", 10)
    num_partitions = repartition_by_size(skewed, "serial").rdd.getNumPartitions()
    assert (
        NUM_ROWS / 10
        < num_partitions
        <= NUM_ROWS / 10 + spark.sparkContext.defaultParallelism
    )
