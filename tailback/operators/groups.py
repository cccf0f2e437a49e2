"""Per-group operations that never shuffle an entire group to a single task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.operators.ordered import Ordered, running_sum, total

NUM_SALTS = 1024


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys
    ]
    selected_df = rows.groupBy(*keys).agg(agg_func(F.struct(*sort_cols)).alias("_row"))
    return selected_df.select(*keys, "_row.*").select(*rows.columns)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's first row by `order`. Each input task shuffles only one row per key."""
    return _one_per_key(rows, keys, order, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's last row by `order`. Each input task shuffles only one row per key."""
    return _one_per_key(rows, keys, order, F.max)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to every row, such as `size=(F.sum, F.lit(1))`.

    Each aggregate function must be able to merge its own partial results, as sum, min and max can.
    Groups are salted by the hash of `salt_cols`, so a large group's join runs across many tasks.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALTS))
    )
    partial_totals = salted_df.groupBy(*keys, "_salt").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(F.col(name)).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_df.join(group_totals, [*keys, "_salt"]).select(
        *rows.columns, *aggregations
    )


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the cumulative and total counts that `exact_quantile` requires.

    `histogram` must have one row per key and value, with a `count` column.
    """
    count = F.col("count")
    ordered = Ordered.by(histogram, keys, [value])
    return ordered.scan(_through=running_sum(count), _size=total(count)).rows


def exact_quantile(value: str, fraction: float) -> Column:
    """Return an aggregate expression for a linearly interpolated quantile of `value`.

    Apply it to the output of `with_cumulative_counts`. Unlike Spark's `percentile`, it does not
    hold a group's values in memory: cumulative counts identify the rows at the target ranks.
    """

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, F.col(value).cast("double")))

    rank = (F.col("_size") - 1) * fraction
    lower = value_at_rank(F.floor(rank))
    upper = value_at_rank(F.ceil(rank))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def top(rows: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top `n` rows with a 1-based `position`. Each task keeps only its local top `n`."""
    top_df = rows.orderBy(*order).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all tables, prepending `label_col` with the name of each row's source table."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
