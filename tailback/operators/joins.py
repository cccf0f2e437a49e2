"""Skew-resistant joins that salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.operators.groups import NUM_SALTS

BUSY_KEYS = 1000
BUSY_WEIGHT = 100 * NUM_SALTS


def salt(*salt_cols: Column | str) -> Column:
    """Return a salt that distributes a key's rows and is deterministic across task retries."""
    return F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALTS))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_col: Column | str,
    how: str,
) -> DataFrame:
    """Inner- or left-join `lookup_df`, replicating its rows only for the salts each key uses."""
    salted_df = df.withColumn("_salt", salt(salt_col))
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_hot_key_flag(
    df: DataFrame, key: str, weight: Column, factor: Column | int = 1
) -> DataFrame:
    """Add a `busy` flag for the top `BUSY_KEYS` keys whose weight exceeds `BUSY_WEIGHT`.

    A key's weight is the sum of `weight` over its rows, multiplied by the aggregate `factor`.
    """
    key_weight = F.sum(weight) * factor
    candidate_keys = (
        df.groupBy(key)
        .agg(key_weight.alias("busy"))
        .filter(F.col("busy") > BUSY_WEIGHT)
    )
    hot_keys = candidate_keys.orderBy(F.desc("busy"), key).limit(BUSY_KEYS)
    return df.join(F.broadcast(hot_keys), key, "left").withColumn(
        "busy", F.isnotnull("busy")
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    is_hot_key: Column,
    salt_col: Column,
) -> DataFrame:
    """Inner-join `lookup_df`, salting only keys that match `is_hot_key`. `df` may be streaming."""
    row_salt = F.when(is_hot_key, salt(salt_col)).otherwise(0)
    all_salts = F.sequence(
        F.lit(0), F.when(is_hot_key, NUM_SALTS - 1).otherwise(0).cast("long")
    )
    replicated_df = lookup_df.withColumn("_salt", F.explode(all_salts))
    return (
        df.withColumn("_salt", row_salt)
        .join(replicated_df, [*join_keys, "_salt"])
        .drop("_salt")
    )
