"""Join lookup tables to large text datasets with minimal shuffling.

The lookup table is materialized, measured, and broadcast if it fits in `BROADCAST_BYTES`. For larger
tables, only a fixed-size Bloom filter is broadcast, so most unmatched rows still avoid the shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.operators.joins import salted_join
from tailback.operators.lineage import materialize_with_metrics

BROADCAST_BYTES = 16 << 20
FILTER_WORDS = 1 << 20


def _materialize_lookup(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized table and whether it is small enough to broadcast."""
    table, metrics = materialize_with_metrics(
        table, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return table, (metrics["size"] or 0) <= BROADCAST_BYTES


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may have a match in `table` and those that definitely do not.

    Each key sets three bits in one of `FILTER_WORDS` 64-bit words. With ten million keys this
    filters out over 90% of unmatched rows; the false positive rate rises with more keys.
    """
    # Cast the join keys to a common type, since equal values of different types hash differently.
    key_schema = rows.select(*join_keys).union(table.select(*join_keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    word_idx = F.pmod(key_hash, F.lit(FILTER_WORDS))
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = table.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = (
        rows.withColumn("_word", word_idx)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .drop("_word")
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop("_bits"), probed.filter(~may_match).drop(
        "_bits"
    )


def left_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left join, broadcasting `table` if small, otherwise shuffling all `rows` salted by `salt_by`."""
    table, can_broadcast = _materialize_lookup(table)
    if can_broadcast:
        return rows.join(F.broadcast(table), list(join_keys), "left")
    return salted_join(rows, table, join_keys, salt_by, "left")


def inner_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Inner join, shuffling at most the `rows` that pass the Bloom filter, salted by `salt_by`."""
    table, can_broadcast = _materialize_lookup(table)
    if can_broadcast:
        return rows.join(F.broadcast(table), list(join_keys))
    candidates, _ = _split_by_bloom_filter(rows, table, join_keys)
    return salted_join(candidates, table, join_keys, salt_by, "inner")


def anti_join(rows: DataFrame, table: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Anti join on keys that identify a row, shuffling at most the `rows` that pass the Bloom filter."""
    table, can_broadcast = _materialize_lookup(table.select(*join_keys).distinct())
    if can_broadcast:
        return rows.join(F.broadcast(table), list(join_keys), "left_anti")
    candidates, unmatched = _split_by_bloom_filter(rows, table, join_keys)
    return candidates.join(table, list(join_keys), "left_anti").unionByName(unmatched)
