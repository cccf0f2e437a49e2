"""Skew-resistant deduplication for inputs where one message may have unbounded duplicates."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.operators.groups import first_per_key


def _is_first_in_batch(keys: Sequence[str]) -> Column:
    @F.arrow_udf("boolean")
    def is_first(key_values: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(key_values)
        row_indices = np.arange(len(key_values))
        groups = table.append_column("_row", [row_indices]).group_by(
            list(keys), use_threads=False
        )
        return pa.array(
            np.isin(row_indices, groups.aggregate([("_row", "min")])["_row_min"])
        )

    return is_first.asNondeterministic()(F.struct(*keys))


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, keeping one complete row per key.

    In batch mode, duplicates are combined before the shuffle. In streaming mode, Spark would
    shuffle them all to the task that holds the key's state, so each input task first deduplicates
    within each Arrow batch.
    """
    if df.isStreaming:
        return df.filter(_is_first_in_batch(keys)).dropDuplicates(list(keys))
    return first_per_key(df, keys, order=df.columns)
