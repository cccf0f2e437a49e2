"""Shared column expressions, and helpers to avoid name collisions with the caller's columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Return the document identity and sort key: `doc_id` (nulls last), then a hash of `text`.

    Rows that match on both are the same document. Rows that only share an id are distinct.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def nest_rows(df: DataFrame, **inputs: Column) -> DataFrame:
    """Nest the original columns in a `row` struct to avoid name collisions, and add `inputs`."""
    aliased = (value.alias(name) for name, value in inputs.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unnest_rows(df: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Restore the columns nested by `nest_rows` and add results, replacing same-named columns."""
    original = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    added = {name: F.col(name) for name in names} | results
    columns = {
        name.lower(): (name, value) for name, value in (original | added).items()
    }
    # Rename last, or a result's input could resolve to an original column with the same name.
    final_names, values = zip(*columns.values())
    return df.select(*values).toDF(*final_names)


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns, using a generator to block predicate pushdown into them."""
    return df.select("*", F.inline(F.array(fields)))
