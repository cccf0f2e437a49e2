"""Test helpers for the text operators. All text in these tests is synthetic."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.sources.tables import create_small_dataframe


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add `col_names` and some columns that all operators use, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in ("row", "_salt", "a.b", *col_names)}
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )


class RandomTextGenerator:
    """Generate random words with a Zipf-like frequency distribution, as in natural language."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        word_lengths = (self.random.randint(3, 8) for _ in range(20_000))
        self.vocabulary = [
            "".join(self.random.choices(ascii_lowercase, k=length))
            for length in word_lengths
        ]

    def words(self, count: int) -> list[str]:
        ranks = (
            int(len(self.vocabulary) ** self.random.random()) - 1 for _ in range(count)
        )
        return [self.vocabulary[rank] for rank in ranks]

    def __call__(self, count: int) -> str:
        return " ".join(self.words(count))
