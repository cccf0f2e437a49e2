"""Readers for the text corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailback.sources.tables import read_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
BENCHMARK_SCHEMA = "item_id long, text string, answer string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"


def _read(spark: SparkSession, data_dir: str, name: str, schema_ddl: str) -> DataFrame:
    return read_table(
        spark, f"{data_dir}/{name}.parquet", StructType.fromDDL(schema_ddl)
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents with their language and source."""
    return _read(spark, data_dir, "documents", DOCUMENTS_SCHEMA)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages."""
    return _read(spark, data_dir, "pages", PAGES_SCHEMA)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read evaluation items to exclude from training. `answer` is null if the column is missing."""
    return _read(spark, data_dir, "benchmark", BENCHMARK_SCHEMA)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `quality` and `toxic` labels (0 or 1) for a subset of the documents."""
    return _read(spark, data_dir, "labels", LABELS_SCHEMA)


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat conversations, one row per turn."""
    return _read(spark, data_dir, "conversations", CONVERSATIONS_SCHEMA)
