"""Read, validate and maintain the stored feature table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField, TimestampType

from tailback.functions.times import TEN_MINUTES, shift_time
from tailback.operators.groups import last_per_key
from tailback.schemas import FEATURES, WINDOW_KEY
from tailback.sources.files import StoredPath
from tailback.sources.partitioned import PartitionedTable, replace_by_key
from tailback.sources.tables import read_table

PREVIEW_ROWS = 20

TRAINING_COLUMNS = [name for name in FEATURES.names if name != "road_closure_flag"]


class FeatureTableError(ValueError):
    """Raised when a stored table does not match the feature schema."""


def read_validated_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path` as stored, validating that it has every expected column and type."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'absent')}"
        for field in FEATURES
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise FeatureTableError(
            f"{path} is not a feature table: {'; '.join(mismatches)}."
        )
    return df


def drop_incomplete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any feature column."""
    return features.dropna(subset=FEATURES.names)


def training_rows(features: DataFrame) -> DataFrame:
    """Select the complete rows used to train the delay model, keeping duplicates."""
    return drop_incomplete_rows(features).select(*TRAINING_COLUMNS)


def settled_windows(features: DataFrame) -> DataFrame:
    """Deduplicate to one complete row per point and window.

    If reruns produced several rows, the one with the highest message count is kept.
    """
    tiebreakers = [
        name
        for name in FEATURES.names
        if name not in (*WINDOW_KEY, "traffic_events_10min")
    ]
    return last_per_key(
        drop_incomplete_rows(features),
        WINDOW_KEY,
        ["traffic_events_10min", *tiebreakers],
    )


def neighbours(windows: DataFrame, offset: int, **values: Column) -> DataFrame:
    """Select `values` from each deduplicated window, shifting its key back by `offset` windows."""
    return windows.select(
        "point",
        shift_time("window_start", -offset * TEN_MINUTES).alias("window_start"),
        *(value.alias(name) for name, value in values.items()),
    )


def with_next_window(windows: DataFrame, **values: Column) -> DataFrame:
    """Inner join each deduplicated window to `values` from the immediately following window."""
    return windows.join(neighbours(windows, 1, **values), list(WINDOW_KEY))


def _column_profile(field: StructField, position: int) -> Column:
    column = F.col(field.name)
    is_nan = F.isnan(column) if isinstance(field.dataType, DoubleType) else F.lit(False)
    if isinstance(field.dataType, TimestampType):
        numeric_value = F.unix_micros(column) / 1e6
    elif isinstance(field.dataType, NumericType):
        numeric_value = F.when(~is_nan, column.cast("double"))
    else:
        numeric_value = F.lit(None).cast("double")
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(position).alias("column_position"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("total_rows"),
        F.count_if(column.isNull()).alias("null_rows"),
        F.count_if(is_nan).alias("nan_rows"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def inspect(spark: SparkSession, path: str) -> DataFrame:
    """Validate the table, print its schema and first rows, and profile its columns in one pass."""
    df = read_validated_table(spark, path)
    df.printSchema()
    df.show(PREVIEW_ROWS, truncate=False)
    profiles = [_column_profile(f, df.columns.index(f.name) + 1) for f in FEATURES]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _upsert_with_merge_action(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    existing_keys_df = stored.select(
        *WINDOW_KEY, F.lit("replaced").alias("merge_action")
    ).distinct()
    updates_df = recomputed.drop("merge_action").join(
        existing_keys_df, list(WINDOW_KEY), "left"
    )
    return replace_by_key(WINDOW_KEY)(
        stored, updates_df.fillna({"merge_action": "inserted"})
    )


def backfill(path: str, recomputed: DataFrame) -> DataFrame:
    """Upsert recomputed windows into the date-partitioned table at `path` and return the table.

    Only partitions with recomputed windows are rewritten. `merge_action` records whether a row was
    `replaced` or `inserted` by a backfill, or `kept` unchanged.
    """
    updates_df = recomputed.withColumn("merge_action", F.lit("inserted"))
    PartitionedTable.by_date(path).merge(updates_df, _upsert_with_merge_action)
    merged_df = read_table(recomputed.sparkSession, path, updates_df.schema)
    return merged_df.fillna({"merge_action": "kept"})


def compact(
    spark: SparkSession, source: str, target: str, corrections: str | None = None
) -> DataFrame:
    """Compact `source` into a few files per date, dropping exact duplicates. Overwrites `target`.

    If the `corrections` table exists, its windows are upserted over the source data. Returns the
    row counts per date before and after compaction.
    """
    for path in filter(None, (source, corrections)):
        if StoredPath(spark, path).overlaps(StoredPath(spark, target)):
            raise ValueError(
                f"The compacted table {target} must lie apart from its source {path}."
            )
    features = read_table(spark, source, FEATURES)
    if corrections and StoredPath(spark, corrections).exists():
        features = replace_by_key(WINDOW_KEY)(
            features, read_table(spark, corrections, FEATURES)
        )
    target_table = PartitionedTable.by_date(target)
    target_table.write(features.distinct())
    partition_date = target_table.partition.alias("window_date")
    before_df = features.groupBy(partition_date).agg(F.count("*").alias("rows_before"))
    after_df = (
        read_table(spark, target, FEATURES)
        .groupBy(partition_date)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("point").alias("points"),
            F.sum("traffic_events_10min").alias("traffic_events"),
        )
    )
    join_condition = before_df["window_date"].eqNullSafe(after_df["window_date"])
    return before_df.join(after_df, join_condition).drop(after_df["window_date"])
