import pytest
from pyspark.sql import functions as F

from tailback.llm import joins, queries
from tests.llm.support import get_physical_plan
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("limit, is_salted", [(1 << 20, False), (10, True)])
def test_left_join_is_salted_only_above_broadcast_threshold(
    spark, monkeypatch, limit, is_salted
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    left_df = spark.range(300).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 5)
    )
    lookup_df = spark.range(4).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )
    joined_df = joins.left_join(left_df, lookup_df, ["key"], "id")
    assert ("_salt" in get_physical_plan(joined_df)) == is_salted
    expected = [(n, n % 5 * 10 if n % 3 and n % 5 < 4 else None) for n in range(300)]
    assert collect_sorted_rows(joined_df, "id", "value") == expected


@pytest.mark.parametrize("limit, words", [(1 << 20, 1), (0, 1), (0, 16), (0, 1 << 20)])
def test_inner_and_anti_joins_are_exact_at_any_bloom_filter_saturation(
    spark, monkeypatch, limit, words
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left_df = spark.range(2000).withColumn("key", F.nullif("id", F.lit(0)))
    lookup_df = spark.range(0, 3000, 7).select(F.col("id").cast("int").alias("key"))
    matched_ids = {(n,) for n in range(7, 2000, 7)}
    unmatched_ids = {(n,) for n in range(2000)} - matched_ids
    assert collect_sorted_rows(
        joins.inner_join(left_df, lookup_df, ["key"], "id"), "id"
    ) == sorted(matched_ids)
    assert collect_sorted_rows(
        joins.anti_join(left_df, lookup_df, ["key"]), "id"
    ) == sorted(unmatched_ids)


def test_bloom_false_positive_rate_is_below_10_percent_at_10_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1000)
    candidates_df, unmatched_df = joins._split_by_bloom_filter(
        spark.range(10_000, 30_000), spark.range(10_000), ["id"]
    )
    assert candidates_df.count() == 20_000 - unmatched_df.count() < 2000


@pytest.mark.parametrize(
    "query",
    [queries.page_main_texts, queries.quality_verdicts, queries.url_verdicts],
)
def test_operators_give_the_same_result_without_broadcasts(
    spark, medium_dir, monkeypatch, query
):
    expected = sorted(query(spark, medium_dir).collect())
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert sorted(query(spark, medium_dir).collect()) == expected
