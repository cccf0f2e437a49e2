"""Distributed suffix array and longest common prefix (LCP) construction for integer sequences.

Prefix doubling ranks suffixes by their first 1, 2, 4, ... symbols: the rank at `2 * depth` is
derived from the ranks at `position` and `position + depth`. Suffixes never cross sequence
boundaries. A suffix is *decided* once its prefix is unique or covers the whole suffix. Decided
suffixes are not ranked again, so one long repeat does not force repeated sorts of the full corpus.

Each suffix stores its rank at every depth in `ranks`. These arrays sort in suffix order and allow
any two prefixes to be compared in a few lookups.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailback.operators.joins import salt
from tailback.operators.lineage import materialize, materialize_with_metrics
from tailback.operators.ordered import Ordered, previous, running_count

_SUFFIX_KEY = ["sequence", "position"]


def _prefix_doubling_step(suffixes: DataFrame, depth: int) -> DataFrame:
    """Rank undecided suffixes at `2 * depth`, keeping the other suffixes of their sequences."""
    sequence_window = Window.partitionBy("sequence")
    is_undecided = F.col("undecided")
    tail_ranks = F.lead("ranks", depth).over(sequence_window.orderBy("position"))
    with_tail_df = suffixes.withColumns(
        {
            "tail": F.coalesce(tail_ranks, F.array()),
            "needed": F.bool_or(is_undecided).over(sequence_window),
        }
    )
    key_cols = {"head": F.element_at("ranks", -1), "salt": salt("sequence")}
    pairs_df = with_tail_df.filter(is_undecided).withColumns(key_cols)
    # To limit skew, each pair is sorted once per salt value and joined back on the salted key.
    # Ranks (`name`) must be ordered but need not be dense, which avoids a cross-partition count.
    pair_window = Window.partitionBy("head", "tail")
    pair_ranks_df = (
        pairs_df.groupBy("head", "tail", "salt")
        .count()
        .repartitionByRange("head", "tail")
        .sortWithinPartitions("head", "tail")
        .withColumn("serial", F.monotonically_increasing_id())
        .withColumns(
            {
                "name": F.min("serial").over(pair_window),
                "ties": F.sum("count").over(pair_window),
            }
        )
    )
    ranked_df = pairs_df.join(pair_ranks_df, ["head", "tail", "salt"]).select(
        *_SUFFIX_KEY,
        "length",
        F.array_append("ranks", F.col("name")).alias("ranks"),
        ((F.col("ties") > 1) & (F.col("length") > 2 * depth)).alias("undecided"),
    )
    return ranked_df.union(
        with_tail_df.filter(F.col("needed") & ~is_undecided).select(*ranked_df.columns)
    )


def _rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Compute `ranks` for all suffixes, doubling the depth until only identical suffixes tie."""
    suffixes = (
        sequences.select(
            "sequence", F.size("symbols").alias("size"), F.posexplode("symbols")
        )
        .select("sequence", "pos", F.col("size") - F.col("pos"), F.array("col"))
        .toDF(*_SUFFIX_KEY, "length", "ranks")
        .withColumn("undecided", F.col("length") > 1)
    )
    decided_dfs = []
    while True:
        suffixes, metrics = materialize_with_metrics(
            suffixes, undecided=F.bool_or("undecided")
        )
        level = len(decided_dfs)
        decided_dfs.append(
            suffixes.filter(~F.col("undecided") & (F.size("ranks") > level))
        )
        if not metrics["undecided"]:
            ranked_df = reduce(DataFrame.union, decided_dfs).select(
                *_SUFFIX_KEY, "ranks"
            )
            return materialize(ranked_df.repartition(*_SUFFIX_KEY))
        suffixes = _prefix_doubling_step(suffixes, 1 << level)


def _extend_lcp(pairs_df: DataFrame, suffixes: DataFrame, level: int) -> DataFrame:
    """Increase `lcp` by `2**level` for pairs whose next `2**level` symbols match."""
    ranks_df = suffixes.filter(F.size("ranks") > level).select(
        *_SUFFIX_KEY, F.col("ranks")[level]
    )
    joined_df = pairs_df
    for side in ("own", "other"):
        position = F.col(side)["position"] + F.col("lcp")
        keyed_df = joined_df.withColumns(
            {"sequence": F.col(side)["sequence"], "position": position}
        )
        joined_df = keyed_df.join(
            ranks_df.toDF(*_SUFFIX_KEY, f"{side}_next"), _SUFFIX_KEY, "left"
        ).drop(*_SUFFIX_KEY)
    increment = F.when(F.col("own_next") == F.col("other_next"), 1 << level).otherwise(
        0
    )
    return joined_df.withColumn("lcp", F.col("lcp") + increment).select(
        *pairs_df.columns
    )


def _with_lcp(pairs_df: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the `lcp` of each pair of distinct suffixes, `own` and `other`.

    `shared`, the number of matching ranks, determines the highest bit of the LCP. Each lower bit
    requires one rank lookup just past the prefix matched so far.
    """
    shared_levels = F.col("shared")
    highest_bit = F.floor(F.pow(2, shared_levels - 1)).cast("int")
    pairs_df, metrics = materialize_with_metrics(
        pairs_df.withColumn("lcp", highest_bit), most=F.max(shared_levels)
    )
    extended_df = pairs_df.limit(0)
    for level in reversed(range((metrics["most"] or 0) - 1)):
        extended_df = _extend_lcp(
            extended_df.union(pairs_df.filter(shared_levels == level + 2)),
            suffixes,
            level,
        )
    return extended_df.union(pairs_df.filter(shared_levels < 2))


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Build a suffix array from rows with a unique `sequence` key and a `symbols` array of longs.

    Returns one row per distinct suffix, with the `sequence` and `position` of its first occurrence,
    a lexicographic sort key `rank`, and `lcp`, the common prefix length with the previous suffix.
    """
    suffixes = _rank_suffixes(sequences)
    entries = suffixes.groupBy(F.col("ranks").alias("rank")).agg(
        F.min(F.struct(*_SUFFIX_KEY)).alias("own")
    )
    ordered = Ordered.by(
        entries.withColumn("symbol", F.col("rank")[0]), ["symbol"], ["rank"]
    )
    with_previous_df = ordered.scan(before=previous(F.struct("own", "rank"))).rows
    matching_ranks = F.filter(
        "rank", lambda rank, level: rank == F.get("before.rank", level)
    )
    pairs_df = with_previous_df.select(
        "own", "rank", "before.own", F.size(matching_ranks)
    )
    pairs_df = pairs_df.toDF("own", "rank", "other", "shared")
    return _with_lcp(pairs_df, suffixes).select("own.*", "rank", "lcp")


def find_earliest_per_lcp_interval(entries: DataFrame) -> DataFrame:
    """Return the earliest `sequence` and `position` in each LCP interval, with its `depth`.

    An LCP interval is a maximal range of the suffix array sharing a prefix of `depth` symbols.
    `entries` are `build_suffix_array` rows with a `depth` column and must cover complete intervals.
    """
    is_interval_start = F.col("lcp") < F.col("depth")
    intervals = Ordered.by(entries, ["depth"], ["rank"]).scan(
        interval=running_count(is_interval_start)
    )
    earliest = F.min(F.struct(*_SUFFIX_KEY)).alias("earliest")
    return (
        intervals.rows.groupBy("depth", "interval")
        .agg(earliest)
        .select("earliest.*", "depth")
    )
