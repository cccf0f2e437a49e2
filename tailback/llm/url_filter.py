"""Filter URLs by allowlist/blocklist rules, falling back to association rules mined from labels.

FP-growth finds sets of URL tokens that frequently co-occur with a verdict. Itemsets that meet the
support and confidence thresholds become rules, unless a subset performs at least as well. An
inverted index keys each rule by its rarest token, so a URL is only checked against rules it could
match. Everything runs in the JVM.

FP-growth enumerates every subset of the tokens that examples share, which is intractable for long,
heavily duplicated URLs. Wide examples (those with many tokens) are therefore mined separately,
level by level, until no itemset can be extended into a rule. A globally frequent itemset is
frequent in at least one of the two partitions (Savasere, Omiecinski and Navathe, 1995), so counting
the candidates from both over all examples misses no rules.
"""

import math
from collections.abc import Iterator
from itertools import count, islice

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.llm.columns import indices, null_to_empty, nest_rows, unnest_rows
from tailback.llm.joins import inner_join
from tailback.llm.urls import extract_host, extract_path, extract_query
from tailback.operators.joins import salted_join
from tailback.operators.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

ALLOW, BLOCK = "allow", "block"
MAX_NARROW_TOKENS = 12

_ROUNDING_TOLERANCE = 1e-9


def tokenize_url(url: Column) -> Column:
    """Extract distinct lowercase alphabetic tokens, prefixed with `host:`, `path:` or `query:`."""

    def tokenize_component(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    components = {
        "host": extract_host(url),
        "path": extract_path(url),
        "query": extract_query(url),
    }
    return F.array_distinct(
        F.concat(
            *(
                tokenize_component(component, text)
                for component, text in components.items()
            )
        )
    )


def _find_frequent_tokens(examples: DataFrame, min_count: int) -> DataFrame:
    """Return each frequent `token` and its `count`, flagged `disputed` if it has both verdicts."""
    occurrences = examples.select(F.explode("own").alias("token"), "verdict")
    has_both_verdicts = (F.min("verdict") != F.max("verdict")).alias("disputed")
    token_counts = occurrences.groupBy("token").agg(
        F.count("*").alias("count"), has_both_verdicts
    )
    return token_counts.filter(F.col("count") >= min_count)


def _build_transactions(examples: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return each example's `verdict`, frequent tokens (`own`) and `disputed` ones, rarest first."""
    occurrences = examples.select("example", "verdict", F.explode("own").alias("token"))
    with_counts_df = inner_join(occurrences, frequent_tokens, ["token"], "example")
    disputed_counts = F.collect_list(
        F.when(F.col("disputed"), F.struct("count", "token"))
    )
    disputed_tokens = F.sort_array(disputed_counts)["token"].alias("disputed")
    by_example = with_counts_df.groupBy("example", "verdict")
    return by_example.agg(F.collect_list("token").alias("own"), disputed_tokens).drop(
        "example"
    )


def _run_fp_growth(
    transactions: DataFrame, num_transactions: int, min_count: int
) -> DataFrame:
    """Return the itemsets of tokens and verdicts found in at least `min_count` transactions."""
    baskets = transactions.select(
        F.array_append("own", F.col("verdict")).alias("items")
    )
    # Subtract 0.5 so that floating-point error cannot raise the required count by one.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / num_transactions)
    return fp_growth.fit(baskets).freqItemsets.select("items")


def _mine_itemsets_by_level(
    transactions: DataFrame, min_count: int, min_wide_count: int, max_length: int | None
) -> Iterator[DataFrame]:
    """Yield candidate itemsets found in at least `min_wide_count` wide rows, one size at a time.

    An itemset needs `min_count` examples with the same verdict. It is pruned, along with its
    supersets, if a subset one token smaller matches the same examples or only a single verdict.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("examples", "blocked", "wide")]
    baskets = transactions.groupBy(F.col("disputed").alias("own")).agg(
        F.count("*").alias("examples"),
        F.count_if(F.col("verdict") == BLOCK).alias("blocked"),
        F.count_if("is_wide").alias("wide"),
    )
    baskets = materialize(baskets)
    example_count = F.col("examples")
    blocked_count = F.col("blocked")
    majority_count = F.greatest(blocked_count, example_count - blocked_count)
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    remaining_tokens = F.slice(
        "own", F.array_position("own", F.element_at("tokens", -1)) + 1, F.size("own")
    )
    matched_baskets = baskets.withColumns(
        {"tokens": F.array().cast("array<string>"), "rest": F.col("own")}
    )
    parents = None
    for _ in islice(count(), max_length):
        extensions = matched_baskets.withColumn("token", F.explode("rest"))
        itemsets = extensions.groupBy(
            F.array_append("tokens", F.col("token")).alias("tokens")
        ).agg(*sum_exprs)
        itemsets = itemsets.filter(
            (majority_count >= min_count) & (F.col("wide") >= min_wide_count)
        )
        if parents is not None:
            parent_links = itemsets.withColumn("parent", F.explode(subsets))
            refinements = inner_join(
                parent_links, parents, ["parent"], "tokens"
            ).filter("examples < broader")
            itemsets = (
                refinements.groupBy(*itemsets.columns)
                .count()
                .filter("count = size(tokens)")
            )
        itemsets = materialize(itemsets)
        yield itemsets.select(F.sort_array("tokens").alias("tokens"))
        impure_itemsets = itemsets.filter(majority_count < example_count)
        if impure_itemsets.isEmpty():
            return
        parents = impure_itemsets.select("tokens", "examples").toDF("parent", "broader")
        inverted_index = impure_itemsets.select(
            "tokens", F.col("tokens")[0].alias("key")
        )
        matched_baskets = _join_on_token_subset(
            baskets, inverted_index, "own"
        ).withColumn("rest", remaining_tokens)


def _generate_candidates(
    examples: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
    max_length: int | None,
) -> DataFrame:
    """Return the sorted `tokens` of each candidate itemset, with the rarest token as its `key`."""
    is_wide = F.size("own") > MAX_NARROW_TOKENS
    transactions, row_counts = materialize_with_metrics(
        _build_transactions(examples, frequent_tokens),
        narrow=F.count_if(~is_wide),
        wide=F.count_if(is_wide),
    )
    # An itemset below both thresholds occurs fewer than `min_count` times overall.
    min_wide_count = min(row_counts["wide"], min_count // 2) + 1
    min_narrow_count = min_count - min_wide_count + 1
    candidates = frequent_tokens.select(F.array("token").alias("tokens"))
    if row_counts["narrow"] >= min_narrow_count:
        narrow_itemsets = _run_fp_growth(
            transactions.filter(~is_wide), row_counts["narrow"], min_narrow_count
        )
        tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
        candidates = candidates.union(
            narrow_itemsets.filter(F.size(tokens) < F.size("items")).select(tokens)
        )
    if row_counts["wide"] >= min_wide_count:
        flagged_df = transactions.withColumn("is_wide", is_wide).drop("own")
        for wide_itemsets in _mine_itemsets_by_level(
            flagged_df, min_count, min_wide_count, max_length
        ):
            candidates = candidates.union(wide_itemsets)
    if max_length is not None:
        candidates = candidates.filter(F.size("tokens") <= max_length)
    exploded_df = candidates.withColumn("token", F.explode("tokens"))
    rarest_token = F.min(F.struct("count", "token"))["token"].alias("key")
    return (
        inner_join(exploded_df, frequent_tokens, ["token"], "tokens")
        .groupBy("tokens")
        .agg(rarest_token)
    )


def _join_on_token_subset(
    df: DataFrame, inverted_index: DataFrame, salt_col: str
) -> DataFrame:
    """Join each row to the index entries whose `tokens` are a subset of its `own` array."""
    joined_df = inner_join(
        df.withColumn("key", F.explode("own")), inverted_index, ["key"], salt_col
    )
    return joined_df.filter(
        F.forall("tokens", lambda token: F.array_contains("own", token))
    )


def _score_candidates(candidates: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute the support count (`agree`) and `confidence` per candidate and `verdict`."""
    verdict_counts = (
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    by_candidate = _join_on_token_subset(examples, candidates, "example").groupBy(
        "tokens", "key"
    )
    return (
        by_candidate.agg(F.count("*").alias("examples"), *verdict_counts)
        .unpivot(["tokens", "key", "examples"], [ALLOW, BLOCK], "verdict", "agree")
        .withColumn("confidence", F.col("agree") / F.col("examples"))
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that do not improve on the confidence of a parent rule with one token removed."""
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    parents = rules.select("tokens", "verdict", "confidence").toDF(
        "parent", "verdict", "suffices"
    )
    with_parents_df = rules.withColumn("parent", F.explode(subsets)).join(
        parents, ["parent", "verdict"]
    )
    return rules.join(
        with_parents_df.filter("suffices >= confidence"),
        ["tokens", "verdict"],
        "left_anti",
    )


def mine_rules(
    labelled_df: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_examples: int = 10,
    max_length: int | None = None,
) -> DataFrame:
    """Mine association rules from rows with a `url` and a `blocked` label.

    Each rule has `tokens`, `verdict`, `confidence`, `support` and `key` (its rarest token). It must
    be supported by at least `min_examples` rows and a `min_support` fraction of the labelled rows.
    Rule length is unlimited unless `max_length` is set, and long URLs are never truncated. Rows
    with a null `blocked` are ignored, and duplicate rows are counted individually.
    """
    verdict = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
    examples, num_examples = materialize_with_count(
        labelled_df.filter(F.col("blocked").isNotNull())
        .select(F.monotonically_increasing_id(), tokenize_url(F.col("url")), verdict)
        .toDF("example", "own", "verdict")
    )
    min_count = max(
        min_examples, math.ceil(min_support * num_examples - _ROUNDING_TOLERANCE), 1
    )
    frequent_tokens = materialize(_find_frequent_tokens(examples, min_count))
    scored_df = _score_candidates(
        _generate_candidates(examples, frequent_tokens, min_count, max_length), examples
    )
    strong_rules = scored_df.filter(
        (F.col("agree") >= min_count) & (F.col("confidence") >= min_confidence)
    )
    support = (F.col("agree") / num_examples).alias("support")
    rules = materialize(
        strong_rules.select("tokens", "verdict", "confidence", support, "key")
    )
    return _prune_redundant_rules(rules)


def _match_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return the highest-confidence mined rule for each matching `url`, as `mined`."""
    rule = F.struct("confidence", "support", "verdict", "tokens")
    inverted_index = mined_rules.select("key", "tokens", rule.alias("rule"))
    matches = _join_on_token_subset(
        urls.withColumn("own", tokenize_url(F.col("url"))), inverted_index, "url"
    )
    return matches.groupBy("url").agg(F.max("rule").alias("mined"))


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the longest allowlist/blocklist rule for each matching `url`, as `listed`."""
    domain = extract_host(F.concat(F.lit("://"), "host"))
    path_prefix = null_to_empty("path")
    rule_name = F.concat(domain, path_prefix)
    rule = F.struct(
        F.length(rule_name),
        "verdict",
        rule_name.alias("name"),
        path_prefix.alias("prefix"),
    )
    rules = (
        listed_rules.dropna(subset=["host", "verdict"])
        .select(domain, rule)
        .toDF("domain", "rule")
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0
    depths = indices(F.least(F.size(F.split("host", r"\.")), F.lit(max_depth)))
    host_suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", "host", F.lit("."), -depth - 1
        ),
    )
    url_domains = urls.withColumn("host", extract_host(F.col("url"))).withColumn(
        "domain", F.explode(host_suffixes)
    )
    has_path_prefix = extract_path(F.col("url")).startswith(F.col("rule.prefix"))
    matches = inner_join(url_domains, rules, ["domain"], "url").filter(has_path_prefix)
    return matches.groupBy("url").agg(F.max("rule").alias("listed"))


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add a `verdict` and the matching rules to `pages`, which must have `page_id` and `url`.

    `listed_rules` holds static rules with `host`, `path` and `verdict` columns. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest match sets the
    verdict and is returned as `rule`. Otherwise the highest-confidence match from `mine_rules`
    applies, returned as `mined_rule` and `confidence`. Ties are broken by higher support, then in
    favour of blocking. Unmatched URLs, including nulls, are allowed. Duplicate rows are preserved,
    and the output columns, including `host` and `path`, overwrite input columns of the same name.
    """
    nested_df = nest_rows(pages, url=null_to_empty("url"))
    urls = nested_df.select("url").distinct()
    matches = _match_listed_rules(urls, listed_rules).join(
        _match_mined_rules(urls, mined_rules), "url", "full"
    )
    return unnest_rows(
        salted_join(nested_df, matches, ["url"], "row.page_id", "left"),
        host=extract_host(F.col("url")),
        path=extract_path(F.col("url")),
        rule=F.col("listed.name"),
        verdict=F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)),
        mined_rule=F.array_join("mined.tokens", " "),
        confidence=F.col("mined.confidence"),
    )
