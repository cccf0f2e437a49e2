"""Tests for the URL filter. All URLs are synthetic."""

import random
import re
from itertools import combinations
from string import ascii_lowercase

import pytest

from tailback.llm import queries
from tailback.llm.url_filter import MAX_NARROW_TOKENS, classify_urls, mine_rules
from tailback.sources.tables import create_small_dataframe
from tests.llm.support import uses_python_udf, read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

LISTED_RULES_SCHEMA = "host string, path string, verdict string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, blocked if they have "pills" or both "free" and "spins", with 3% label noise."""
    rng, rows = random.Random(seed), []
    for n in range(count):
        host = rng.choice(["free", "news", "shop", "wiki", "pills"])
        path = rng.choice(["spins", "maps", "food", "jobs"])
        is_blocked = host == "pills" or (host, path) == ("free", "spins")
        rows.append(
            (f"https://{host}.test/{path}/{n}", is_blocked != (rng.random() < 0.03))
        )
    return rows


def reference_tokens(url: str) -> list[str]:
    _, _, host, *path, _ = url.split("/")
    return sorted(
        [f"host:{word}" for word in host.split(".")] + [f"path:{word}" for word in path]
    )


def reference_rules(rows: list[tuple[str, bool]]) -> dict:
    """Mine rules by brute force from itemsets of any size found in at least ten rows with one verdict."""
    confidence, stack = {}, [
        ((), [(set(reference_tokens(url)), blocked) for url, blocked in rows])
    ]
    while stack:
        tokens, supporting_rows = stack.pop()
        for token in set().union(*(row_tokens for row_tokens, _ in supporting_rows)):
            if tokens and token <= tokens[-1]:
                continue
            itemset, matches = (*tokens, token), [
                row for row in supporting_rows if token in row[0]
            ]
            blocked_count = sum(blocked for _, blocked in matches)
            counts = {"block": blocked_count, "allow": len(matches) - blocked_count}
            if candidates := {
                (itemset, verdict): n / len(matches)
                for verdict, n in counts.items()
                if n >= 10
            }:
                confidence |= candidates
                stack.append((itemset, matches))
    return {
        (tokens, verdict): value
        for (tokens, verdict), value in confidence.items()
        for parents in [combinations(tokens, len(tokens) - 1)]
        if value >= 0.8
        and all(confidence.get((parent, verdict), 0) < value for parent in parents)
    }


def collect_confidences(rules_df) -> dict:
    return {
        (tuple(rule.tokens), rule.verdict): rule.confidence
        for rule in rules_df.collect()
    }


def plain_listing(url: str | None) -> tuple:
    without_scheme = url.partition("://")[2] if url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", without_scheme).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for domain, prefix, verdict in queries.LISTED_URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def pages(spark, urls):
    return create_small_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    ).repartition(3)


@pytest.fixture(scope="module")
def mined(spark):
    rows = generate_labelled_urls(1, 2000) + [("https://unlabelled.test/", None)]
    return mine_rules(
        create_small_dataframe(spark, rows, LABELLED_URLS_SCHEMA).repartition(3)
    )


def test_mined_rules_match_brute_force(mined):
    actual = collect_confidences(mined)
    assert actual == pytest.approx(reference_rules(generate_labelled_urls(1, 2000)))
    assert (("host:free", "path:spins"), "block") in actual


@pytest.mark.parametrize("wide", [4, 60])
def test_rule_support_is_counted_across_short_and_long_urls(spark, wide):
    rng, rows = random.Random(3), []
    for size in [5] * 400 + [MAX_NARROW_TOKENS + 4] * wide:
        path = rng.sample(ascii_lowercase[:20], size)
        is_blocked = {"a", "b"} <= set(path) or {"c", "d", "e"} <= set(path)
        rows.append((f"http://mixed.test/{'/'.join(path)}/", is_blocked))
    actual = collect_confidences(
        mine_rules(
            create_small_dataframe(spark, rows, LABELLED_URLS_SCHEMA).repartition(3)
        )
    )
    assert actual == pytest.approx(reference_rules(rows))
    assert (
        actual.keys()
        - reference_rules(rows[:400]).keys()
        - reference_rules(rows[400:]).keys()
    )


@pytest.mark.parametrize("padding", [0, 40])
def test_mines_rules_with_five_tokens(spark, padding):
    padding_tokens = ["z" * size for size in range(1, padding + 1)]
    paths = [path for size in range(6) for path in combinations("abcde", size)]
    rows = [
        (f"http://five.test/{'/'.join([*path, *padding_tokens])}", len(path) == 5)
        for path in paths
    ]
    rules_df = mine_rules(
        create_small_dataframe(spark, rows * 10, LABELLED_URLS_SCHEMA)
    )
    pages_df = pages(spark, [url for url, _ in rows])
    result = classify_urls(
        pages_df, create_small_dataframe(spark, [], LISTED_RULES_SCHEMA), rules_df
    )
    expected = [
        (n, "block" if is_blocked else "allow")
        for n, (_, is_blocked) in enumerate(rows)
    ]
    assert collect_sorted_rows(result, "page_id", "verdict") == expected


def test_mined_rules_classify_unseen_urls_and_listed_rules_take_precedence(
    spark, mined
):
    holdout = generate_labelled_urls(2, 500)
    listed_df = create_small_dataframe(
        spark,
        [("PILLS.test", "/advice", "allow"), (None, None, None)],
        LISTED_RULES_SCHEMA,
    )
    urls = [url for url, _ in holdout] + ["http://www.pills.test/advice/1"]
    result = classify_urls(pages(spark, urls), listed_df, mined)
    assert not uses_python_udf(result)
    *verdicts, allowlisted = [
        row[1:] for row in collect_sorted_rows(result, "page_id", "verdict", "rule")
    ]
    num_correct = sum(
        (verdict == "block") == blocked
        for (verdict, _), (_, blocked) in zip(verdicts, holdout)
    )
    assert num_correct > 0.94 * len(holdout) and allowlisted == (
        "allow",
        "pills.test/advice",
    )


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://long.test/" + "/".join("a" * size for size in range(1, 200))
    rules_df = mine_rules(
        create_small_dataframe(spark, [(url, True)] * 20, LABELLED_URLS_SCHEMA)
    )
    assert [len(rule.tokens) for rule in rules_df.collect()] == [1] * 201


def test_listed_rules_apply_to_edge_case_urls_without_training_labels(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "http://",
        "x://A.Example.ORG/es/É?q#f",
        "http://org",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://example.org/en/12",
        "http://a.com?u=x://b.org/",
    ]
    urls += [
        "http://a.com:80/de/",
        "http://" + "a." * 50_000 + "com/de/\n",
        "http://İ.com/fr/",
    ]
    pages_df = with_conflicting_columns(
        pages(spark, urls), "host", "rule", "key", "listed"
    )
    listed_df = create_small_dataframe(
        spark, queries.LISTED_URL_RULES, LISTED_RULES_SCHEMA
    )
    mined_df = mine_rules(create_small_dataframe(spark, [], LABELLED_URLS_SCHEMA))
    result = classify_urls(pages_df.union(pages_df), listed_df, mined_df)
    expected = [
        (n, *row[:3], row[3] or "allow")
        for n, row in enumerate(map(plain_listing, urls))
    ]
    assert collect_sorted_rows(
        result, "page_id", "host", "path", "rule", "verdict"
    ) == sorted(expected * 2)
    assert classify_urls(pages(spark, []), listed_df, mined_df).isEmpty()


def test_url_verdicts_query_applies_listed_rules(spark, medium_dir):
    expected = {
        page["page_id"]: plain_listing(page["url"])
        for page in read_table_rows(medium_dir, "pages")
    }
    rows = queries.url_verdicts(spark, medium_dir).collect()
    assert len(rows) == len(expected) and {row.verdict for row in rows} == {
        "allow",
        "block",
    }
    for row in rows:
        assert (row.host, row.path, row.rule, row.rule and row.verdict) == expected[
            row.page_id
        ]
