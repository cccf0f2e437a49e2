import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tailback.llm import binomial, quality, queries
from tailback.sources.tables import create_small_dataframe
from tests.llm.support import (
    RandomTextGenerator,
    get_physical_plan,
    uses_python_udf,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

COUNT_COLS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
DOCS_SCHEMA = "doc_id long, text string, lang string, good boolean"


def plain_counts(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def exact_binomial_tail(events: int, trials: int, probability: float) -> float:
    p = Fraction(probability).limit_denominator(10**10)
    terms = (
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(events + 1)
    )
    return float(sum(terms))


@pytest.fixture(scope="module")
def holdout(spark):
    """Build a labeled holdout set.

    Symbols indicate low quality in the "plain" and null strata, but are also common in good "code".
    """
    text_gen = RandomTextGenerator(1)

    def make_text(num_symbols: int) -> str:
        return " ".join(
            word + "#" * (pos < num_symbols)
            for pos, word in enumerate(text_gen.words(100))
        )

    rows = []
    for lang, num_good in (("plain", 300), (None, 300), ("scarce", 30)):
        rows += [(make_text(0), lang, True) for _ in range(num_good)]
        rows += [(make_text(30), lang, False) for _ in range(40)]
    rows += [(make_text(n % 60), "code", True) for n in range(600)]
    rows += [(make_text(20 + n % 80), "code", False) for n in range(2400)]
    rows += [(make_text(90), "plain", None)]
    return create_small_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], DOCS_SCHEMA
    ).repartition(4)


@pytest.fixture(scope="module")
def calibration(holdout):
    return quality.calibrate_cutoffs(holdout)


@pytest.mark.parametrize("events, trials", [(0, 59), (3, 200), (40, 1000), (5, 5)])
def test_binomial_tails_and_bounds_are_exact(spark, events, trials):
    k, n = F.lit(events), F.lit(trials)
    exprs = binomial.binomial_cdf(
        k, n, F.lit(0.05)
    ), binomial.clopper_pearson_upper_bound(k, n, 0.01)
    tail, upper_bound = spark.range(1).select(*exprs).first()
    assert tail == pytest.approx(exact_binomial_tail(events, trials, 0.05))
    expected = 1.0 if events == trials else 0.01
    assert exact_binomial_tail(events, trials, upper_bound) == pytest.approx(
        expected, rel=1e-5
    )


def test_binomial_cdf_handles_underflow(spark):
    cdf_at_median = binomial.binomial_cdf(F.lit(50_000), F.lit(1_000_000), F.lit(0.05))
    assert spark.range(1).select(cdf_at_median).first()[0] == pytest.approx(
        0.5, abs=0.01
    )


def test_calibrates_cutoffs_per_stratum_within_false_rejection_bound(calibration):
    by_stratum = {row.stratum: row for row in calibration.collect()}
    assert by_stratum.keys() == {"plain", None, "code"}
    assert (
        by_stratum["plain"].cutoffs.symbols
        < 0.3
        < 0.55
        < by_stratum["code"].cutoffs.symbols
    )
    for row in by_stratum.values():
        assert exact_binomial_tail(row.good_rejected, row.n_good, 0.05) <= 0.05 / 4
        assert row.good_rejected / row.n_good < row.false_rejection_bound <= 0.05


def test_rejection_counts_match_calibration(holdout, calibration):
    evaluated_df = quality.evaluate_quality(holdout.dropna(subset="good"), calibration)
    rejection_counts = Counter(
        collect_sorted_rows(evaluated_df.filter("NOT kept"), "lang", "good")
    )
    for row in calibration.collect():
        assert rejection_counts[row.stratum, True] == row.good_rejected
        assert rejection_counts[row.stratum, False] == row.bad_rejected >= 40
    assert rejection_counts["scarce", False] == 0


def test_computes_counts_for_edge_case_rows(spark, calibration):
    text_gen = RandomTextGenerator(2)
    texts = [
        None,
        "",
        " \n\t\n ",
        "a b c d e a b c d e",
        "x " * 30,
        "é\u00a0😀 <|>\r\nq\n\nq\n",
    ]
    texts += [
        text_gen(60_000),
        text_gen(40),
        "\n".join([text_gen(7)] * 3 + [text_gen(200)]),
    ]
    rows = [
        (None if n % 2 else 1, text, None, True) for n, text in enumerate(texts * 2)
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCS_SCHEMA),
        "stratum",
        "KEPT",
        "n_words",
        "cutoffs",
    )
    evaluated_df = quality.evaluate_quality(docs_df, calibration)
    assert collect_sorted_rows(evaluated_df, *COUNT_COLS) == sorted(
        map(plain_counts, texts * 2)
    )
    assert set(collect_sorted_rows(evaluated_df, "row", "stratum", "a.b")) == {
        ("row", "stratum", "a.b")
    }
    filtered_df = quality.keep_good(docs_df, calibration)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 6
    assert not uses_python_udf(
        filtered_df
    ) and "Exchange hash" not in get_physical_plan(filtered_df)


def test_empty_input_returns_empty_calibration_and_result(spark):
    docs_df = create_small_dataframe(spark, [], DOCS_SCHEMA)
    labeled_df = quality.join_quality_labels(
        docs_df, create_small_dataframe(spark, [], "doc_id long, quality int")
    )
    calibration = quality.calibrate_cutoffs(labeled_df)
    assert (
        calibration.isEmpty()
        and quality.evaluate_quality(docs_df, calibration).isEmpty()
    )


def test_corpus_counts_match_reference_and_filter_is_accurate(spark, medium_dir):
    result = queries.quality_verdicts(spark, medium_dir).toArrow()
    docs_by_id = {
        doc["doc_id"]: doc for doc in read_table_rows(medium_dir, "documents")
    }
    expected = sorted(
        (doc_id, *plain_counts(doc["text"])) for doc_id, doc in docs_by_id.items()
    )
    assert collect_sorted_rows(result, "doc_id", *COUNT_COLS) == expected
    predictions = dict(collect_sorted_rows(result, "doc_id", "kept"))
    english_labels = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if docs_by_id[row["doc_id"]]["lang"] == "en"
    ]
    num_correct = sum(
        predictions[row["doc_id"]] == bool(row["quality"]) for row in english_labels
    )
    assert num_correct >= 0.97 * len(english_labels)
