import random
import re
from itertools import pairwise

import pytest

from tailback.llm import queries
from tailback.llm.license_texts import APACHE_HEADER, ISC, MIT, TEMPLATES
from tailback.llm.licenses import LONG_TEMPLATE_WORDS, scan_licenses
from tests.llm.support import (
    RandomTextGenerator,
    documents,
    uses_python_udf,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def bigrams(text: str) -> set:
    return set(pairwise(tokenize_words(text)))


TEMPLATE_BIGRAMS = [(license, bigrams(text)) for license, text in TEMPLATES]
ALL_TEMPLATE_BIGRAMS = set().union(
    *(template_bigrams for _, template_bigrams in TEMPLATE_BIGRAMS)
)
LONG_TEMPLATES = [(name, tokenize_words(text)) for name, text in TEMPLATES]
SHORT_TEMPLATES = [
    (name, words) for name, words in LONG_TEMPLATES if len(words) < LONG_TEMPLATE_WORDS
]
LONG_TEMPLATES = [
    (name, words) for name, words in LONG_TEMPLATES if len(words) >= LONG_TEMPLATE_WORDS
]


def find_candidate_passages(text: str) -> set[str]:
    """Return template-length passages that share a long template's first or last three words."""
    words = tokenize_words(text)
    return {
        " ".join(words[max(start, 0) : start + len(template_words)])
        for _, template_words in LONG_TEMPLATES
        for pos, word in enumerate(words)
        if word in (template_words[0], template_words[-3])
        for anchor, start in (
            (template_words[:3], pos),
            (template_words[-3:], pos + 3 - len(template_words)),
        )
        if words[pos : pos + 3] == anchor
    }


def match_short_templates(text: str, min_dice: float) -> list[tuple[float, str]]:
    """Match short templates with a sliding window, dropping matches that overlap a better one."""
    text_bigrams = list(pairwise(tokenize_words(text)))
    best_by_start = {}
    shared_bigrams = ALL_TEMPLATE_BIGRAMS.intersection(text_bigrams)
    for license, words in SHORT_TEMPLATES:
        template_bigrams = set(pairwise(words))
        window_size = len(words) - 1
        for start in (
            range(len(text_bigrams) - window_size + 1)
            if template_bigrams & shared_bigrams
            else ()
        ):
            window = set(text_bigrams[start : start + window_size])
            if (
                dice := 2
                * len(window & template_bigrams)
                / (len(window) + len(template_bigrams))
            ) >= min_dice:
                match = ((-dice, license), start + len(words))
                best_by_start[start] = min(match, best_by_start.get(start, match))
    return [
        rank
        for start, (rank, end) in best_by_start.items()
        if not any(
            lo < end and start < hi and other_rank < rank
            for lo, (other_rank, hi) in best_by_start.items()
        )
    ]


def reference_scan(text: str, min_dice: float) -> list[tuple[str, float]]:
    """Score every passage against every template by brute force, without pruning."""
    delimiters = (r"\n(?:[^\w\n]|_)*\n", r"\n", r"(?<=[.!?])\s")
    segments = {
        text,
        *(segment for pattern in delimiters for segment in re.split(pattern, text)),
    }
    passages = map(bigrams, segments | find_candidate_passages(text))
    best_matches = [
        min(
            (-2 * len(passage & template) / (len(passage) + len(template)), license)
            for license, template in TEMPLATE_BIGRAMS
        )
        for passage in passages
        if passage & ALL_TEMPLATE_BIGRAMS
    ]
    best_by_license = {}
    for neg_dice, license in sorted(
        best_matches + match_short_templates(text, min_dice)
    ):
        best_by_license.setdefault(license, -neg_dice)
    return [
        (license, dice) for license, dice in best_by_license.items() if dice >= min_dice
    ]


def collect_licenses(df) -> dict:
    return {row.doc_id: list(map(tuple, row.licenses)) for row in df.collect()}


def test_detects_licenses_in_files_comments_and_sentences(spark):
    text_gen = RandomTextGenerator(1)
    comment = "\n".join(f"# {line}" for line in APACHE_HEADER.splitlines())
    cases = [
        (
            "MIT",
            "Copyright (c) 2001 Made-Up Author\n\n" + " ".join(MIT.upper().split()),
        ),
        ("Apache-2.0", f"{comment}\n\n{text_gen(500)}"),
        (
            "CC-BY-NC-4.0",
            f"{text_gen(50)}. Licenced under CC BY-NC 4.0. {text_gen(50)}",
        ),
        ("CC-BY-4.0", f"{text_gen(50_000)}\nLicensed under CC BY 4.0"),
        (
            "GPL-2.0",
            "This work is licensed under the GNU General Public License, version 2.",
        ),
        (None, "Released under the Made-Up License."),
        (None, f"She lost her driving license. {text_gen(100)}"),
    ]
    result = scan_licenses(
        documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    )
    assert not uses_python_udf(result)
    assert collect_sorted_rows(result, "doc_id", "license") == [
        (n, name) for n, (name, _) in enumerate(cases)
    ]


def test_detects_long_licenses_embedded_in_text(spark):
    text_gen = RandomTextGenerator(3)
    texts = [
        " ".join([text_gen(300), *words, text_gen(300)]) for _, words in LONG_TEMPLATES
    ]
    expected = {n: [(license, 1.0)] for n, (license, _) in enumerate(LONG_TEMPLATES)}
    assert (
        collect_licenses(scan_licenses(documents(spark, enumerate(texts)))) == expected
    )


def test_detects_notices_embedded_in_longer_sentences(spark):
    text_gen = RandomTextGenerator(5)
    reserved_id = "LicenseRef-All-Rights-Reserved"
    # The notices and the copyright holder are fictional.
    cases = [
        ("This library is released under the MIT License.", ["MIT"]),
        ("Copyright 2020 Acme Inc, all rights reserved", [reserved_id]),
        (
            "all rights reserved released under the MIT License " * 500,
            [reserved_id, "MIT"],
        ),
        ("It is available under the terms of the contract we signed", []),
    ]
    cases += [
        (" ".join([text_gen(30), *words, text_gen(30)]), [name])
        for name, words in SHORT_TEMPLATES
    ]
    result = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    expected = {
        n: [(name, 1.0) for name in names] for n, (_, names) in enumerate(cases)
    }
    assert collect_licenses(result) == expected


def test_detects_adjacent_and_truncated_licenses(spark):
    text_gen = RandomTextGenerator(4)
    mit = tokenize_words(MIT)
    isc = tokenize_words(ISC)
    cases = [(mit + isc, {"MIT", "ISC"}), (isc[8:], {"ISC"}), (mit[:3] * 2000, set())]
    texts = [" ".join([text_gen(300), *words, text_gen(300)]) for words, _ in cases]
    result = collect_licenses(scan_licenses(documents(spark, enumerate(texts))))
    assert [set(dict(result[n])) for n in range(3)] == [names for _, names in cases]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(1)
    text_gen = RandomTextGenerator(2)
    texts = []
    for _, template in TEMPLATES * 2:
        words = [word for word in template.split(" ") if rng.random() > 0.08]
        texts.append(
            " ".join(words[rng.randint(0, 2) :] + text_gen.words(rng.randint(0, 3)))
        )
    result = scan_licenses(documents(spark, enumerate(texts)), min_dice=min_dice)
    assert collect_licenses(result) == {
        n: reference_scan(text, min_dice) for n, text in enumerate(texts)
    }


def test_handles_edge_case_rows_and_templates(spark):
    rows = [
        (None, "same words"),
        (1, None),
        (2, ""),
        (3, "same words"),
        (3, "same words"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "license", "licenses")
    templates = [("b", "Same words!"), ("a", "same words"), ("c", "same"), ("d", None)]
    result = scan_licenses(docs_df, templates)
    assert collect_sorted_rows(result, "doc_id", "license") == [
        (n, "a" if text else None) for n, text in rows
    ]
    assert result.columns == [*docs_df.columns, "dice"]
    assert set(collect_sorted_rows(scan_licenses(docs_df, []), "license")) == {(None,)}
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_corpus_results_match_brute_force(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    expected = {doc["doc_id"]: reference_scan(doc["text"], 0.8) for doc in docs}
    assert any(expected.values())
    assert collect_licenses(queries.document_licenses(spark, medium_dir)) == expected
