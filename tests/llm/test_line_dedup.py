import random
from itertools import combinations
from os.path import commonprefix

import pytest

from tailback.llm import queries
from tailback.llm.line_dedup import remove_repeated_runs, without_repeated_runs
from tailback.llm.suffix_array import build_suffix_array
from tailback.sources.tables import create_small_dataframe
from tests.llm.support import (
    documents,
    uses_python_udf,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_deduplicate(
    docs: list[tuple[int, str]], min_chars: int
) -> list[tuple[int, str]]:
    """Remove the longest previously seen run starting at each line, if it reaches `min_chars`."""
    suffixes_by_line, result = {}, []
    for doc_id, text in sorted(docs):
        lines, removed_positions = text.split("\n"), set()
        for pos, line in enumerate(lines):
            seen_suffixes = suffixes_by_line.setdefault(line, [])
            run = max(
                (commonprefix([lines[pos:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            if sum(len(run_line) + 1 for run_line in run) >= min_chars:
                removed_positions.update(range(pos, pos + len(run)))
            seen_suffixes.append(lines[pos:])
        remaining_lines = (
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )
        result.append((doc_id, "\n".join(remaining_lines)))
    return result


def test_suffix_array_returns_sorted_suffixes_with_lcp(spark):
    rng = random.Random(1)
    sequences = [rng.choices([-7, 0, 5], k=rng.randint(0, 12)) for _ in range(40)]
    sequences += [[5] * 14, [5] * 14, [5] * 13 + [0]]
    sequences_df = create_small_dataframe(
        spark, enumerate(sequences), "sequence long, symbols array<long>"
    )
    first_occurrences = {}
    for sequence_id, symbols in enumerate(sequences):
        for pos in range(len(symbols)):
            first_occurrences.setdefault(tuple(symbols[pos:]), (sequence_id, pos))
    sorted_suffixes = sorted(first_occurrences)
    expected = [
        (*first_occurrences[suffix], len(commonprefix([prev_suffix, suffix])))
        for prev_suffix, suffix in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    actual = collect_sorted_rows(
        build_suffix_array(sequences_df), "rank", "sequence", "position", "lcp"
    )
    assert [row[1:] for row in actual] == expected


def test_highly_duplicated_input_matches_brute_force(spark):
    rng = random.Random(2)
    lines = ["", "a", "bb", "ccc", "d" * 6, "é" * 11, *(f"rare {n}" for n in range(60))]
    weights = [40] * 6 + [1] * 60
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 8))) for _ in range(150)
    ]
    docs = list(enumerate(texts + texts[:10] + ["\n".join(["overlap"] * 7)]))
    result = remove_repeated_runs(documents(spark, docs), min_chars=10)
    assert collect_sorted_rows(result, "doc_id", "text") == reference_deduplicate(
        docs, 10
    )


def test_removes_short_runs_with_high_document_frequency(spark):
    # Synthetic boilerplate: (run, document count, whether later occurrences are kept).
    cases = [("Sign up for our letter.", 20, False), ("Home\n\nContact", 20, False)]
    cases += [
        ("版权所有", 20, False),
        ("Yes.", 40, True),
        ("* * *", 40, True),
        ("", 40, True),
    ]
    cases += [
        ("Not quite common enough.", 19, True),
        ("Said twice\nSaid twice", 10, True),
    ]
    rows, expected = [], []
    for run, doc_count, is_kept in cases:
        for copy_index in range(doc_count):
            n = len(rows)
            rows.append((n, f"before {n}\n{run}\nafter {n}"))
            expected.append(
                rows[n] if is_kept or not copy_index else (n, f"before {n}\nafter {n}")
            )
    docs_df = documents(spark, rows * 2)
    assert collect_sorted_rows(without_repeated_runs(docs_df)) == sorted(expected * 2)


def test_mixed_short_and_long_runs_match_brute_force(spark):
    rng = random.Random(3)
    lines = [
        "",
        " ",
        "a",
        "b",
        "c d",
        "e f g",
        "h" * 20,
        *(f"rare {n}" for n in range(99)),
    ]
    docs = [
        rng.choices(lines, [60] * 7 + [1] * 99, k=rng.randint(1, 9)) for _ in range(300)
    ]
    occurrences_by_run, removed_positions = {}, set()
    for n, doc in enumerate(docs):
        for start, end in combinations(range(len(doc) + 1), 2):
            occurrences_by_run.setdefault(tuple(doc[start:end]), []).append((n, start))
    for run, occurrences in occurrences_by_run.items():
        has_words = (
            run[0].strip() and run[-1].strip() and len(" ".join(run).split()) >= 3
        )
        if len("\n".join(run)) + 1 >= 16 or (has_words and len(dict(occurrences)) >= 4):
            removed_positions.update(
                (n, start + offset)
                for n, start in occurrences[1:]
                for offset in range(len(run))
            )
    expected = [
        (
            n,
            "\n".join(
                line
                for pos, line in enumerate(doc)
                if (n, pos) not in removed_positions
            ),
        )
        for n, doc in enumerate(docs)
    ]
    docs_df = documents(spark, enumerate(map("\n".join, docs)))
    result = remove_repeated_runs(docs_df, min_chars=16, min_words=3, min_docs=4)
    assert collect_sorted_rows(result, "doc_id", "text") == expected


def test_handles_edge_case_rows(spark):
    shared_text = "s" * 30 + "\n" + "t" * 30
    unique_text = "o" * 60
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, shared_text),
        (3, shared_text),
        (None, f"a\n{shared_text}\nb"),
        (None, unique_text),
    ]
    rows += [(4, f"{long_text}\n{shared_text}"), (5, shared_text), (6, "s" * 30)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "doc", "copied", "removed_lines"
    )
    result = remove_repeated_runs(docs_df)
    assert not uses_python_udf(result)
    result = result.toArrow()
    assert collect_sorted_rows(result, "doc_id", "text", "removed_lines") == [
        (None, "a\nb", 2),
        (None, unique_text, 0),
        (1, None, 0),
        (2, "", 0),
        (3, shared_text, 0),
        (3, shared_text, 0),
        (4, long_text, 2),
        (5, "", 2),
        (6, "s" * 30, 0),
    ]
    assert [{"first_line": 30_000, "last_line": 30_001}] in result[
        "removed_runs"
    ].to_pylist()
    assert set(collect_sorted_rows(result, "doc", "copied")) == {("doc", "copied")}


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs_df = documents(spark, [(1, "x" * 60), (2, "x" * 60), (3, ""), (4, None)])
    assert collect_sorted_rows(without_repeated_runs(docs_df)) == [
        (1, "x" * 60),
        (3, ""),
        (4, None),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()


def test_rejects_zero_min_chars(spark):
    with pytest.raises(ValueError):
        remove_repeated_runs(documents(spark, []), min_chars=0)


def test_corpus_results_match_brute_force(spark, small_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_dir, "documents")
    ]
    expected = reference_deduplicate(docs, 50)
    assert expected != sorted(docs)
    assert (
        collect_sorted_rows(
            queries.deduplicated_lines(spark, small_dir), "doc_id", "text"
        )
        == expected
    )
