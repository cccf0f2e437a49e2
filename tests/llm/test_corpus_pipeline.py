from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tailback.llm import corpus, decontamination, joins
from tailback.sources.tables import create_small_dataframe
from tests.llm.support import RandomTextGenerator, documents, with_conflicting_columns
from tests.llm.test_packing import encode_with_separator
from tests.support import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLS = "doc count kept good stratum cutoffs copied fingerprint repeat ids offset _word".split()


def write_dataset(spark, output_dir, documents=(), labels=(), benchmark=()) -> str:
    for name, rows, schema in [
        ("documents", documents, corpus.DOCUMENTS_SCHEMA),
        ("labels", labels, corpus.LABELS_SCHEMA),
        ("benchmark", benchmark, corpus.BENCHMARK_SCHEMA),
    ]:
        create_small_dataframe(spark, rows, schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write an edge-case dataset and return its path.

    Includes nulls in every column, an empty text, a very long text, a duplicate row,
    a duplicate text under another ID and a benchmark leak.
    """
    text_gen = RandomTextGenerator(2)
    duplicate_text, item = text_gen(60), text_gen(30)
    texts = [
        (None, text_gen(50)),
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, duplicate_text),
    ]
    texts += [(5, text_gen(100_000)), (6, f"{text_gen(40)} {item} {text_gen(40)}")]
    return write_dataset(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=[(*row, None, None, None) for row in texts],
        labels=[(None, None, None), (3, 1, 0), (3, 1, 0), (5, None, 1)],
        benchmark=[(None, None, None), (1, "", None), (2, item, None), (2, item, None)],
    )


@pytest.mark.parametrize(
    "name, broadcast_bytes, kept",
    [
        ("quality_rules", joins.BROADCAST_BYTES, [None, 3, 3, 4, 5, 6]),
        ("quality_rules", 0, [None, 3, 3, 4, 5, 6]),
        ("line_dedup", joins.BROADCAST_BYTES, [None, 1, 2, 3, 3, 5, 6]),
        ("simhash_near_dedup", joins.BROADCAST_BYTES, [None, 1, 3, 5, 6]),
        ("benchmark_decontamination", joins.BROADCAST_BYTES, [None, 1, 2, 3, 3, 4, 5]),
        ("benchmark_decontamination", 0, [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stages_handle_edge_case_rows(
    spark, odd_dir, monkeypatch, name, broadcast_bytes, kept
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs = with_conflicting_columns(corpus.documents(spark, odd_dir), *CONFLICTING_COLS)
    text_by_id = dict(collect_sorted_rows(docs, "doc_id", "text"))
    result = STAGES[name](spark, docs, odd_dir)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result, "doc_id", "text", *CONFLICTING_COLS) == [
        (n, text_by_id[n], *CONFLICTING_COLS) for n in kept
    ]


def test_packing_preserves_all_edge_case_rows(spark, odd_dir):
    docs = with_conflicting_columns(corpus.documents(spark, odd_dir), *CONFLICTING_COLS)
    token_counts = [
        (doc_id, len(encode_with_separator(text or "")))
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    segments = STAGES["packing"](spark, docs, odd_dir)
    assert (
        collect_sorted_rows(segments.filter("start = 0"), "doc_id", "doc_tokens")
        == token_counts
    )
    assert segments.groupBy().sum("length").first()[0] == sum(
        count for _, count in token_counts
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(spark, tmp_path)).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_pipeline(**conditions: str):
        def make_filter_stage(condition: str):
            return lambda spark, docs, data_dir: docs.filter(condition)

        stages = [
            (name, make_filter_stage(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, odd_dir, str(tmp_path))

    failing_condition = "assert_true(doc_id < 5, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(first="doc_id > 3", second=failing_condition)
    assert collect_sorted_rows(
        run_pipeline(first=failing_condition, second="doc_id < 6"), "doc_id"
    ) == [(4,), (5,)]


def test_pipeline_applies_every_filter_and_packs_clean_documents(spark, tmp_path):
    text_gen = RandomTextGenerator(1)
    clean_texts = [f"{text_gen(60)}\n{text_gen(40)}" for _ in range(100)]
    low_quality_texts = [text_gen(80).upper() for _ in range(20)]
    long_text = text_gen(3000)
    item = text_gen(30)
    unique_line = text_gen(50)
    expected_by_input = {
        "too short": None,
        text_gen(90).upper(): None,
        clean_texts[0]: None,
        f"{unique_line}\n{clean_texts[1]}": unique_line,
        long_text: long_text,
        f"{long_text} again": None,
        f"{text_gen(70)} {item} {text_gen(70)}": None,
    }
    texts = [*clean_texts, *low_quality_texts, *expected_by_input]
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": "xx",
                "source": "test",
                "n_chars": len(text),
            }
            for n, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": n, "quality": np.int32(n < len(clean_texts))} for n in range(120)
        ],
        "benchmark": [{"item_id": 0, "text": item}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    tokens_by_doc = {}
    segments = corpus_pipeline.run(spark, str(tmp_path))
    for doc_id, _, token_ids in collect_sorted_rows(segments, "doc_id", "start", "ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_ids, "<u4").tolist()
        )
    expected_texts = [
        *clean_texts,
        *[None] * len(low_quality_texts),
        *expected_by_input.values(),
    ]
    assert tokens_by_doc == {
        n: encode_with_separator(text) for n, text in enumerate(expected_texts) if text
    }


def test_decontamination_fits_svd_on_all_passages(spark, small_dir):
    docs = documents(spark, [(n, f"w{n} " * 48_016) for n in range(40)])
    original_svd = decontamination.right_singular_vectors
    with patch.object(
        decontamination, "right_singular_vectors", side_effect=original_svd
    ) as svd_spy:
        assert (
            corpus_pipeline.remove_benchmark_leaks(spark, docs, small_dir).count() == 40
        )
    assert svd_spy.call_args.args[1] > 40 * 3000
