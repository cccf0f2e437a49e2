"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import re
import time
import timeit
import unicodedata
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tailback.llm import corpus, decontamination, latent, passages, queries
from tailback.llm.decontamination import (
    BenchmarkItem,
    Settings,
    detect_contamination,
    decontaminate,
    compute_leak_evidence,
)
from tailback.llm.overlap import common_run, common_subsequence
from tailback.session import changed_settings
from tailback.sources.tables import create_small_dataframe
from tests.llm.support import (
    RandomTextGenerator,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def collect_leak_pairs(result) -> set[tuple]:
    return {
        (row.doc_id, leak.item_id) for row in result.collect() for leak in row.leaks
    }


def dense_tfidf(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    matrix = np.array(
        [np.bincount(row, minlength=passages.VOCAB_SIZE) ** 0.5 * idf for row in terms]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abcd", max_size=20))
def test_overlap_metrics_match_brute_force(item, text):
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not (a and b):
            return 0
        best_with_skip = max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        return max(best_with_skip, lcs_length(a[1:], b[1:]) + (a[0] == b[0]))

    substrings = (
        item[start:end] for end in range(len(item) + 1) for start in range(end + 1)
    )
    assert common_subsequence(item, text) == lcs_length(item, text)
    assert common_run(item, text) == max(
        len(substring) for substring in substrings if substring in text
    )


def test_common_run_avoids_one_pass_per_word_on_long_matches():
    item = list(range(3000))
    text = [-1, *item[100:], -1]

    def measure_cpu_time(overlap_func) -> float:
        return min(
            timeit.repeat(
                lambda: overlap_func(item, text), timer=time.thread_time, number=1
            )
        )

    assert common_run(item, text) == 2900
    assert measure_cpu_time(common_run) < 50 * measure_cpu_time(common_subsequence)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.text("aZ 7.\0éİΣ“—ﬁＡ½漢がな한😀\u0301\u0323\xa0")
    )
)
def test_per_run_normalisation_matches_full_text_normalisation(texts):
    def normalise_full_text(text: str) -> bytes:
        lower = pc.utf8_lower(pc.utf8_normalize(text, "NFKD"))
        spaced = pc.replace_substring_regex(
            lower, passages._IDEOGRAPH_OR_PUNCTUATION_PATTERN, r" \1 "
        )
        return re.sub(rb"[^a-z0-9\x80-\xff]", b" ", spaced.as_py().encode())

    column = pa.array(["é", *texts, "é"])[1:-1]
    expected = [normalise_full_text(text or "") for text in texts]
    assert passages.normalise_texts(column) == expected
    assert (
        passages.normalise_texts(pa.chunked_array([column[:2], column[2:]])) == expected
    )


def test_unicode_normalisation_skips_ascii_and_duplicate_runs(monkeypatch):
    recorded_inputs = []
    original_normalize = pc.utf8_normalize

    def normalize_spy(texts: pa.Array, form: str) -> pa.Array:
        recorded_inputs.extend(texts.to_pylist())
        return original_normalize(texts, form)

    monkeypatch.setattr(pc, "utf8_normalize", normalize_spy)
    normalised = passages.normalise_texts(
        pa.array([f"Café No. {n} isn’t open" for n in range(100)])
    )
    assert normalised[7].decode().split() == [
        "cafe\u0301",
        "no",
        "7",
        "isn",
        "t",
        "open",
    ]
    assert recorded_inputs == ["é", "’"]


def test_chunking_keeps_all_rows_aligned_with_their_texts(monkeypatch):
    monkeypatch.setattr(passages, "_BYTES_AT_ONCE", 100)
    monkeypatch.setattr(passages, "_BYTES_PER_PATTERN", 450)
    batch = pa.record_batch({"text": [f"É{n} " * (n % 30) or None for n in range(100)]})
    chunks, texts = zip(*passages.iter_normalised_chunks(batch))
    assert len(chunks) > 20 and pa.concat_batches(chunks) == batch
    assert list(texts) == [passages.normalise_texts(chunk["text"]) for chunk in chunks]


def test_passages_cover_every_word_and_ignore_case_and_punctuation():
    texts = [
        "École — “extraordinarily” big!",
        None,
        "école extraordinarily BIG",
        "",
        "w " * 70,
    ]
    extracted = passages.extract_passages(passages.normalise_texts(pa.array(texts)))
    assert list(zip(extracted.text, extracted.start)) == [
        (0, 0),
        (2, 0),
        (4, 0),
        (4, 16),
        (4, 32),
        (4, 38),
    ]
    assert (extracted.terms[0] == extracted.terms[1]).all() and len(
        set(extracted.terms[0])
    ) == 4


def test_distributed_svd_approximates_exact_svd(spark):
    topic_generators = [RandomTextGenerator(seed) for seed in range(6)]
    texts = [topic_generators[n % 6](30) for n in range(240)]
    docs = documents(spark, enumerate(texts))
    terms = passages.extract_passages(passages.normalise_texts(pa.array(texts))).terms
    idf, num_passages = latent.compute_idf(docs)
    for term, doc_freq in Counter(
        term for row in terms for term in set(row[:30])
    ).items():
        assert idf[term] == pytest.approx(np.log1p(241 / (1 + doc_freq)))
    passages_df = latent.build_passage_rows(docs).withColumn("weight", F.lit(1.0))
    basis = latent.right_singular_vectors(passages_df, num_passages, idf, rank=6)
    matrix = dense_tfidf(terms, idf)
    projected = passages.sparse_matmul(terms, passages.tf_idf(terms, idf), basis)
    assert np.allclose(projected, matrix @ basis, atol=1e-5)
    assert np.allclose(basis.T @ basis, np.eye(6), atol=1e-5)
    assert (projected**2).sum() > 0.9 * np.linalg.eigvalsh(matrix @ matrix.T)[-6:].sum()


def test_transposed_matmul_matches_dense_result_for_rare_and_frequent_terms():
    rng = np.random.default_rng(0)
    terms = np.minimum(
        rng.zipf(1.3, (700, passages.WIDTH)), passages.PADDING_TERM
    ).astype(np.int32)
    weights = rng.integers(0, 3, terms.shape).astype(np.float32)
    matrix = rng.integers(-5, 5, (700, 3)).astype(np.float32)
    expected = np.zeros((passages.VOCAB_SIZE, 3))
    np.add.at(expected, terms, weights[:, :, None] * matrix[:, None])
    total = np.ones(expected.shape, dtype=np.float32)
    passages.add_transposed_matmul(total, terms, weights, matrix)
    assert (total == expected + 1).all()


def test_transposed_matmul_handles_many_rows_without_frequent_terms():
    rng = np.random.default_rng(0)
    terms = rng.integers(0, passages.VOCAB_SIZE, (70_000, 2), dtype=np.int32)
    weights = rng.integers(-2, 3, terms.shape).astype(np.float32)
    matrix = rng.integers(-5, 5, (len(terms), 3)).astype(np.float32)
    expected, total = np.zeros((2, passages.VOCAB_SIZE, 3), dtype=np.float32)
    np.add.at(expected, terms, weights[:, :, None] * matrix[:, None])
    passages.add_transposed_matmul(total, terms, weights, matrix)
    assert (total == expected).all()


def test_every_document_in_large_corpus_contributes_to_latent_space(spark):
    words = [f"w{n}" for n in range(40)]
    docs = documents(spark, enumerate(f"{word} " * 48_000 for word in words))
    benchmark = create_small_dataframe(
        spark, [(1, "quixotic zebra jumps")], "item_id long, text string"
    )
    (index,) = decontamination.build_latent_indexes(docs, benchmark)
    terms = passages.extract_passages(passages.normalise_texts(pa.array(words))).terms[
        :, 0
    ]
    assert np.linalg.norm(index.basis[terms], axis=1) == pytest.approx(
        [1] * 40, abs=1e-3
    )


def test_small_corpus_is_aggregated_in_one_task_regardless_of_partitioning(
    spark, monkeypatch
):
    partition_counts = []

    def record_partition_count(func):
        def wrapper(df, *args):
            partition_counts.append(df.rdd.getNumPartitions())
            return func(df, *args)

        return wrapper

    for module, name in (
        (decontamination, "inverse_frequencies_in"),
        (latent, "_gram_times"),
    ):
        monkeypatch.setattr(module, name, record_partition_count(getattr(module, name)))
    docs = documents(spark, ((n, f"w{n} " * 48_000) for n in range(40))).repartition(8)
    benchmark = create_small_dataframe(
        spark, [(1, "quixotic zebra jumps", None)], corpus.BENCHMARK_SCHEMA
    )
    assert len(list(decontamination.build_latent_indexes(docs, benchmark))) == 1
    assert partition_counts == [1, 1, 1]


def test_coalesce_uses_all_cores_then_caps_passages_per_task(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(1000, numPartitions=20 * cores)
    target_capacity = cores * latent.PASSAGES_PER_TASK
    max_capacity = cores * latent.MAX_PASSAGES_PER_TASK
    passage_counts = (
        0,
        target_capacity,
        max_capacity,
        max_capacity + 1,
        10 * max_capacity,
    )
    partition_counts = [
        latent.coalesce_passages(df, count).rdd.getNumPartitions()
        for count in passage_counts
    ]
    assert partition_counts == [1, cores, cores, 2 * cores, 10 * cores]


def test_leaks_in_edge_case_rows_are_independent_of_task_count(spark, monkeypatch):
    text_gen = RandomTextGenerator(4)
    items = [text_gen(30) for _ in range(20)]
    rows = [(n % 15 or None, f"{text_gen(200)} {item}") for n, item in enumerate(items)]
    rows += [rows[1], (20, None), (21, ""), (22, text_gen(500))]
    docs = documents(spark, rows).repartition(4)
    benchmark = create_small_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    single_task_result = sorted(
        detect_contamination(docs, benchmark).collect(), key=repr
    )
    monkeypatch.setattr(latent, "PASSAGES_PER_TASK", 50)
    assert (
        sorted(detect_contamination(docs, benchmark).collect(), key=repr)
        == single_task_result
    )
    assert Counter(row.contaminated for row in single_task_result) == {
        True: 21,
        False: 3,
    }


def test_loose_paraphrase_is_flagged_only_when_answer_is_present():
    words = [b"w%d" % n for n in range(20)]
    item = BenchmarkItem(1, words, [b"forty", b"two"])
    paraphrase = words[::2]
    assert compute_leak_evidence(item, paraphrase, Settings()) is None
    assert compute_leak_evidence(item, paraphrase + item.answer, Settings())[
        "has_answer"
    ]
    assert compute_leak_evidence(item, words[:3] + item.answer, Settings()) is None


def test_widely_scattered_subsequence_is_not_flagged():
    words = [b"w%d" % n for n in range(15)]
    scattered = [token for word in words for token in (word, b"a", b"b", b"c", b"d")]
    assert (
        compute_leak_evidence(
            BenchmarkItem(1, words, words[-4:]), scattered, Settings()
        )
        is None
    )


def test_latent_search_recall_against_exact_search(spark, medium_dir):
    docs = corpus.documents(spark, medium_dir)
    benchmark = corpus.benchmark(spark, medium_dir)
    (index,) = decontamination.build_latent_indexes(docs, benchmark)
    terms = passages.extract_passages(
        passages.normalise_texts(docs.toArrow()["text"])
    ).terms
    item_vectors = dense_tfidf(index.passages.terms, index.idf).T.astype(
        np.float32, order="C"
    )
    exact_similarities = passages.sparse_matmul(
        terms, passages.tf_idf(terms, index.idf), item_vectors
    )
    expected = set(zip(*np.nonzero(exact_similarities >= index.needed)))
    actual = {(row, passage) for row, passage, _ in index.candidates(terms)}
    assert len(expected) > 100 and len(actual & expected) >= 0.95 * len(expected)


def test_recall_against_brute_force_with_more_items_than_dimensions(spark):
    text_gen = RandomTextGenerator(1)
    items = [text_gen.words(text_gen.random.randint(15, 60)) for _ in range(300)]
    texts = []
    for n, item in enumerate(items):
        substitution_rate = (0, 0.15, 0.3)[n % 3]
        paraphrase = [
            text_gen(1) if text_gen.random.random() < substitution_rate else word
            for word in item
        ]
        texts.append(" ".join([text_gen(n % 40), *paraphrase, text_gen(30)]))
    benchmark = create_small_dataframe(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    docs = documents(spark, enumerate(texts + [text_gen(400) for _ in range(300)]))
    actual = collect_leak_pairs(detect_contamination(docs, benchmark))
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(str.split, texts))
        for item_id, item in enumerate(items)
        if compute_leak_evidence(
            BenchmarkItem(item_id, item, item[-4:]), words, Settings()
        )
    }
    assert (
        len(expected) > 280
        and actual <= expected
        and len(actual) >= 0.97 * len(expected)
    )


def test_handles_edge_case_documents_and_items_across_multiple_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1500)
    text_gen = RandomTextGenerator(2)
    question = text_gen.words(30)
    long_item = text_gen.words(300)
    short_item = "quixotic zebra jumps"
    items = [
        (1, " ".join(question), "blue whale"),
        (2, " ".join(long_item), None),
        (None, short_item, ""),
    ]
    items += [
        (3, None, None),
        (4, "", "x"),
        (5, short_item, None),
        (5, short_item, None),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, text_gen(500)),
        (3, f"{text_gen(50_000)} {' '.join(long_item[99:125])}"),
    ]
    rows += [
        (None, f"{' '.join(question[::2])}? BLUE WHALE!"),
        (4, short_item),
        (4, short_item),
    ]
    rows += [(5, f"{'spam ' * 40}{short_item}{' spam' * 40}")]
    docs = with_conflicting_columns(documents(spark, rows), "doc", "count", "leaks")
    benchmark = with_conflicting_columns(
        create_small_dataframe(spark, items, corpus.BENCHMARK_SCHEMA), "doc"
    )
    expected = {(3, 2), (None, 1), (4, None), (4, 5), (5, None), (5, 5)}
    assert collect_leak_pairs(detect_contamination(docs, benchmark)) == expected
    clean_docs = decontaminate(docs, benchmark)
    assert (
        clean_docs.columns == docs.columns
        and collect_sorted_rows(clean_docs, "doc_id", "text") == rows[:3]
    )


def test_detects_items_in_unsegmented_text_and_other_unicode_forms(spark):
    text_gen = RandomTextGenerator(3)

    def generate_ideographs(count: int) -> str:
        return "".join(
            chr(0x4E00 + int(3000 ** text_gen.random.random())) for _ in range(count)
        )

    cjk_item = generate_ideographs(40)
    ascii_item = text_gen(20)
    accented_item = text_gen(20).replace(" ", "é ")
    paraphrase = "".join(
        generate_ideographs(1) if i % 5 == 2 else char
        for i, char in enumerate(cjk_item)
    )
    full_width = ascii_item.translate(
        {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
    )
    texts = [
        generate_ideographs(200) + quote + generate_ideographs(200)
        for quote in (cjk_item, paraphrase, "")
    ]
    for quote in (full_width, unicodedata.normalize("NFD", accented_item), ""):
        texts.append(f"{text_gen(200)} {quote} {text_gen(200)}")
    benchmark = create_small_dataframe(
        spark,
        enumerate([cjk_item, ascii_item, accented_item]),
        "item_id long, text string",
    )
    actual = collect_leak_pairs(
        detect_contamination(documents(spark, enumerate(texts)), benchmark)
    )
    assert actual == {(0, 0), (1, 0), (3, 1), (4, 2)}


@pytest.mark.parametrize("chosen", [None, "1000"])
def test_detection_preserves_session_arrow_batch_size(spark, chosen):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    item = "quixotic zebra jumps"
    benchmark = create_small_dataframe(
        spark, [(7, item, None)], corpus.BENCHMARK_SCHEMA
    )
    with changed_settings(spark, {config_key: chosen} if chosen else {}):
        assert collect_leak_pairs(
            detect_contamination(documents(spark, [(1, item)]), benchmark)
        ) == {(1, 7)}
        assert spark.conf.get(config_key, None) == chosen


def test_empty_tables_produce_no_leaks(spark):
    empty_benchmark, single_item_benchmark = (
        create_small_dataframe(spark, rows, corpus.BENCHMARK_SCHEMA)
        for rows in ([], [(1, "a", "b")])
    )
    assert detect_contamination(documents(spark, []), single_item_benchmark).isEmpty()
    assert collect_sorted_rows(
        detect_contamination(documents(spark, [(1, "a")]), empty_benchmark)
    ) == [(1, False, [])]


def test_contamination_query_matches_exact_substring_search(spark, medium_dir):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        (item["item_id"], normalise(item["text"]))
        for item in read_table_rows(medium_dir, "benchmark")
    ]
    docs = [
        (doc["doc_id"], normalise(doc["text"]))
        for doc in read_table_rows(medium_dir, "documents")
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    assert (
        expected
        and collect_leak_pairs(queries.benchmark_contamination(spark, medium_dir))
        == expected
    )
