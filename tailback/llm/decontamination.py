"""Detect benchmark items in documents, including paraphrases, using latent semantic retrieval.

1. The first pass splits the corpus into passages and computes each term's passage frequency.
2. A randomised SVD fits a latent space to all benchmark and corpus passages.
3. The second pass projects every document passage into that space. Benchmark passages with high
   cosine similarity become its candidates.
4. A candidate is a leak if its context shares a long common subsequence (LCS) with the item. A
   shorter one suffices if the context also contains the answer or a long verbatim quote.

The search does not shuffle text. Large benchmarks are processed in blocks of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailback.llm.columns import document_key, nest_rows, unnest_rows
from tailback.llm.joins import anti_join
from tailback.llm.latent import (
    coalesce_passages,
    inverse_frequencies_in,
    passage_count,
    build_passage_rows,
    right_singular_vectors,
)
from tailback.llm.overlap import common_run, windowed_lcs_length
from tailback.llm.passages import (
    PADDING_TERM,
    WIDTH,
    copy_aligned,
    normalise_texts,
    iter_normalised_chunks,
    extract_passages,
    tf_idf,
    sparse_matmul,
)
from tailback.operators.lineage import materialize, materialize_with_metrics

BLOCK_BYTES = 4 << 20
CLOSING_WORDS = 4

_EVIDENCE_SCHEMA = (
    "cosine double, lcs_share double, quoted_words int, has_answer boolean"
)
_SCORES_PER_BATCH = 1 << 19
_PAIRS_PER_BATCH = 1 << 10
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


@dataclass(frozen=True)
class Settings:
    """Retrieval parameters and leak detection thresholds."""

    rank: int = 128
    """Number of dimensions in the latent space."""
    min_cosine: float = 0.25
    """Cosine threshold for a full-width benchmark passage. Reduced for shorter ones, which score lower."""
    min_share: float = 0.6
    """Minimum fraction of an item's words that the LCS must cover."""
    min_share_with_answer: float = 0.4
    """Minimum LCS fraction when the context also contains the item's answer."""
    min_words: int = 8
    """Minimum LCS length. An item with fewer words must be quoted in full."""
    quoted_words: int = 13
    """A contiguous match of this many words is a leak, regardless of item length."""


class BenchmarkItem(NamedTuple):
    """A benchmark item tokenised into normalised words."""

    item_id: Any
    words: list[bytes]
    answer: list[bytes]


def compute_leak_evidence(
    item: BenchmarkItem, context: list[bytes], settings: Settings
) -> dict | None:
    """Return overlap metrics for `item` and `context`, or None if the overlap is not a leak."""
    lcs_length = windowed_lcs_length(item.words, context)
    if lcs_length < min(settings.min_words, len(item.words)):
        return None
    quoted_words = common_run(item.words, context)
    has_answer = common_run(item.answer, context) == len(item.answer)
    lcs_share = lcs_length / len(item.words)
    min_share = settings.min_share_with_answer if has_answer else settings.min_share
    is_quote = quoted_words >= min(settings.quoted_words, len(item.words))
    if is_quote or (lcs_share >= min_share and lcs_length >= settings.min_words):
        return {
            "lcs_share": lcs_share,
            "quoted_words": quoted_words,
            "has_answer": has_answer,
        }
    return None


class LatentIndex:
    """A latent semantic index over the passages of one benchmark block."""

    def __init__(
        self, block: pa.Table, idf: np.ndarray, basis: np.ndarray, settings: Settings
    ):
        texts = normalise_texts(block["text"])
        answers = normalise_texts(block["answer"])
        self.items = list(zip(block["item_id"].to_pylist(), texts, answers))
        self.idf = idf
        self.basis = basis
        self.settings = settings
        self.passages = extract_passages(texts)
        self.weights = tf_idf(self.passages.terms, idf)
        projected = sparse_matmul(self.passages.terms, self.weights, basis)
        # Projection shrinks a passage's norm. Rescale so that an exact copy has a cosine of 1.
        self.vectors = (
            projected / np.maximum((projected**2).sum(1), 1e-12)[:, None]
        ).T.copy()
        fill_ratio = (self.passages.terms != PADDING_TERM).mean(
            axis=1, dtype=np.float32
        )
        self.needed = settings.min_cosine * np.sqrt(fill_ratio)

    def item(self, index: int) -> BenchmarkItem:
        item_id, text, answer = self.items[index]
        words = text.split()
        return BenchmarkItem(item_id, words, answer.split() or words[-CLOSING_WORDS:])

    def candidates(self, terms: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (row index in `terms`, benchmark passage index, cosine) for each similar pair.

        Pairs are retrieved by latent cosine, then filtered by exact cosine to drop false positives.
        """
        batch_size = max(
            1, _SCORES_PER_BATCH // max(len(self.needed), self.settings.rank)
        )
        for batch_start in range(0, len(terms), batch_size):
            batch = terms[batch_start : batch_start + batch_size]
            weights = tf_idf(batch, self.idf)
            hits = np.flatnonzero(
                sparse_matmul(batch, weights, self.basis) @ self.vectors >= self.needed
            )
            for offset in range(0, len(hits), _PAIRS_PER_BATCH):
                rows, passage_ids = np.divmod(
                    hits[offset : offset + _PAIRS_PER_BATCH], len(self.needed)
                )
                term_matches = (
                    batch[rows, :, None] == self.passages.terms[passage_ids, None, :]
                )
                cosines = (
                    weights[rows, None]
                    @ term_matches
                    @ self.weights[passage_ids, :, None]
                ).ravel()
                is_match = cosines >= self.needed[passage_ids]
                yield from zip(
                    batch_start + rows[is_match],
                    passage_ids[is_match],
                    cosines[is_match].tolist(),
                )

    def leaks(self, texts: list[bytes]) -> Iterator[tuple[int, dict]]:
        """Yield (text index, evidence) for each leak. `texts` must come from `normalise_texts`."""
        doc_passages = extract_passages(texts)
        word_cache = {}
        for row, passage_id, cosine in self.candidates(doc_passages.terms):
            text_idx = doc_passages.text[row]
            item = self.item(self.passages.text[passage_id])
            if text_idx not in word_cache:
                word_cache = {text_idx: texts[text_idx].split()}
            start = doc_passages.start[row] - self.passages.start[passage_id]
            end = start + len(item.words) + len(item.answer)
            context = word_cache[text_idx][max(start - WIDTH, 0) : end + WIDTH]
            if evidence := compute_leak_evidence(item, context, self.settings):
                yield text_idx, evidence | {"item_id": item.item_id, "cosine": cosine}


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        "item_id", "text", answer.cast("string").alias("answer")
    ).distinct()
    total_bytes = F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))
    items, metrics = materialize_with_metrics(items, size=total_bytes)
    num_blocks = math.ceil((metrics["size"] or 1) / BLOCK_BYTES)
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks))
    return [items.where(block_id == i) for i in range(num_blocks)]


def build_latent_indexes(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> Iterator[LatentIndex]:
    """Yield one index per benchmark block, weighting the block and the corpus equally in the SVD."""
    corpus, corpus_metrics = materialize_with_metrics(
        build_passage_rows(docs), count=passage_count()
    )
    idf, corpus_size = inverse_frequencies_in(
        coalesce_passages(corpus, corpus_metrics["count"])
    )
    for block in _split_benchmark(benchmark):
        block_passages, block_metrics = materialize_with_metrics(
            build_passage_rows(block), count=passage_count()
        )
        block_size = block_metrics["count"]
        weighted_passages = corpus.withColumn(
            "weight", F.lit(1 / max(corpus_size, block_size, 1))
        ).unionByName(
            block_passages.coalesce(1).withColumn(
                "weight", F.lit(1 / max(block_size, 1))
            )
        )
        basis = right_singular_vectors(
            weighted_passages, corpus_size + block_size, idf, settings.rank
        )
        yield LatentIndex(block.toArrow(), idf, basis, settings)


def _search_index(
    docs: DataFrame, index: LatentIndex, columns: StructType
) -> DataFrame:
    # A plain broadcast pickles the index's class by reference, and executors may not have it installed.
    broadcast_index = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))
    arrow_schema = to_arrow_schema(columns)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_index = cloudpickle.loads(broadcast_index.value)
        local_index.basis = copy_aligned(local_index.basis)
        for batch in batches:
            for chunk, texts in iter_normalised_chunks(batch):
                leaks = local_index.leaks(texts)
                rows = [
                    leak | {"doc": chunk["doc"][text_idx].as_py()}
                    for text_idx, leak in leaks
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return docs.mapInArrow(search_partition, columns)


@contextmanager
def _use_small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size, unless the session already configures one.

    Arrow reuses buffers for small batches but allocates new memory for every large one. Batch size
    does not affect results, so no lock against other threads is needed while the jobs run.
    """
    if is_unset := spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)


def _find_leaks(docs: DataFrame, benchmark: DataFrame, settings: Settings) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    evidence_schema = StructType.fromDDL(_EVIDENCE_SCHEMA)
    schema = StructType(
        [keyed_docs.schema["doc"], benchmark.schema["item_id"], *evidence_schema]
    )
    max_evidence = (F.max(name).alias(name) for name in evidence_schema.names)
    with _use_small_arrow_batches(docs.sparkSession):
        indexes = build_latent_indexes(docs, benchmark, settings)
        leaks = reduce(
            DataFrame.union,
            [_search_index(keyed_docs, index, schema) for index in indexes],
        )
        return materialize(leaks.groupBy("doc", "item_id").agg(*max_evidence))


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and an array of `leaks` for every row of `docs`.

    Each leak holds an `item_id` and its strongest evidence. `benchmark` has the columns `item_id`,
    `text` and optionally `answer`, which defaults to the item's last four words. Matching ignores
    case, punctuation and Unicode form. Null and empty texts on either side never match.
    Each row is evaluated on its own text regardless of its id. Identical items are all reported,
    and other columns are ignored.
    """
    leaks = _find_leaks(docs, benchmark, settings)
    sorted_leaks = F.sort_array(
        F.collect_list(F.struct(*leaks.drop("doc").columns))
    ).alias("leaks")
    doc_keys = docs.select(document_key().alias("doc"))
    return doc_keys.join(leaks.groupBy("doc").agg(sorted_leaks), "doc", "left").select(
        "doc.doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Drop the rows of `docs` that `detect_contamination` flags, leaving the rest unchanged."""
    leaks = _find_leaks(docs, benchmark, settings)
    return unnest_rows(anti_join(nest_rows(docs, doc=document_key()), leaks, ["doc"]))
