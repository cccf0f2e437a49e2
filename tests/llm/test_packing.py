import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tailback.llm import queries
from tailback.llm.packing import BestFitPacker, Piece, pack, explode_pieces
from tailback.llm.tokenizing import DEFAULT_TOKENIZER, build_encoder
from tests.llm.support import (
    RandomTextGenerator,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / DEFAULT_TOKENIZER).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODE = build_encoder(TOKENIZER_JSON)


def encode_with_separator(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def as_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def make_pieces(*lengths: int) -> list[Piece]:
    return [Piece(n, 0, length, length, b"") for n, length in enumerate(lengths)]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window] for window in windows]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.sampled_from(["<|endoftext|>", "  ", "\n", "'s", "'LL"]))
)
def test_fast_encoder_matches_reference_tokenizer(fragments):
    text = "".join(fragments)
    assert [*ENCODE(text), 0] == encode_with_separator(text)


def test_encodes_whitespace_run_exceeding_fast_encoder_limit():
    assert [*ENCODE(" " * 1_100_000), 0] == encode_with_separator(" " * 1_100_000)


def test_encoder_supports_other_tokenizer_types():
    tokenizer_json = (TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8")
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert build_encoder(tokenizer_json)("Two  Words") == expected


def test_special_tokens_can_be_encoded_as_plain_text():
    assert (
        len(build_encoder(TOKENIZER_JSON, match_special_tokens=False)("<|endoftext|>"))
        > 1
    )


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(capacity=10, max_open=2)
    assert get_piece_lengths(packer.pack(make_pieces(5, 7, 2, 10, 6, 4))) == [
        [10],
        [7, 2],
        [6, 4],
    ]
    assert get_piece_lengths(packer.leftovers()) == [[5]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_packer_respects_limits_and_places_every_piece(lengths, max_open):
    packer = BestFitPacker(20, max_open)
    closed_windows = []
    for piece in make_pieces(*lengths):
        closed_windows += packer.pack([piece])
        assert len(packer.open) <= max_open
    windows = closed_windows + packer.leftovers()
    assert sorted(piece for window in windows for piece in window) == make_pieces(
        *lengths
    )
    assert all(sum(window) <= 20 for window in get_piece_lengths(windows))


def test_merges_partial_windows_across_partitions(spark):
    docs_df = documents(spark, [(n, "a b c") for n in range(8)]).repartition(8)
    assert collect_sorted_rows(pack(docs_df, capacity=16), "n_tokens") == [(16,), (16,)]


def test_packs_all_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, RandomTextGenerator(1)(40_000)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids", "pieces", "sequence_id", "merge"
    )
    expected = Counter(
        (doc_id, start, as_bytes(token_ids[start : start + 64]))
        for doc_id, token_ids in (
            (doc_id, encode_with_separator(text)) for doc_id, text in rows
        )
        for start in range(0, len(token_ids), 64)
    )
    pieces_df = explode_pieces(pack(docs_df, capacity=64))
    assert Counter(collect_sorted_rows(pieces_df, "doc_id", "start", "ids")) == expected


def test_empty_input_returns_empty_result(spark):
    assert pack(documents(spark, [])).isEmpty()


def test_rejects_zero_capacity(spark):
    with pytest.raises(ValueError):
        pack(documents(spark, []), capacity=0)


def test_packs_entire_corpus_with_high_utilization(spark, medium_dir):
    tokens_by_doc = {
        doc["doc_id"]: encode_with_separator(doc["text"])
        for doc in read_table_rows(medium_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start :][: piece.length])
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)
