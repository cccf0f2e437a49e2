"""Online, bounded-space bin packing of documents into training sequences.

Each partition streams its documents through a fixed number of open windows. A document longer than
a window first fills whole windows; the remainder, like any shorter document, is placed unsplit in
the best-fitting open window. If it fits in none and the open window limit is reached, the fullest
window is emitted. Only the windows still open at the end are shuffled: they are hashed into groups
of bounded size, and their pieces are repacked using best-fit decreasing.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, islice
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailback.llm.columns import null_to_empty
from tailback.llm.tokenizing import build_encoder, broadcast_tokenizer
from tailback.operators.lineage import materialize_with_metrics

CAPACITY = 1024
MAX_OPEN_WINDOWS = 128
WINDOWS_PER_MERGE = 256

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WINDOWS_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class OpenWindow:
    """A partially filled sequence and its remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Best-fit bin packer with at most `max_open` open windows, sorted fullest first."""

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.open: list[OpenWindow] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces in order, yielding the contents of each window as it is closed."""
        sort_key = attrgetter("room")
        for piece in pieces:
            best_fit_idx = bisect_left(self.open, piece.length, key=sort_key)
            fits = best_fit_idx < len(self.open)
            window = self.open.pop(best_fit_idx) if fits else OpenWindow(self.capacity)
            window.pieces.append(piece)
            window.room -= piece.length
            if window.room == 0:
                yield window.pieces
                continue
            if len(self.open) == self.max_open:
                yield self.open.pop(0).pieces
            insort(self.open, window, key=sort_key)

    def leftovers(self) -> list[list[Piece]]:
        """Return the contents of the windows that are still open."""
        return [window.pieces for window in self.open]


def _split_into_pieces(
    doc_id: Any, token_ids: list[int], capacity: int
) -> Iterator[Piece]:
    for start in range(0, len(token_ids), capacity):
        chunk = np.array(token_ids[start : start + capacity], dtype=_TOKEN_ID_DTYPE)
        yield Piece(doc_id, start, len(chunk), len(token_ids), chunk.tobytes())


def _pieces_to_row(pieces: list[Piece]) -> dict:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "ids": b"".join(piece.ids for piece in pieces),
        "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
    }


def _row_to_pieces(row: dict) -> Iterator[Piece]:
    for doc_id, start, length, doc_tokens, offset in map(dict.values, row["pieces"]):
        ids = row["ids"][
            offset
            * _TOKEN_ID_DTYPE.itemsize : (offset + length)
            * _TOKEN_ID_DTYPE.itemsize
        ]
        yield Piece(doc_id, start, length, doc_tokens, ids)


def _merged(table: pa.Table, capacity: int) -> pa.Table:
    """Repack into fewer windows, reusing the lowest ids. Return the input if none are saved."""
    rows = table.sort_by("sequence_id").to_pylist()
    pieces = [piece for row in rows for piece in _row_to_pieces(row)]
    packer = BestFitPacker(capacity, max_open=len(pieces))
    windows = [
        *packer.pack(sorted(pieces, key=lambda piece: -piece.length)),
        *packer.leftovers(),
    ]
    if len(windows) >= len(rows):
        return table
    repacked_rows = [row | _pieces_to_row(window) for row, window in zip(rows, windows)]
    return pa.Table.from_pylist(repacked_rows, table.schema)


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
    open_windows: int = MAX_OPEN_WINDOWS,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and pack into sequences of up to `capacity`.

    Each sequence has a unique `sequence_id`, `n_tokens`, unpadded `ids` as little-endian unsigned
    32-bit integers, and `pieces` mapping the ids to their source documents. A null or empty text
    yields only `eos_token_id`. Every row is packed, even with a null or duplicate `doc_id`; other
    columns are ignored. Best-fit ties go to the least recently updated window.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be at least 1.")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    piece_ddl = (
        f"doc_id {id_type}, start long, length long, doc_tokens long, offset long"
    )
    schema = StructType.fromDDL(
        f"ids binary, pieces array<struct<{piece_ddl}>>, is_open boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_batches(
        windows: Iterable[list[Piece]], is_open: bool
    ) -> Iterator[pa.RecordBatch]:
        rows = (_pieces_to_row(window) | {"is_open": is_open} for window in windows)
        while batch := list(islice(rows, _WINDOWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(tokenizer_bc.value)
        packer = BestFitPacker(capacity, open_windows)
        pieces = (
            piece
            for batch in batches
            for doc_id, text in zip(*batch.columns)
            for piece in _split_into_pieces(
                doc_id.as_py(), [*encode(text.as_py()), eos_token_id], capacity
            )
        )
        yield from iter_batches(packer.pack(pieces), is_open=False)
        yield from iter_batches(packer.leftovers(), is_open=True)

    # Materialize first, because closed and open windows must come from the same task attempt.
    packed = docs.select("doc_id", null_to_empty("text")).mapInArrow(
        pack_partition, schema
    )
    windows, metrics = materialize_with_metrics(
        packed.withColumn("sequence_id", F.monotonically_increasing_id()),
        leftovers=F.count_if("is_open"),
    )
    n_groups = max(1, math.ceil(metrics["leftovers"] / WINDOWS_PER_MERGE))
    windows = windows.withColumn(
        "merge", F.pmod(F.xxhash64("sequence_id"), F.lit(n_groups))
    )
    merge_groups = windows.where("is_open").groupBy("merge")
    merged = merge_groups.applyInArrow(
        lambda table: _merged(table, capacity), windows.schema
    )
    n_tokens = (
        (F.length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
    )
    sequences = windows.where("NOT is_open").unionByName(merged)
    return sequences.select("sequence_id", n_tokens, "ids", "pieces")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack` into one row per piece, each with its own slice of `ids`."""
    start_byte = F.col("offset") * _TOKEN_ID_DTYPE.itemsize + 1
    n_bytes = F.col("length") * _TOKEN_ID_DTYPE.itemsize
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    return pieces.withColumn(
        "ids", F.substring("ids", start_byte.cast("int"), n_bytes.cast("int"))
    )
