"""Texts as overlapping passages, and passages as sparse TF-IDF rows. This runs inside a task.

Words are hashed to a fixed number of terms, so nothing here grows with the vocabulary. A passage is
a row of `WIDTH` terms, which makes a sparse matrix two dense arrays of equal shape.
"""

from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 32
STRIDE = 16
TERM_BITS = 15
PADDING_TERM = 1 << TERM_BITS
VOCAB_SIZE = PADDING_TERM + 1

_BYTES_AT_ONCE = 1 << 19
_BYTES_PER_PATTERN = 1 << 22
_ENTRIES_IN_CACHE = 512
_CACHE_LINE_BYTES = 64
_DENSE_TERMS = 96
# For a term in fewer of the passages, a dense column costs more than picking their rows.
_DENSE_SHARE = 1 / 8
_ASCII_FOLD_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_IDEOGRAPH_OR_PUNCTUATION_PATTERN = (
    r"(\p{Han}[\p{Hiragana}\pM]*)|[^\x00-\x7f\pL\pN\pM]+"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ENTRY_DTYPE = np.dtype([("weight", "<f4"), ("row", "<u2"), ("place", "<u2")])
_ROWS_PER_SORT = 1 << 16


class Passages(NamedTuple):
    """Per passage the index of its text, that of its first word there, and its sorted terms."""

    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray


def _normalise_unicode(texts: pa.Array) -> pa.Array:
    lower = pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))
    return pc.replace_substring_regex(lower, _IDEOGRAPH_OR_PUNCTUATION_PATTERN, r" \1 ")


def _get_buffer_and_offsets(texts: pa.LargeStringArray) -> tuple[pa.Buffer, np.ndarray]:
    """The texts laid end to end, and the borders between them, both ends included."""
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[borders[0] : borders[-1]], borders - borders[0]


def normalise_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Each text in lower case and one Unicode form, with spaces for all but letters and digits.

    Chinese and Japanese have no spaces, so an ideograph with its kana ending is set off as a word.
    Null is empty.

    No Unicode rule reaches across an ASCII character. So these slow rules are applied only to the
    runs of other characters, and to equal runs only once.
    """
    if not len(texts):
        return []
    if isinstance(texts, pa.ChunkedArray):
        return [text for chunk in texts.chunks for text in normalise_texts(chunk)]
    data, borders = _get_buffer_and_offsets(texts.cast(pa.large_string()).fill_null(""))
    is_unicode = np.concatenate([[False], np.frombuffer(data, np.uint8) > 127, [False]])
    is_cut = is_unicode[1:] != is_unicode[:-1]
    is_cut[borders] = True
    cuts = np.flatnonzero(is_cut)
    runs = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data)
    unicode = np.flatnonzero(is_unicode[1:].take(cuts))
    distinct = runs.take(unicode).dictionary_encode()
    sources = np.arange(len(runs))
    sources[unicode] = len(runs) + distinct.indices.to_numpy()
    data, ends = _get_buffer_and_offsets(
        pa.concat_arrays([runs, _normalise_unicode(distinct.dictionary)]).take(sources)
    )
    plain = data.to_pybytes().translate(_ASCII_FOLD_TABLE)
    return [
        plain[start:end]
        for start, end in pairwise(ends[cuts.searchsorted(borders)].tolist())
    ]


def iter_chunks(
    batch: pa.RecordBatch, text_bytes: int = _BYTES_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose `text` is small enough for the work on it to stay in the cache."""
    chunk = (
        np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy()) // text_bytes
    )
    _, firsts, sizes = np.unique(chunk, return_index=True, return_counts=True)
    return (batch.slice(first, size) for first, size in zip(firsts, sizes))


def iter_normalised_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The rows `in_chunks`, each with its `normalised` texts.

    Arrow compiles a pattern anew for every call, so several chunks are normalised together.
    """
    for part in iter_chunks(batch, _BYTES_PER_PATTERN):
        texts = iter(normalise_texts(part["text"]))
        for chunk in iter_chunks(part, _BYTES_AT_ONCE):
            yield chunk, list(islice(texts, len(chunk)))


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The term of each word, from its first and last eight bytes, and each text's first word."""
    data = b" ".join([b"", *texts, b" " * 8])
    is_letter = np.frombuffer(data, np.uint8) != 32
    borders = np.flatnonzero(is_letter[1:] != is_letter[:-1])
    starts = borders[::2] + 1
    sizes = borders[1::2] - borders[::2]
    # Raw bytes are picked faster than numbers that are not aligned.
    eight_bytes = np.ndarray(len(data) - 7, "V8", data, strides=1)
    foreign_bits = (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)
    last = eight_bytes[starts].view("<u8") << foreign_bits
    mixed = (last >> foreign_bits) * _HASH_MULTIPLIER
    long = np.flatnonzero(sizes > 8)
    last[long] = eight_bytes[starts[long] + sizes[long] - 8].view("<u8")
    mixed += last
    mixed ^= mixed >> 32
    mixed *= _HASH_MULTIPLIER
    mixed >>= 64 - TERM_BITS
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return mixed.astype(np.int32), np.searchsorted(starts, offsets)


def extract_passages(texts: list[bytes]) -> Passages:
    """Windows of `WIDTH` words at every `STRIDE` of `normalised` texts; they cover every word."""
    terms, firsts = _hash_terms(texts)
    sizes = np.diff(firsts)
    last_start = np.maximum(sizes - WIDTH, 0)
    counts = -(-last_start // STRIDE) + (sizes > 0)
    text = np.repeat(np.arange(len(texts)), counts)
    ordinal = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    start = np.minimum(ordinal * STRIDE, last_start[text])
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(terms, (0, WIDTH)), WIDTH)
    rows = windows[firsts[text] + start]
    short = np.flatnonzero(sizes[text] < WIDTH)
    rows[short] = np.where(
        np.arange(WIDTH) < sizes[text[short], None], rows[short], PADDING_TERM
    )
    rows.sort(axis=1)
    return Passages(text, start, rows)


def first_occurrence_mask(terms: np.ndarray) -> np.ndarray:
    """Which entries of sorted rows differ from the one before."""
    is_first = np.empty(terms.shape, dtype=bool)
    flat = terms.ravel()
    np.not_equal(flat[1:], flat[:-1], out=is_first.ravel()[1:])
    is_first[:, 0] = True
    return is_first


def tf_idf(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The weight of each entry, such that summing them by term gives rows of unit length.

    A term counts by the root of its frequency, so one repeated word cannot drown out the others.
    """
    is_first = first_occurrence_mask(terms)
    weights = idf.take(terms) * is_first
    borders = np.flatnonzero(np.diff(is_first.ravel(), append=True))
    repeated = borders[::2]
    frequency = borders[1::2] - borders[::2] + 1
    weights.ravel()[repeated] *= np.sqrt(frequency, dtype=np.float32)
    weights /= np.sqrt(np.einsum("ij,ij->i", weights, weights))[:, None]
    return weights


def empty_aligned_matrix(rows: int, columns: int) -> np.ndarray:
    """A matrix that starts on a cache line, so that picking a row reads as few lines as it can."""
    size = rows * columns * np.float32().nbytes
    space = np.empty(size + _CACHE_LINE_BYTES, dtype=np.uint8)
    return np.ndarray(
        (rows, columns), np.float32, space, -space.ctypes.data % _CACHE_LINE_BYTES
    )


def copy_aligned(matrix: np.ndarray) -> np.ndarray:
    """A copy in an `empty_matrix`."""
    copy = empty_aligned_matrix(*matrix.shape)
    copy[:] = matrix
    return copy


def sparse_matmul(
    terms: np.ndarray,
    weights: np.ndarray,
    matrix: np.ndarray,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """The sparse rows times a dense matrix that has one row per term, in `out` if that is given."""
    product = (
        empty_aligned_matrix(len(terms), matrix.shape[1]) if out is None else out
    )[:, None]
    step = max(1, _ENTRIES_IN_CACHE // terms.shape[1])
    picked = empty_aligned_matrix(step * terms.shape[1], matrix.shape[1]).reshape(
        step, terms.shape[1], -1
    )
    terms = terms.astype(np.intp, copy=False)
    weights = weights[:, None]
    for first in range(0, len(terms), step):
        rows = slice(first, first + step)
        # All terms are in range. In its default mode, `take` would go through a further copy.
        own = matrix.take(
            terms[rows], axis=0, out=picked[: len(terms) - first], mode="clip"
        )
        np.matmul(weights[rows], own, out=product[rows])
    return product[:, 0]


def add_transposed_matmul(
    total: np.ndarray, terms: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> None:
    """Add to `total` the sparse rows' transpose times a dense matrix with one row per passage.

    The most frequent terms are multiplied as dense columns. Of the others, those that are in
    equally many passages form rows of equal length, as `times` needs them.
    """
    for first in range(0, len(terms), _ROWS_PER_SORT):
        rows = slice(first, first + _ROWS_PER_SORT)
        _add_by_term(total, terms[rows], weights[rows], matrix[rows])


def _add_by_term(
    total: np.ndarray, terms: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> None:
    # Entries without weight get a term of their own, which is sorted last and left out.
    own = np.maximum(terms, (weights == 0) * np.uint16(VOCAB_SIZE))
    counts = np.bincount(own.ravel(), minlength=VOCAB_SIZE)[:VOCAB_SIZE]
    by_count = np.argsort(counts)
    place = np.full(VOCAB_SIZE + 1, VOCAB_SIZE, dtype=np.uint16)
    place[by_count] = np.arange(VOCAB_SIZE)
    # An entry fills one integer, so a plain sort does the work of an argsort and its lookups.
    places = place.take(own)
    entries = np.empty(terms.shape, _ENTRY_DTYPE)
    entries["place"], entries["weight"] = places, weights
    entries["row"] = np.arange(len(terms), dtype=np.uint16)[:, None]
    entries.ravel().view("<u8").sort()
    entries = entries.ravel()[: counts.sum()]
    columns = min(np.count_nonzero(counts >= _DENSE_SHARE * len(terms)), _DENSE_TERMS)
    rare, frequent = np.split(by_count, [VOCAB_SIZE - columns])

    (sizes, firsts), done = np.unique(counts[rare], return_index=True), 0
    for size, alike in zip(sizes, np.split(rare, firsts[1:])):
        if size:
            run = entries[done : done + len(alike) * size].reshape(-1, size)
            sums = sparse_matmul(run["row"], run["weight"].copy(), matrix)
            sums += total.take(alike, axis=0)
            total[alike], done = sums, done + run.size

    dense = np.zeros(len(frequent) * len(terms), dtype=np.float32)
    starts = np.repeat(np.arange(len(frequent)) * len(terms), counts[frequent])
    np.add.at(dense, starts + entries["row"][done:], entries["weight"][done:])
    total[frequent] += dense.reshape(len(frequent), len(terms)) @ matrix
