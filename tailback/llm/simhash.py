"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

A covering family (Pagh, 2016) is a set of bit masks such that any `radius` bits are all excluded by
at least one mask. Fingerprints within that Hamming distance therefore match under some mask, so
there are no false negatives. Oversized buckets are split recursively with a covering family over
the remaining bits, which preserves this guarantee and bounds the bucket size. Each bucket emits a
spanning forest rather than all matching pairs.
"""

from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.graphs.block_components import lowest_connected
from tailback.graphs.components import connected_components
from tailback.llm.columns import document_key, null_to_empty, nest_rows, unnest_rows
from tailback.llm.joins import left_join
from tailback.operators.groups import with_group_totals
from tailback.operators.joins import salted_join
from tailback.operators.lineage import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
HASH_SEED = 42
MAX_BUCKET_SIZE = 512

_SHINGLE_BATCH_SIZE = 50_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    while batch := list(islice(shingles, _SHINGLE_BATCH_SIZE)):
        hashes = b"".join(
            [xxhash.xxh64_digest(shingle, HASH_SEED) for shingle in batch]
        )
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long, keeping bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time.
    A text with too few words forms a single shingle; a null text or one with no words gives zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(digests, dtype=">i8").astype(np.int64))

    return simhash(null_to_empty(text).cast("binary"))


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that all include `base_mask`.

    Each free bit is assigned a non-zero binary vector of length `radius` + 1. Each such vector also
    defines a mask, containing the bits whose vectors are not orthogonal to it. The vectors of any
    `radius` free bits cannot span the space, so some mask's vector is orthogonal to all of them,
    and that mask excludes those bits.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_values = [1 << bit for bit in range(63)] + [-(1 << 63)]
    free_bits = [value for value in bit_values if not base_mask & value]
    bit_vectors = [
        (value, vectors[i % len(vectors)]) for i, value in enumerate(free_bits)
    ]
    return [
        base_mask
        + sum(
            value
            for value, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Build buckets of up to `max_bucket_size` `members`; any pair within `radius` shares one."""
    bucket_keys = ["mask", "bits"]
    pending, masks, finished = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        families = F.map_from_arrays(
            F.lit(masks),
            F.array(*(F.lit(build_covering_masks(radius, mask)) for mask in masks)),
        ).cast("map<long, array<long>>")
        hashed = pending.select(
            "fingerprint", F.explode(families[F.col("mask")]).alias("mask")
        )
        hashed = hashed.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = hashed.groupBy(*bucket_keys).agg(
            F.count_distinct("fingerprint").alias("crowd")
        )
        oversized, metrics = materialize_with_metrics(
            oversized.filter(F.col("crowd") > max_bucket_size),
            masks=F.collect_set("mask"),
        )
        joined = left_join(hashed, oversized, bucket_keys, "fingerprint")
        finished.append(joined.filter(F.col("crowd").isNull()))
        pending, masks = joined.filter(F.col("crowd").isNotNull()), list(
            metrics["masks"]
        )
    members = F.collect_set("fingerprint").alias("members")
    buckets = reduce(DataFrame.unionByName, finished).groupBy(*bucket_keys).agg(members)
    return buckets.filter(F.size("members") > 1).select("members")


def _find_component_roots(members: Column, radius: int) -> Column:
    """Map each of a bucket's sorted members to the lowest member of its connected component."""

    def find_roots(values: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
        return values[lowest_connected(*np.nonzero(distances <= radius), len(values))]

    @F.arrow_udf("array<long>")
    def bucket_roots(buckets: pa.Array) -> pa.Array:
        roots = [find_roots(bucket.values.to_numpy()) for bucket in buckets]
        return pa.array(roots, pa.list_(pa.int64()))

    return bucket_roots(members)


def find_hamming_components(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the connected `component` of each `fingerprint` within `radius` bits of another."""
    if max_bucket_size < 1 << radius:
        raise ValueError("No mask can divide a bucket of up to 2**radius fingerprints.")
    buckets = _build_candidate_buckets(
        fingerprints.select("fingerprint").distinct(), radius, max_bucket_size
    )
    sorted_buckets = buckets.select(F.sort_array("members").alias("src"))
    edges = sorted_buckets.withColumn(
        "dst", _find_component_roots(F.col("src"), radius)
    )
    edges = edges.select(F.inline(F.arrays_zip("src", "dst"))).filter("src != dst")
    return connected_components(edges).toDF("fingerprint", "component")


def _with_canonical_keys(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's `doc` key and `fingerprint`, with its group's lowest key as `leader`."""
    fingerprints = docs.select(
        document_key(), fingerprint(F.col("text"), shingle_words)
    )
    fingerprints = materialize(fingerprints.toDF("doc", "fingerprint"))
    joined = salted_join(
        fingerprints,
        find_hamming_components(fingerprints, radius),
        ["fingerprint"],
        "doc",
        "left",
    )
    doc_components = joined.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    return with_group_totals(
        doc_components, ["component"], ["doc"], leader=(F.min, F.col("doc"))
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its group.

    Rows are connected if their fingerprints differ in at most `radius` bits. Texts with no words
    have fingerprint zero and are matched like any others. Rows with the same id are matched only by
    text. `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    return _with_canonical_keys(docs, shingle_words, radius).select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one unchanged row, with the lowest id, per `find_near_duplicate_groups` group."""
    canonical_keys = (
        _with_canonical_keys(docs, shingle_words, radius)
        .filter("doc = leader")
        .select("doc")
    )
    canonical_rows = nest_rows(docs, doc=document_key()).join(
        canonical_keys, "doc", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return unnest_rows(
        canonical_rows.withColumn("repeat", row_number).filter("repeat = 1")
    )
