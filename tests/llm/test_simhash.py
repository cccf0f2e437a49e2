import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from tailback.llm import queries
from tailback.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicate_groups,
)
from tailback.sources.tables import create_small_dataframe
from tests.llm.support import (
    RandomTextGenerator,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: set[int], radius: int) -> set[frozenset]:
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius and b not in groups[a]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return set(groups.values())


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_covering_masks_tolerate_any_bit_flips_within_radius(radius):
    for fixed_mask in (0, build_covering_masks(radius)[-1]):
        masks = build_covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert len(masks) == 2 ** (radius + 1) - 1 and all(
            m & fixed_mask == fixed_mask for m in masks
        )
        assert all(
            any(not m & sum(bits) for m in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("radius, max_bucket", [(2, 4), (3, 512)])
def test_hamming_components_match_brute_force_with_skewed_buckets(
    spark, radius, max_bucket
):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) - (1 << 63) for _ in range(5)] + [
        -1,
        (1 << 63) - 1,
    ]
    while len(fingerprints) < 500:
        flip_mask = sum(1 << bit for bit in rng.sample(range(24), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    components = defaultdict(set)
    for fp, component_id in find_hamming_components(
        fingerprints_df, radius, max_bucket
    ).collect():
        components[component_id].add(fp)
    expected = {
        group for group in reference_groups(set(fingerprints), radius) if len(group) > 1
    }
    assert set(map(frozenset, components.values())) == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = RandomTextGenerator(1)(60_000)
    unicode_text = "ÉCOLE\u00a0Two words"
    rows = [
        (9, None),
        (8, ""),
        (7, " \n"),
        (5, long_text),
        (6, long_text + " more"),
        (None, long_text.upper()),
    ]
    rows += [(3, unicode_text), (3, unicode_text), (3, "one"), (None, "nameless")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "doc", "fingerprint", "repeat"
    )
    groups = find_near_duplicate_groups(docs_df).collect()
    min_doc_ids = [7, 7, 7, 5, 5, 5, 3, 3, 3, None]
    expected = [
        (n, reference_fingerprint(text), min_id)
        for (n, text), min_id in zip(rows, min_doc_ids)
    ]
    actual = [(n, fp & UINT64_MASK, min_id) for n, fp, min_id in groups]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[9],
        rows[8],
        rows[6],
        rows[3],
        rows[2],
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_corpus_results_match_brute_force(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    min_doc_ids = {}
    for group in reference_groups(set(fingerprints.values()), 2):
        min_doc_ids |= dict.fromkeys(
            group, min(n for n, fp in fingerprints.items() if fp in group)
        )
    expected = sorted(
        (n, f"{fp:016x}", min_doc_ids[fp]) for n, fp in fingerprints.items()
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, medium_dir)) == expected
