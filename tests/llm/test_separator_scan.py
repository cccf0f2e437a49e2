import random

import numpy as np
import pytest

from tailback.llm.separator_scan import find_document_spans, list_token_files
from tailback.sources.tables import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

SEPARATOR = 257


def reference_spans(token_ids: list[int]) -> list[tuple]:
    spans, start = [], 0
    for pos, token in enumerate(token_ids):
        if token == SEPARATOR:
            spans.append((len(spans), start, pos - start, True))
            start = pos + 1
    return spans + [(len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), (">u4", 7), ("<u2", 1 << 20)]
)
def test_finds_document_spans_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = random.Random(block_tokens)
    tokens_by_file = {
        # When 256 and 1 are adjacent, their bytes match the separator at an unaligned offset.
        "mixed": rng.choices([SEPARATOR, 256, 1, 9], k=900),
        "one long document": [3] * 2000 + [SEPARATOR],
        "separators": [SEPARATOR] * 20,
        "cut-off": [4, SEPARATOR, 5, 6],
        "endless": [7] * 30,
        "empty": [],
    }
    for name, token_ids in tokens_by_file.items():
        (tmp_path / name).write_bytes(np.array(token_ids, dtype).tobytes())
    spans_df = find_document_spans(
        list_token_files(spark, str(tmp_path)), SEPARATOR, dtype, block_tokens
    )
    actual = [
        (path.rpartition("/")[2], *span)
        for path, *span in collect_sorted_rows(spans_df)
    ]
    by_encoded_name = {
        name.replace(" ", "%20"): token_ids
        for name, token_ids in tokens_by_file.items()
    }
    assert actual == sorted(
        (name, *span)
        for name in by_encoded_name
        for span in reference_spans(by_encoded_name[name])
    )


def test_handles_edge_case_file_listings(spark, tmp_path):
    path = tmp_path / "tokens"
    path.write_bytes(np.array([1, SEPARATOR], "<u2").tobytes() + b"\x01")
    rows = [
        (str(path), 5),
        (str(path), 5),
        (None, 8),
        (str(tmp_path / "unsized"), None),
    ]
    files_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "path string, n_bytes long"),
        "block",
        "ends",
    )
    assert collect_sorted_rows(find_document_spans(files_df, SEPARATOR)) == [
        (str(path), 0, 0, 1, True)
    ]
    assert find_document_spans(files_df.limit(0), SEPARATOR).isEmpty()
