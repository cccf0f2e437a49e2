"""Encode text as token IDs using a tokenizer file in the Hugging Face `tokenizers` format."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

EncodeFn = Callable[[str], list[int]]

# The byte-level BPE pre-tokenization regex, and the bytes its vocabulary stores without remapping.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file's contents. Defaults to `DEFAULT_TOKENIZER` in $TOKENIZER_DIR."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for BPE with standard byte-level splitting, no normalization and IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or not expected_settings.items() <= pre_tokenizer.items()
    ):
        return False
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    codepoint_to_byte = dict(enumerate(non_printable_bytes, start=256))
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "file",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def build_encoder(tokenizer_json: str, match_special_tokens: bool = True) -> EncodeFn:
    """Build an encoder matching `tokenizers`, without truncating, padding or adding special tokens.

    If `match_special_tokens` is False, special-token strings in the input are encoded as ordinary
    text. Plain byte-level BPE uses tiktoken, which produces the same IDs in a quarter of the time.
    """
    config = json.loads(tokenizer_json)
    tokenizer_cache: list[Tokenizer] = []

    def encode_with_tokenizers(text: str) -> list[int]:
        if not tokenizer_cache:
            full_text_config = config | {"truncation": None, "padding": None}
            tokenizer_cache.append(Tokenizer.from_str(json.dumps(full_text_config)))
            tokenizer_cache[0].encode_special_tokens = not match_special_tokens
        return tokenizer_cache[0].encode(text, add_special_tokens=False).ids

    if not _is_plain_byte_bpe(config):
        return encode_with_tokenizers
    encoding = _to_tiktoken_encoding(config)
    added_tokens = config["added_tokens"]
    allowed_special = {
        token["content"]
        for token in added_tokens
        if match_special_tokens or not token["special"]
    }

    def encode_with_tiktoken(text: str) -> list[int]:
        try:
            return encoding.encode(
                text, allowed_special=allowed_special, disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million characters of the same class.
            return encode_with_tokenizers(text)

    return encode_with_tiktoken
