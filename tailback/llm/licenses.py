"""Licence detection using the Dice coefficient over word bigrams, in built-in Spark expressions.

Each text is compared with the templates as a whole and by paragraph, line and sentence, since a
licence may be an entire file or one line of a long page. A long licence may also be embedded in
other text with no delimiters, so wherever the first or last words of a long template occur, a span
of that template's length is compared too. Short templates are compared with a sliding window of
their own length, keeping the best of any overlapping matches. Two filters prune comparisons that
cannot reach the threshold t, and neither causes false negatives:

- Length filter: sets of a and b bigrams have a coefficient of at most 2 min(a, b) / (a + b), so
  each template is compared only with passages in a certain size range.
- Anchor filter: a match shares at least t / (2 - t) of the template's bigrams. It must therefore
  contain a word from any set of words that covers more than the remaining fraction. The longest
  words are used as these anchors.

The scan is a single projection: templates are literals in the query plan, and no text is shuffled.
"""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.llm.columns import (
    with_struct_fields,
    indices,
    let,
    null_to_empty,
    nest_rows,
    unnest_rows,
)
from tailback.llm.license_texts import TEMPLATES
from tailback.sources.tables import create_small_dataframe

MIN_DICE = 0.8
LONG_TEMPLATE_WORDS = 25

_SPLIT_PATTERNS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"(?<=[.!?])\s")
_TEMPLATE_SCHEMA = (
    "struct<license string, bigrams array<string>, smallest int, largest int>"
)
_MARKER_SCHEMA = "struct<words array<string>, offset int, length int>"
_NOTICE_SCHEMA = (
    "struct<license string, bigrams array<string>, smallest int, length int>"
)
_MARKER_WORDS = 3
_ROUNDING_TOLERANCE = 1e-9


def normalised_words(text: Column) -> Column:
    """Tokenise into lower-case alphanumeric words, ignoring punctuation, markup and wrapping."""
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)


def _all_bigrams(words: Column) -> Column:
    starts = indices(F.size(words) - 1)
    return F.transform(starts, lambda i: F.concat_ws(" ", words[i], words[i + 1]))


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_all_bigrams(words))


def _prepare_templates(
    spark: SparkSession, templates: Iterable[tuple[str, str]], min_dice: float
) -> list[dict]:
    """Compute each template's bigrams and size range, using the same tokenisation as documents."""
    templates_df = create_small_dataframe(
        spark, templates, "license string, text string"
    )
    words = normalised_words(null_to_empty("text"))
    rows = templates_df.select(
        "license", words, let(words, _distinct_bigrams)
    ).collect()
    return [
        {
            "license": license,
            "words": words,
            "bigrams": bigrams,
            "smallest": math.ceil(
                len(bigrams) * min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
            ),
            "largest": math.floor(
                len(bigrams) * (2 - min_dice) / min_dice + _ROUNDING_TOLERANCE
            ),
        }
        for license, words, bigrams in rows
        if bigrams
    ]


def _select_anchor_words(template: dict) -> set[str]:
    """Greedily select long words so that any match must contain at least one of them."""
    remaining, anchors = [bigram.split() for bigram in template["bigrams"]], set()
    while len(remaining) >= template["smallest"]:
        words = [word for bigram in remaining for word in bigram]
        anchor = max(words, key=lambda word: (len(word), words.count(word)))
        anchors.add(anchor)
        remaining = [bigram for bigram in remaining if anchor not in bigram]
    return anchors


def _build_boundary_markers(templates: list[dict]) -> list[dict]:
    """Return each long template's first and last `words`, with their `offset` and its `length`."""
    markers = {
        (tuple(words[offset : offset + _MARKER_WORDS]), offset, len(words))
        for words in (template["words"] for template in templates)
        if len(words) >= LONG_TEMPLATE_WORDS
        for offset in (0, len(words) - _MARKER_WORDS)
    }
    return [
        dict(zip(("words", "offset", "length"), marker)) for marker in sorted(markers)
    ]


def _find_candidate_spans(words: Column, markers: list[dict]) -> Column:
    """Return the `start` and `end` of the template span implied by each marker found in `words`."""
    marker_array = F.from_json(F.lit(json.dumps(markers)), f"array<{_MARKER_SCHEMA}>")
    first_words = sorted({marker["words"][0] for marker in markers})

    def find_spans_at(i: Column) -> Column:
        def build_span(marker: Column) -> Column:
            start = i - marker["offset"]
            end = i - marker["offset"] + marker["length"]
            return F.struct(
                F.greatest(start, F.lit(0)).alias("start"), end.alias("end")
            )

        matched = F.filter(
            marker_array,
            lambda marker: marker["words"] == F.slice(words, i + 1, _MARKER_WORDS),
        )
        return F.transform(matched, build_span)

    positions = F.filter(indices(F.size(words)), lambda i: words[i].isin(first_words))
    return F.flatten(F.transform(positions, find_spans_at))


def _suppress_overlaps(matches: Column) -> Column:
    """Keep the best sorted match per `start`, then drop any that overlap a better one."""
    radius = LONG_TEMPLATE_WORDS

    def sort_key(match: Column) -> Column:
        return F.struct(
            match["order"].alias("order"), match["license"].alias("license")
        )

    def is_first_at_start(match: Column, i: Column) -> Column:
        return ~F.get(matches, i - 1)["start"].eqNullSafe(match["start"])

    def select_local_best(candidates: Column) -> Column:
        def is_local_best(match: Column, i: Column) -> Column:
            def suppresses_match(other: Column) -> Column:
                overlaps = (other["start"] < match["end"]) & (
                    match["start"] < other["end"]
                )
                return overlaps & (sort_key(other) < sort_key(match))

            neighbours = F.slice(
                candidates, F.greatest(i - radius, F.lit(0)) + 1, 2 * radius
            )
            return ~F.exists(neighbours, suppresses_match)

        return F.transform(F.filter(candidates, is_local_best), sort_key)

    return let(F.filter(matches, is_first_at_start), select_local_best)


def _match_notices(
    text_bigrams: Column, templates: list[dict], min_dice: float
) -> Column:
    """Match short templates against same-length sliding windows over a text's `_all_bigrams`."""
    notices = [template | {"length": len(template["words"])} for template in templates]
    notices = [notice for notice in notices if notice["length"] < LONG_TEMPLATE_WORDS]
    notice_array = F.from_json(F.lit(json.dumps(notices)), f"array<{_NOTICE_SCHEMA}>")
    notice_bigrams = sorted(
        {bigram for notice in notices for bigram in notice["bigrams"]}
    )

    def match_template(template: Column, hits: Column) -> Column:
        bigrams = template["bigrams"]
        window_size = template["length"] - 1
        min_hits = template["smallest"]

        def find_window_starts(positions: Column) -> Column:
            """Return the start of every window covering at least `min_hits` of the `positions`."""

            def find_starts_for_hit(position: Column, i: Column) -> Column:
                last = F.get(positions, i + min_hits - 1)
                low = F.greatest(last - window_size + 1, F.lit(0))
                high = F.least(position, F.size(text_bigrams) - window_size)
                fits = last.isNotNull() & (low <= high)
                return F.when(fits, F.sequence(low, high)).otherwise(F.array())

            return F.array_distinct(
                F.flatten(F.transform(positions, find_starts_for_hit))
            )

        def compute_dice(window: Column) -> Column:
            return (
                2
                * F.size(F.array_intersect(window, bigrams))
                / (F.size(window) + F.size(bigrams))
            )

        def score_window(start: Column) -> Column:
            return F.struct(
                start.alias("start"),
                (
                    -let(
                        F.array_distinct(F.slice(text_bigrams, start + 1, window_size)),
                        compute_dice,
                    )
                ).alias("order"),
                template["license"].alias("license"),
                (start + template["length"]).alias("end"),
            )

        positions = F.filter(hits, lambda i: F.array_contains(bigrams, text_bigrams[i]))
        scored = F.transform(let(positions, find_window_starts), score_window)
        return F.filter(scored, lambda match: -match["order"] >= min_dice)

    def find_matches(hits: Column) -> Column:
        def filter_templates(hit_bigrams: Column) -> Column:
            def has_min_overlap(notice: Column) -> Column:
                return (
                    F.size(F.array_intersect(hit_bigrams, notice["bigrams"]))
                    >= notice["smallest"]
                )

            return F.when(
                F.size(hit_bigrams) > 0, F.filter(notice_array, has_min_overlap)
            ).otherwise(F.array())

        candidates = let(
            F.array_distinct(F.transform(hits, lambda i: text_bigrams[i])),
            filter_templates,
        )
        return F.sort_array(
            F.flatten(
                F.transform(candidates, lambda notice: match_template(notice, hits))
            )
        )

    hits = F.filter(
        indices(F.size(text_bigrams)), lambda i: text_bigrams[i].isin(notice_bigrams)
    )
    return let(let(hits, find_matches), _suppress_overlaps)


def _find_best_match(bigrams: Column, templates: Column) -> Column:
    """Return the closest template passing the length filter, as a struct that sorts best first."""
    size = F.size(bigrams)

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
        dice = 2 * overlap / (size + F.size(template["bigrams"]))
        return F.struct((-dice).alias("order"), template["license"].alias("license"))

    candidates = F.filter(
        templates,
        lambda template: size.between(template["smallest"], template["largest"]),
    )
    return F.array_min(F.transform(candidates, score_template))


def _deduplicate_by_license(matches: Column) -> Column:
    """Return the first match per licence from sorted `matches`, as (`license`, `dice`) structs."""

    def get_first_match(license: Column) -> Column:
        match = matches[F.array_position(matches["license"], license) - 1]
        return F.struct(license.alias("license"), (-match["order"]).alias("dice"))

    return F.transform(F.array_distinct(matches["license"]), get_first_match)


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add the `licenses` detected in each row's `text`, and the best match's `license` and `dice`.

    Each passage matches only its closest template, with ties broken by licence name. Texts with no
    match, including null or empty ones, get an empty array and nulls. Templates with fewer than two
    words are ignored. Rows are scanned independently regardless of their ids, and the output
    columns overwrite existing columns of the same name.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    prepared = _prepare_templates(docs.sparkSession, templates, min_dice)
    template_array = F.from_json(
        F.lit(json.dumps(prepared)), f"array<{_TEMPLATE_SCHEMA}>"
    )
    anchors = sorted(
        {anchor for template in prepared for anchor in _select_anchor_words(template)}
    )

    def contains_anchor(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(anchors))

    text = null_to_empty(F.col("row.text"))
    passages = F.array_distinct(
        F.concat(
            F.array(text), *(F.split(text, pattern) for pattern in _SPLIT_PATTERNS)
        )
    )
    candidates = F.filter(F.transform(passages, normalised_words), contains_anchor)

    def match_passage(words: Column) -> Column:
        return let(
            _distinct_bigrams(words),
            lambda bigrams: _find_best_match(bigrams, template_array),
        )

    def detect_licenses(words: Column) -> Column:
        def match_span(span: Column) -> Column:
            start, end = span["start"], span["end"]
            return let(F.slice(words, start + 1, end - start), match_passage)

        span_matches = F.transform(
            _find_candidate_spans(words, _build_boundary_markers(prepared)), match_span
        )
        notice_matches = let(
            _all_bigrams(words),
            lambda bigrams: _match_notices(bigrams, prepared, min_dice),
        )
        scored = F.concat(
            F.transform(candidates, match_passage), span_matches, notice_matches
        )
        matches = F.sort_array(
            F.filter(scored, lambda match: -match["order"] >= min_dice)
        )
        return F.when(contains_anchor(words), let(matches, _deduplicate_by_license))

    detected = let(normalised_words(text), detect_licenses)
    rows = with_struct_fields(
        nest_rows(docs), F.struct(F.coalesce(detected, F.array()).alias("licenses"))
    )
    best = F.get("licenses", 0)
    return unnest_rows(
        rows, license=best["license"], dice=best["dice"], licenses=F.col("licenses")
    )
