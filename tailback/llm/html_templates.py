"""Extract the main text of web pages by inferring each host's template from equivalence classes.

Tokens generated by the same part of a template occur equally often on every page, so they share an
*occurrence vector* (Arasu and Garcia-Molina, 2003). Spark groups each host's frequent tokens by a
hash of that vector. Classes that are ordered and properly nested on the pages form the template.
The remaining text fills its slots, and the slot that varies most between pages is the article.
Tags and class names such as "menu" or "advert" also serve as boilerplate signals. Pages are
deduplicated by main slot text, so an article served at many URLs is not mistaken for the template.

Pages whose main slot is shared by less than `min_support` of their host's pages are grouped by
layout. Each such layout is treated as a separate host named "host#place".

Every per-host aggregate is either a sum that is partially aggregated before the shuffle, or a list
of frequent tokens, bounded by the token count of `1 / min_support` average pages.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tailback.llm.columns import null_to_empty, nest_rows, unnest_rows
from tailback.llm.html_slots import Template, compute_block_weights, main_text
from tailback.llm.html_tokens import Page
from tailback.llm.joins import left_join, inner_join, anti_join
from tailback.llm.urls import extract_host
from tailback.operators.joins import salt
from tailback.operators.lineage import materialize

MIN_SUPPORT = 0.1
MIN_PAGES = 2
MIN_PAGES_FOR_TEXT = 4
MAX_INVALID_SHARE = 0.05

_OUTLINE_SCHEMA = """array<struct<
    token long, count int, place long, opens boolean, chars int, free int, weight int>>"""
_NESTING_SCHEMA = "array<struct<class_id long, parent long>>"


def _decode_templates(templates_json: pa.Array) -> Iterator[Template]:
    """Return each row's template. A batch has few distinct templates, so each is decoded once."""
    encoded = templates_json.fill_null("{}").dictionary_encode()
    templates = [
        Template(**json.loads(text)) for text in encoded.dictionary.to_pylist()
    ]
    return (templates[index] for index in encoded.indices.to_numpy())


def _extract_outline(html: Column) -> Column:
    """Parse a page into an array of token metadata, omitting the text itself.

    `chars` is the text length and `free` is the number of characters outside links. `count` is set
    only on a token's first occurrence, and `opens` marks the first text block in each place.
    `weight` comes from `compute_block_weights` and is 0 for tags and boilerplate.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_OUTLINE_SCHEMA))

    def iter_entries(page: Page) -> Iterator[tuple]:
        counts = Counter(token.key for token in page.tokens)
        seen_places = set()
        weights = compute_block_weights(page)
        for pos, (key, element, text, unlinked) in enumerate(page.tokens):
            place = element.container.place
            if is_first_text := bool(text) and place not in seen_places:
                seen_places.add(place)
            yield key, counts.pop(key, 0), place, is_first_text, len(
                text
            ), unlinked, weights.get(pos, 0)

    @F.arrow_udf(_OUTLINE_SCHEMA)
    def outline_udf(pages: pa.Array) -> pa.Array:
        outlines = (list(iter_entries(Page(page.as_py()))) for page in pages)
        return pa.concat_arrays(
            [pa.array([outline], arrow_type) for outline in outlines]
        )

    return outline_udf(html)


def _compute_nesting(tokens: Column, template: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_NESTING_SCHEMA))

    @F.arrow_udf(_NESTING_SCHEMA)
    def nesting_udf(pages: pa.Array, templates_json: pa.Array) -> pa.Array:
        token_keys = (page.values.to_numpy().tolist() for page in pages)
        parent_maps = map(
            Template.nesting, _decode_templates(templates_json), token_keys
        )
        return pa.array([list(parents.items()) for parents in parent_maps], arrow_type)

    return nesting_udf(tokens, template)


def _filter_by_support(
    counts: DataFrame, key: str, outlines: DataFrame, min_support: float
) -> DataFrame:
    """Keep the (host, `key`) rows whose `pages` reach `MIN_PAGES` and `min_support` of `host_pages`."""
    host_counts = outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
    candidates = left_join(
        counts.where(F.col("pages") >= MIN_PAGES), host_counts, ["host"], key
    )
    return candidates.where(F.col("pages") >= min_support * F.col("host_pages"))


def _find_equivalence_classes(outlines: DataFrame, min_support: float) -> DataFrame:
    """Group frequent tokens by occurrence vector, ordering each class by average token position.

    Text shared by only some pages is treated as content unless a tag has the same vector.
    """
    occurrences = outlines.select(
        "host", "page", F.posexplode("outline").alias("at", "entry")
    )
    vectors = (
        occurrences.select("host", "page", "at", "entry.*")
        .where(F.col("count") > 0)
        .groupBy("host", "token")
        .agg(
            F.xxhash64(F.sum(F.xxhash64("page", "count").cast("decimal(20)"))).alias(
                "class_id"
            ),
            F.count("*").alias("pages"),
            F.sum("at").alias("order"),
            (F.min("count") < F.max("count")).alias("repeats"),
            (F.max("chars") == 0).alias("is_tag"),
        )
    )
    members = _filter_by_support(vectors, "token", outlines, min_support).where(
        F.col("is_tag") | (F.col("pages") >= MIN_PAGES_FOR_TEXT)
    )
    classes = members.groupBy("host", "class_id", "pages", "repeats").agg(
        F.sort_array(F.collect_list(F.struct("order", "token")))["token"].alias(
            "tokens"
        ),
        F.bool_or(F.col("is_tag") | (F.col("pages") == F.col("host_pages"))).alias(
            "is_layout"
        ),
    )
    return classes.where("is_layout").drop("is_layout")


def _collect_per_host(df: DataFrame, output_col: str) -> DataFrame:
    entry = F.struct(*df.drop("host").columns)
    return df.groupBy("host").agg(F.sort_array(F.collect_list(entry)).alias(output_col))


def _filter_valid_classes(classes: DataFrame, outlines: DataFrame) -> DataFrame:
    """Keep the classes that are ordered and nested on nearly all their pages, and add `parent`."""
    draft_json = F.to_json(F.struct("classes")).alias("draft")
    draft_templates = _collect_per_host(classes, "classes").select("host", draft_json)
    pages = left_join(outlines, draft_templates, ["host"], "page")
    nesting = pages.select(
        "host", F.inline(_compute_nesting(F.col("outline.token"), F.col("draft")))
    )
    class_stats = nesting.groupBy("host", "class_id").agg(
        F.avg(F.col("parent").isNull().cast("double")).alias("invalid"),
        F.mode("parent", deterministic=True).alias("parent"),
    )
    valid_classes = class_stats.where(F.col("invalid") <= MAX_INVALID_SHARE).drop(
        "invalid"
    )
    return classes.join(valid_classes, ["host", "class_id"])


def _compute_place_stats(outlines: DataFrame) -> DataFrame:
    """Count the `pages` with text, total `chars` and `new` characters per host and `place`.

    `new` excludes link text and counts text repeated across pages only once.
    """
    blocks = outlines.select("host", F.inline("outline")).where(F.col("chars") > 0)
    token_stats = blocks.groupBy("host", "place", "token").agg(
        F.count_if("opens").alias("uses"),
        F.sum("chars").alias("chars"),
        F.max("free").alias("new"),
    )
    return token_stats.groupBy("host", "place").agg(
        F.sum("uses").alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum("new").alias("new"),
    )


def _fingerprint_contents(outlines: DataFrame, min_support: float) -> DataFrame:
    """Find each page's `main` place, where its host has the most new text, and hash its content.

    `layout` is named after the page's top-ranked place among those that are rare on the host,
    falling back to the main place.
    """
    blocks = outlines.select("host", "page", F.inline("outline")).where(
        F.col("weight") > 0
    )
    page_places = blocks.groupBy("host", "page", "place").agg(
        F.xxhash64(F.sum(F.col("token").cast("decimal(20)"))).alias("content"),
        F.sum("free").alias("free"),
        F.max("weight").alias("weight"),
    )
    place_stats = _compute_place_stats(outlines).where(F.col("pages") >= MIN_PAGES)
    host_counts = outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
    place_stats = left_join(place_stats, host_counts, ["host"], "place")
    is_rare = F.col("pages") < min_support * F.col("host_pages")
    sort_key = F.struct(F.coalesce("new", "free") * F.col("weight"), "place")
    by_page = left_join(page_places, place_stats, ["host", "place"], "page").groupBy(
        "host", "page"
    )
    return by_page.agg(
        F.max_by("place", sort_key).alias("main"),
        F.max_by("content", sort_key).alias("content"),
        F.concat_ws("#", "host", F.max_by("place", F.struct(is_rare, sort_key))).alias(
            "layout"
        ),
    )


def _find_duplicate_pages(fingerprints: DataFrame) -> DataFrame:
    """Return the duplicate `page` hashes: all but the smallest per host and content hash."""
    groups = fingerprints.groupBy("host", "content").agg(F.min("page"), F.count("*"))
    groups = groups.toDF("host", "content", "first", "copies").where(
        F.col("copies") > 1
    )
    duplicates = inner_join(fingerprints, groups, ["host", "content"], "page")
    return duplicates.where(F.col("page") != F.col("first")).select("page")


def _find_rare_layouts(fingerprints: DataFrame, min_support: float) -> DataFrame:
    """Return `host`, `layout` and `page` for pages with a rare main slot.

    Layouts with fewer than `MIN_PAGES_FOR_TEXT` distinct articles are excluded.
    """
    articles = fingerprints.select("host", "main", "content").distinct()
    slot_counts = articles.groupBy("host", "main").agg(F.count("*").alias("pages"))
    frequent_slots = _filter_by_support(slot_counts, "main", articles, min_support)
    rare_pages = left_join(
        fingerprints, frequent_slots, ["host", "main"], "page"
    ).where(F.col("pages").isNull())
    layouts = rare_pages.groupBy("layout").agg(
        F.count_distinct("content").alias("articles")
    )
    layouts = layouts.where(F.col("articles") >= MIN_PAGES_FOR_TEXT)
    return inner_join(rare_pages, layouts, ["layout"], "page").select(
        "host", "layout", "page"
    )


def _compute_slot_stats(outlines: DataFrame, min_support: float) -> DataFrame:
    """Compute each frequent place's mean `new_chars` per page and `novelty` (new / total chars)."""
    frequent_places = _filter_by_support(
        _compute_place_stats(outlines), "place", outlines, min_support
    )
    return frequent_places.where(F.col("host_pages") >= MIN_PAGES).select(
        "host",
        "place",
        (F.col("new") / F.col("host_pages")).alias("new_chars"),
        (F.col("new") / F.col("chars")).alias("novelty"),
    )


def _infer_from_outlines(outlines: DataFrame, min_support: float) -> DataFrame:
    classes = _filter_valid_classes(
        materialize(_find_equivalence_classes(outlines, min_support)), outlines
    )
    slots = _collect_per_host(_compute_slot_stats(outlines, min_support), "slots")
    return materialize(
        _collect_per_host(classes, "classes").join(slots, "host", "left")
    )


def _infer_rare_layout_templates(
    rare_layouts: DataFrame,
    outlines: DataFrame,
    host_templates: DataFrame,
    min_support: float,
) -> DataFrame:
    """Infer a template for each rare layout, with its `pages` salted across several rows.

    The host template's slots are appended last, so their host-wide statistics take precedence.
    """
    layout_df = inner_join(outlines, rare_layouts.drop("host"), ["page"], "page")
    layout_df = _infer_from_outlines(
        layout_df.withColumn("host", F.col("layout")), min_support
    )
    layout_pages = rare_layouts.groupBy("host", "layout", salt("page").alias("salt"))
    layout_pages = layout_pages.agg(F.collect_list("page").alias("pages"))
    host_slots = host_templates.select("host", F.col("slots").alias("general"))
    joined = left_join(layout_pages, host_slots, ["host"], "layout")
    joined = joined.join(layout_df.withColumnRenamed("host", "layout"), "layout")
    slots = F.flatten(F.array_compact(F.array("slots", "general")))
    return joined.select(
        F.col("layout").alias("host"), "classes", slots.alias("slots"), "pages"
    )


def infer_templates(pages: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Infer a template (nested `classes` and `slots`) per `host` from the `url` and `html` columns.

    A token is considered if it occurs on at least a `min_support` fraction of the host's pages.
    Duplicate rows and articles count once, pages without a host are grouped as one host, and a host
    with a single article gets no template. A rare layout gets its own template, which applies to
    the page hashes listed in `pages`; that list is empty for a host's default template.
    """
    page_hash = F.xxhash64("url", "html").alias("page")
    outlines = pages.select(
        extract_host(F.col("url")), page_hash, _extract_outline(null_to_empty("html"))
    )
    outlines = materialize(
        outlines.toDF("host", "page", "outline").dropDuplicates(["page"])
    )
    fingerprints = materialize(_fingerprint_contents(outlines, min_support))
    outlines = anti_join(outlines, _find_duplicate_pages(fingerprints), ["page"])
    templates = _infer_from_outlines(outlines, min_support).withColumn(
        "pages", F.array().cast("array<long>")
    )
    rare_layouts = materialize(_find_rare_layouts(fingerprints, min_support))
    if rare_layouts.isEmpty():
        return templates
    return templates.union(
        _infer_rare_layout_templates(rare_layouts, outlines, templates, min_support)
    )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the article `text` and its length `n_chars` to `pages`, replacing those columns if present.

    Character references are decoded, and the article's blocks are joined in page order with single
    spaces. The text is empty if `html` is null or empty, or the page has no article. Pages without
    a template are scored on their own markup alone, and ties between slots go to the first one.
    """

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array, templates_json: pa.Array) -> pa.Array:
        parsed_pages = (Page(html.as_py()) for html in html_batch)
        return pa.array(
            map(main_text, parsed_pages, _decode_templates(templates_json)), pa.string()
        )

    encoded_templates = templates.select(
        "host", F.to_json(F.struct("classes", "slots")).alias("template")
    )
    layouts = templates.select(
        F.explode("pages").alias("page"), F.col("host").alias("layout")
    )
    df = nest_rows(
        pages, host=extract_host(F.col("url")), page=F.xxhash64("url", "html")
    )
    df = left_join(df, layouts, ["page"], "page").withColumn(
        "host", F.coalesce("layout", "host")
    )
    df = left_join(df, encoded_templates.distinct(), ["host"], "row.html")
    df = df.withColumn("text", main_text_udf(null_to_empty("row.html"), "template"))
    return unnest_rows(df, "text", n_chars=F.length("text").cast("long"))
