"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first copy.

1. Hash each line to an id. A unique line cannot be part of a repeat, so unique lines split each
   document into *sequences* of repeated lines. Only distinct sequences enter the suffix array.
2. A repeated run of at least `min_chars` is the union of its *windows*: the shortest runs of at
   least that length that start or end at one of its lines. Each line has at most two windows.
3. All occurrences of a window form one LCP interval of the suffix array. Keep the earliest.
4. A shorter run is boilerplate if it has at least `min_words` words and occurs in at least
   `min_docs` documents. It is likewise the union of the shortest runs with that many words. Count
   the documents containing each of these, and keep the earliest occurrence.
5. Merge the remaining windows into maximal runs and remove them from the texts.

Only built-in expressions are used. Texts are shuffled once, for the join with the lines to remove.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.llm.columns import (
    with_struct_fields,
    document_key,
    indices,
    let,
    nest_rows,
    unnest_rows,
)
from tailback.llm.joins import inner_join
from tailback.llm.suffix_array import find_earliest_per_lcp_interval, build_suffix_array
from tailback.operators.lineage import materialize

MIN_CHARS = 50
MIN_WORDS = 2
MIN_DOCS = 20

_WORD_PATTERN = r"\p{IsIdeographic}|[\p{L}\p{N}][^\s\p{Z}\p{IsIdeographic}]*"


def _find_repeated_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each repeated line's `doc`, `number`, `id` and `size`, plus `words` if it is short."""

    def build_line_metadata(line: Column) -> Column:
        size = F.length(line) + 1
        word_count = F.when(
            size < min_chars, F.regexp_count(line, F.lit(_WORD_PATTERN))
        )
        return F.struct(
            F.xxhash64(line).alias("id"), size.alias("size"), word_count.alias("words")
        )

    lines = F.transform(F.split("text", "\n"), build_line_metadata)
    doc_lines = docs.filter(F.col("text").isNotNull()).select(document_key(), lines)
    doc_lines = materialize(doc_lines.toDF("doc", "lines").distinct())
    # Finding the unique lines instead avoids a join on the id, where boilerplate is a hot key.
    unique_lines = (
        doc_lines.select("doc", F.posexplode("lines.id").alias("number", "id"))
        .groupBy("id")
        .agg(
            F.count("*").alias("count"), F.first(F.struct("doc", "number")).alias("at")
        )
        .filter(F.col("count") == 1)
        .groupBy("at.doc")
        .agg(F.collect_list("at.number").alias("singles"))
    )
    repeated_indices = F.array_except(
        indices(F.size("lines")), F.coalesce("singles", F.array())
    )
    repeated_lines = F.transform(
        repeated_indices, lambda i: F.col("lines")[i].withField("number", i)
    )
    return doc_lines.join(unique_lines, "doc", "left").select(
        "doc", F.inline(repeated_lines)
    )


def _assign_sequences(lines: DataFrame, min_chars: int) -> DataFrame:
    """Assign each line its `sequence`, its `position` within it, and its two window lengths.

    `opening` is the line count of the window starting at the line, and `closing` that of the window
    ending at it. Each is null if the sequence is too short; `closing` is also null if that window
    duplicates an opening window.
    """
    sequence_id = F.col("number") - F.row_number().over(
        Window.partitionBy("doc").orderBy("number")
    )
    by_sequence = Window.partitionBy("doc", "stretch")
    cumulative = by_sequence.orderBy("number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = lines.withColumn("stretch", sequence_id).withColumns(
        {
            "position": F.row_number().over(cumulative) - 1,
            "start": F.sum("size").over(cumulative) - F.col("size"),
            "end": F.sum("size").over(cumulative),
        }
    )
    lookahead = by_sequence.orderBy("start").rangeBetween(0, min_chars - 1)
    lookback = by_sequence.orderBy("end").rangeBetween(1 - min_chars, 0)
    has_opening = F.max("end").over(lookahead) - F.col("start") >= min_chars
    has_distinct_closing = F.col("start") - F.min("start").over(lookback) >= min_chars
    return with_offsets.select(
        F.struct("doc", "stretch").alias("sequence"),
        "position",
        "number",
        "id",
        "words",
        "start",
        "end",
        F.when(has_opening, F.count("*").over(lookahead)).cast("int").alias("opening"),
        F.when(has_distinct_closing, F.count("*").over(lookback))
        .cast("int")
        .alias("closing"),
    )


def _deduplicate_sequences(lines: DataFrame) -> DataFrame:
    symbols = F.sort_array(F.collect_list(F.struct("position", "id")))["id"].alias(
        "symbols"
    )
    sequences = lines.groupBy("sequence").agg(
        symbols, F.count("opening").alias("starts")
    )
    return (
        sequences.filter("starts > 0")
        .groupBy("symbols")
        .agg(F.min("sequence").alias("sequence"))
    )


def _build_windows(lines: DataFrame) -> DataFrame:
    """Return each window's start (`sequence`, `position`, `number`) and line count (`depth`)."""

    def build_window(depth: Column, lines_back: Column) -> Column:
        return F.struct(
            (F.col("position") - lines_back).alias("position"),
            (F.col("number") - lines_back).alias("number"),
            depth.alias("depth"),
        )

    opening = F.col("opening")
    closing = F.col("closing")
    windows = F.array(
        build_window(opening, F.lit(0)), build_window(closing, closing - 1)
    )
    return lines.select("sequence", F.inline(windows)).filter(
        F.col("depth").isNotNull()
    )


def _build_short_windows(lines: DataFrame, min_chars: int, min_words: int) -> DataFrame:
    """Return minimal runs of short lines with `min_words` that start or end at a line with words.

    Each row has the `doc`, first line `number`, line count (`depth`) and content hash (`run`).
    """
    by_sequence = Window.partitionBy("sequence")
    word_count = F.col("words")
    word_end = F.col("after")
    short_lines = lines.filter(word_count.isNotNull())
    short_lines = short_lines.withColumn(
        "after", F.sum(word_count).over(by_sequence.orderBy("start"))
    )
    word_start = word_end - word_count
    # A window frame never spans a long line, so the lines in a frame are consecutive.
    frame_lines = F.collect_list(
        F.struct("number", "id", word_start.alias("before"), word_end)
    )
    lines_ahead = frame_lines.over(
        by_sequence.orderBy("start").rangeBetween(0, min_chars - 1)
    )
    lines_behind = frame_lines.over(
        by_sequence.orderBy("end").rangeBetween(1 - min_chars, 0)
    )
    opening = F.filter(
        F.sort_array("ahead"), lambda line: line["before"] < word_start + min_words
    )
    closing = F.filter(
        F.sort_array("behind"), lambda line: line["after"] > word_end - min_words
    )
    first = F.get("window", 0)
    last = F.try_element_at("window", F.lit(-1))
    return (
        short_lines.withColumns({"ahead": lines_ahead, "behind": lines_behind})
        .filter(word_count > 0)
        .withColumn("window", F.explode(F.array_distinct(F.array(opening, closing))))
        .filter(last["after"] - first["before"] >= min_words)
        .select(
            "sequence.doc", first["number"], F.size("window"), F.xxhash64("window.id")
        )
        .toDF("doc", "number", "depth", "run")
    )


def _find_duplicate_boilerplate(windows: DataFrame, min_docs: int) -> DataFrame:
    """Return all but the earliest copy of each short window in at least `min_docs` documents."""
    location = F.struct("doc", "number")
    frequent_runs = (
        windows.groupBy("run", "doc")
        .agg(F.min("number").alias("number"))
        .groupBy("run")
        .agg(F.count("*").alias("docs"), F.min(location).alias("earliest"))
        .filter(F.col("docs") >= min_docs)
    )
    return inner_join(windows, frequent_runs, ["run"], "doc").filter(
        location != F.col("earliest")
    )


def _find_lines_to_remove(
    docs: DataFrame, min_chars: int, min_words: int, min_docs: int
) -> DataFrame:
    """Return the sorted line numbers to remove, as `copied`, for each `doc` with duplicates."""
    lines = materialize(
        _assign_sequences(_find_repeated_lines(docs, min_chars), min_chars)
    )
    windows = _build_windows(lines)
    entries = build_suffix_array(_deduplicate_sequences(lines)).join(
        windows, ["sequence", "position"]
    )
    first_occurrences = find_earliest_per_lcp_interval(entries)
    boilerplate = _find_duplicate_boilerplate(
        _build_short_windows(lines, min_chars, min_words), min_docs
    )
    line_numbers = F.sequence("number", F.col("number") + F.col("depth") - 1)
    return (
        windows.join(first_occurrences, first_occurrences.columns, "left_anti")
        .select("sequence.doc", "number", "depth")
        .union(boilerplate.select("doc", "number", "depth"))
        .select("doc", F.explode(line_numbers).alias("number"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("number")).alias("copied"))
    )


def _group_into_runs(numbers: Column) -> Column:
    """Group sorted line numbers into maximal consecutive runs."""
    starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.arrays_zip(starts.alias("first_line"), ends.alias("last_line"))


def _remove_duplicate_lines(
    docs: DataFrame, min_chars: int, min_words: int, min_docs: int
) -> DataFrame:
    """Return `nest_rows` output with deduplicated `text` and removed line numbers in `copied`."""
    if min(min_chars, min_words, min_docs) < 1:
        raise ValueError("min_chars, min_words and min_docs must be at least 1.")
    duplicates = _find_lines_to_remove(docs, min_chars, min_words, min_docs).hint(
        "shuffle_hash"
    )
    rows = nest_rows(docs, doc=document_key()).join(duplicates, "doc", "left")
    text = F.col("row.text")
    duplicate_indices = F.col("copied")

    def drop_duplicates(lines: Column) -> Column:
        retained_indices = F.array_except(indices(F.size(lines)), duplicate_indices)
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    deduplicated = F.when(duplicate_indices.isNull(), text).otherwise(
        let(F.split(text, "\n"), drop_duplicates)
    )
    rows = with_struct_fields(rows, F.struct(deduplicated.alias("text")))
    return rows.withColumn("copied", F.coalesce(duplicate_indices, F.array()))


def remove_repeated_runs(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_words: int = MIN_WORDS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Remove from `text` every run of lines with at least `min_chars` that occurred earlier.

    Later copies of a shorter run are also removed if its first and last lines contain words, it has
    at least `min_words` in total, and it occurs in at least `min_docs` documents. Each ideograph
    counts as a word.

    Lines are split on line feeds and compared by a 64-bit hash; their length includes the line
    feed. Runs never span documents, and occurrences are ordered by `doc_id`, then line number.
    Other short and blank lines are removed only as part of a longer repeat, and the first
    occurrence of every line is kept.

    Every row is returned with `removed_lines` and `removed_runs`, which overwrite columns of the
    same name. Line numbers are zero-based. Null text stays null, and text with all lines removed
    becomes empty. Null ids sort last. Rows with the same id and text are treated as one document
    and get the same result.
    """
    duplicate_indices = F.col("copied")
    rows = _remove_duplicate_lines(docs, min_chars, min_words, min_docs)
    return unnest_rows(
        rows,
        "text",
        removed_lines=F.size(duplicate_indices),
        removed_runs=_group_into_runs(duplicate_indices),
    )


def without_repeated_runs(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_words: int = MIN_WORDS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Like `remove_repeated_runs`, but keep only the input columns and drop rows it left blank."""
    should_keep = (F.size("copied") == 0) | F.col("text").rlike(r"\S")
    rows = _remove_duplicate_lines(docs, min_chars, min_words, min_docs)
    return unnest_rows(rows.filter(should_keep), "text")
