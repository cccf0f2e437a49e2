"""Counts that tell prose from junk, as built-in expressions over whole texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailback.llm.columns import indices, let, null_to_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 5


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(F.concat_ws("", F.regexp_extract_all(text, F.lit(pattern), 0)))


def _count_duplicates(values: Column) -> Column:
    """How many elements equal an earlier one."""
    return let(values, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more, its first occurrence included."""
    starts = indices(F.size(words) - (REPEAT_WINDOW - 1))

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def spelled_out(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    def covered(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            return own["text"].isin(
                F.get(ordered, at - 1)["text"], F.get(ordered, at + 1)["text"]
            )

        repeated = F.filter(ordered, has_twin)["start"]
        spans = F.transform(
            repeated, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    # Distinct hashes prove distinct windows, so most texts need no sort.
    may_repeat = (
        _count_duplicates(F.transform(starts, lambda start: F.xxhash64(*window(start))))
        > 0
    )
    exact = let(F.sort_array(F.transform(starts, spelled_out)), covered)
    return F.when(may_repeat, exact).otherwise(0)


def text_signals(text: Column) -> Column:
    """A struct of counts; all are 0 for a null or empty text.

    `n_words` and `word_chars` count the runs without ASCII white space and their code points.
    `n_symbols` counts markup characters, `n_capitals` upper-case letters and `n_digits` digits.
    `n_dup_lines` counts the lines with a word that equal an earlier line, and `n_repeat_words` the
    words in five-word windows that the text holds more than once.
    """
    text = null_to_empty(text)

    def counts(words: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_matching_chars(text, SYMBOL_PATTERN),
            "n_dup_lines": _count_duplicates(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": _count_matching_chars(text, r"\p{Lu}+"),
            "n_digits": _count_matching_chars(text, "[0-9]+"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), counts)
