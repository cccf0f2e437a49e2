"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Every rule has a ladder of cutoffs from lenient to strict, fixed before any label is seen. A *level*
is one rung of all ladders, so a higher level rejects all that a lower one does. For each stratum,
such as a language, an exact binomial test on labelled good documents certifies the levels whose
false rejection is within the limit. The levels are nested, so they form a fixed sequence of tests
that costs one test's error; the strata share the error by Bonferroni's correction. With the stated
confidence the limit thus holds for all certified levels of all strata at once, and the labels are
free to pick the most useful of them.

Everything here is built-in expressions. Texts are shuffled only to meet a large table of labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.llm import binomial
from tailback.llm.columns import with_struct_fields, indices, nest_rows, unnest_rows
from tailback.llm.joins import left_join, inner_join
from tailback.llm.quality_signals import text_signals
from tailback.operators.lineage import materialize_with_count

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
LEVELS = 21


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose `signal`, SQL over the counts of `text_signals`, passes a cutoff.

    The cutoff moves from `lenient` to `strict`, and rejects the values that it has moved past.
    """

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return self.lenient + (self.strict - self.lenient) * level / (LEVELS - 1)

    def rejects(self, cutoff: Column) -> Column:
        signal = F.expr(self.signal)
        return signal > cutoff if self.lenient > self.strict else signal < cutoff


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", lenient=1.0, strict=0.05),
    QualityRule(
        "capitals", "try_divide(n_capitals, word_chars)", lenient=0.7, strict=0.15
    ),
    QualityRule("digits", "try_divide(n_digits, word_chars)", lenient=0.8, strict=0.3),
    QualityRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_words)", lenient=0.3, strict=0.05
    ),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", lenient=20.0, strict=10.0
    ),
    QualityRule(
        "short_words", "try_divide(word_chars, n_words)", lenient=1.5, strict=3.0
    ),
)


def _null_safe_key(stratum: str) -> Column:
    """Inside a struct, the null stratum can be joined like any other."""
    return F.struct(F.col(stratum).alias("name")).alias("stratum")


def _with_quality_signals(docs: DataFrame, stratum: str) -> DataFrame:
    rows = nest_rows(docs, stratum=_null_safe_key(stratum))
    words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words
    return with_struct_fields(rows, text_signals(F.col("row.text"))).withColumn(
        "base_failed", (words < MIN_WORDS) | too_repetitive
    )


def _failed_rules(rules: Sequence[QualityRule], cutoffs: Column) -> Column:
    names = (F.when(rule.rejects(cutoffs[rule.name]), rule.name) for rule in rules)
    return F.array_compact(F.array(*names))


def _cutoffs(rules: Sequence[QualityRule], level: Column) -> Column:
    return F.struct(*(rule.cutoff(level).alias(rule.name) for rule in rules))


def join_quality_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that have a `quality` label, with `good` for any label above 0."""
    verdicts = labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    rows = inner_join(
        nest_rows(docs, doc_id=F.col("doc_id")), verdicts, ["doc_id"], "row.text"
    )
    return unnest_rows(rows, "good")


def _count_rejections_by_level(
    holdout: DataFrame, stratum: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Per stratum its good documents, and the good and bad ones that each level rejects."""
    ladder = F.transform(indices(F.lit(LEVELS)), lambda level: _cutoffs(rules, level))
    passed = F.filter(
        ladder, lambda cutoffs: F.size(_failed_rules(rules, cutoffs)) == 0
    )
    histogram = (
        _with_quality_signals(holdout.filter(F.col("good").isNotNull()), stratum)
        .filter(~F.col("base_failed"))
        .groupBy("stratum", "row.good", F.size(passed).alias("passed"))
        .count()
    )

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def outcome(level: int) -> Column:
        good = F.col("good")
        rejected = F.col("passed") <= level
        return F.struct(
            F.lit(level).alias("level"),
            count(rejected & good).alias("good_rejected"),
            count(rejected & ~good).alias("bad_rejected"),
        )

    return histogram.groupBy("stratum").agg(
        count(F.col("good")).alias("n_good"),
        F.array(*map(outcome, range(LEVELS))).alias("levels"),
    )


def calibrate_cutoffs(
    holdout: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Choose `cutoffs` per `stratum` from documents with a `text` and a boolean `good`.

    Of the certified levels, the one that misjudges the fewest labelled documents wins, and the more
    lenient one on a tie. `false_rejection_bound` is its exact upper bound among good documents that
    pass the base rules. A stratum with too few labels to certify any level gets no row. Null is a
    stratum of its own, rows with a null `good` are ignored, and every row counts as one trial.
    """
    strata, tests = materialize_with_count(
        _count_rejections_by_level(holdout, stratum, rules)
    )
    error = (1 - confidence) / max(tests, 1)
    lost = F.col("good_rejected")
    trials = F.col("n_good")
    p_value = F.when(
        lost < max_false_rejection * trials,
        binomial.binomial_cdf(lost, trials, F.lit(max_false_rejection)),
    )
    certified = strata.select("stratum", "n_good", F.inline("levels")).filter(
        p_value <= error
    )
    merit = F.struct(
        lost - F.col("bad_rejected"), "level", "good_rejected", "bad_rejected"
    )
    best = certified.groupBy("stratum", "n_good").agg(F.min(merit).alias("best"))
    return best.select("stratum", "n_good", "best.*").select(
        F.col("stratum.name").alias("stratum"),
        "level",
        _cutoffs(rules, F.col("level")).alias("cutoffs"),
        "n_good",
        "good_rejected",
        "bad_rejected",
        binomial.clopper_pearson_upper_bound(lost, trials, error).alias(
            "false_rejection_bound"
        ),
    )


def _with_quality_flags(
    docs: DataFrame, calibration: DataFrame, stratum: str, rules: Sequence[QualityRule]
) -> DataFrame:
    table = calibration.select(
        _null_safe_key("stratum"), "cutoffs", "false_rejection_bound"
    )
    return (
        left_join(
            _with_quality_signals(docs, stratum), table, ["stratum"], "row.doc_id"
        )
        .withColumn("failed_rules", _failed_rules(rules, F.col("cutoffs")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum", "cutoffs")
    )


def evaluate_quality(
    docs: DataFrame,
    calibration: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Every row of `docs` with its counts, `base_failed`, `failed_rules` and `kept`.

    The base rules need no labels: fewer than ten words, which covers null and empty texts, or over
    a fifth of the words in repeated windows. In a stratum without cutoffs only they apply. A value
    exactly on a cutoff passes. Rows are judged one by one, whatever their ids, and the results
    replace columns of the same name.
    """
    rows = _with_quality_flags(docs, calibration, stratum, rules)
    return unnest_rows(rows, *rows.drop("row").columns)


def keep_good(
    docs: DataFrame,
    calibration: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """The rows that `judge` keeps, unchanged."""
    return unnest_rows(
        _with_quality_flags(docs, calibration, stratum, rules).filter("kept")
    )
