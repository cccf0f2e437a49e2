"""Exact binomial tails and confidence bounds, as built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailback.llm.columns import indices

_BISECTION_STEPS = 30


def binomial_cdf(events: Column, trials: Column, chance: Column) -> Column:
    """The probability of no more than `events` in `trials`, for a `chance` between 0 and 1.

    Terms are added as logarithms, since the first ones underflow for a large number of trials.
    """

    def sums(term: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"))

    def add_next(so_far: Column, count: Column) -> Column:
        term = so_far["term"] + F.log(
            (trials - count) / (count + 1) * chance / (1 - chance)
        )
        gap = F.abs(so_far["total"] - term)
        return sums(term, F.greatest(so_far["total"], term) + F.log1p(F.exp(-gap)))

    none = trials * F.log1p(-chance)
    return F.aggregate(
        indices(events), sums(none, none), add_next, lambda end: F.exp(end["total"])
    )


def clopper_pearson_upper_bound(events: Column, trials: Column, error: float) -> Column:
    """The Clopper-Pearson bound, which the true chance exceeds with probability `error` at most."""

    def narrow(bound: Column, halving: Column) -> Column:
        lower = bound - F.pow(0.5, halving + 1)
        return F.when(binomial_cdf(events, trials, lower) <= error, lower).otherwise(
            bound
        )

    return F.aggregate(indices(F.lit(_BISECTION_STEPS)), F.lit(1.0), narrow)
