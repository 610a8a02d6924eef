"""Chances as column expressions that keep their relative precision however small they are."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _counts(first: Column, last: Column) -> Column:
    """first, first + 1, ... last; none if last is below first."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def binomial_tails(hits: Column, trials: Column, chance: Column, miss: Column) -> tuple[Column, Column]:
    """Chances of ``hits`` or more, and of ``hits`` or fewer, in ``trials`` tries (whole numbers from 0).

    ``chance`` and ``miss`` add up to 1; both are given, since 1 - chance loses digits near 1.  The tail
    away from the mean is summed up outwards, where its terms only fall; the other one follows from it.
    """
    exactly = F.exp(F.aggregate(_counts(F.lit(1).cast("bigint"), hits), F.lit(0.0), lambda s, i: s + F.log((trials - hits + i) / i))
                    + hits * F.log(chance) + (trials - hits) * F.log(miss))
    above = hits >= trials * chance
    k, odds = F.when(above, hits).otherwise(trials - hits), F.when(above, chance / miss).otherwise(miss / chance)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def longer(state: Column, i: Column) -> Column:
        term = state["term"] * odds * (trials - i + 1) / i
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    outer = exactly * F.aggregate(_counts(k + 1, trials), start, longer, lambda state: state["sum"])
    inner = 1 + exactly - outer
    certain = (chance <= 0) | (miss <= 0)
    pick = lambda a, b: F.when(certain, 1.0).when(above, a).otherwise(b)
    return pick(outer, inner), pick(inner, outer)
