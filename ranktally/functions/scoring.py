"""Ballot scoring and the derived vote metrics.

A pick at position ``p`` of a ballot with ``n`` picks scores
``low + (high - low) * (n - p) / (n - 1)``: ``high`` for the first pick and
``low`` for the last; a lone pick scores ``high``.

Scores are fractions with denominator ``n - 1``.  Summing them as doubles makes
totals depend on the order of addition, which splits true ties once ranks are
taken.  Every score is therefore also carried as an exact integer count of
``1 / unit`` steps, where ``unit`` is divisible by every possible ``n - 1``;
totals are summed as integers and divided once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoreRule:
    """Points for the first and last pick, and the longest ballot."""

    high: int = 30
    low: int = 5
    max_picks: int = 15
    decimals: int = 6

    @property
    def unit(self) -> int:
        """Least common multiple of 1 .. max_picks - 1."""
        return reduce(math.lcm, range(1, max(2, self.max_picks)), 1)

    def score(self, position: Column, size: Column) -> Column:
        span = float(self.high - self.low)
        return F.when(size > 1, F.lit(float(self.low)) + F.lit(span) * (size - position) / (size - 1)) \
            .otherwise(F.lit(float(self.high)))

    def score_units(self, position: Column, size: Column) -> Column:
        """The same score as an exact integer multiple of ``1 / unit``."""
        unit = self.unit
        span = self.high - self.low
        return F.when(size > 1, F.lit(self.low * unit) + F.lit(span) * (size - position) * (F.lit(unit) / (size - 1)).cast("long")) \
            .otherwise(F.lit(self.high * unit)).cast("long")

    def total_from_units(self, units: Column) -> Column:
        """Exact sum of scores, rounded half-up to ``decimals`` places, as a double."""
        exact = units.cast("decimal(38,0)") / F.lit(self.unit).cast("decimal(38,0)")
        return F.round(exact, self.decimals).cast("double")


def share(part: Column, whole: Column) -> Column:
    """``100 * part / whole``, null when the whole is null or 0."""
    return F.try_divide(F.lit(100.0) * part, whole)


def rarity(nb_votes: Column, weight: Column) -> Column:
    """Reciprocal of an album's votes times its family's vote share."""
    return F.try_divide(F.lit(1.0), nb_votes * weight)


def pop_score(score: Column, total_score: Column, threshold: Column, scale: float = 1000.0) -> Column:
    """Popularity of a pick: its score times how far its album is above the threshold."""
    return score * (total_score - threshold) / F.lit(scale)


def edgyness(top_size: Column, pop: Column) -> Column:
    """Ballot length over popularity; null when popularity is 0 or null."""
    return F.when(pop != 0, top_size / pop)
