"""Scoring rules of a review, as JVM-side column expressions.

A review counts against its key only when its verdict label is exactly
``Negative``: case and surrounding spaces matter, and a null label is not
negative.  A negative review subtracts its points, any other review adds them.
All ratios are plain double arithmetic with the division done before the
multiplication, so ``29 / 100 * 100`` stays ``28.999999999999996``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one verdict label that marks a review as negative.
NEGATIVE_LABEL = "Negative"
# Default negative-share limit in percent, and the default leaderboard length.
DEFAULT_LIMIT_PCT = 10
DEFAULT_TOP_K = 10

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_negative(evaluation: str | Column = "evaluation") -> Column:
    """True only for the exact label ``Negative``; null gives False, never null."""
    return _col(evaluation).eqNullSafe(F.lit(NEGATIVE_LABEL))


def signed_points(points: str | Column = "points", evaluation: str | Column = "evaluation") -> Column:
    """``-points`` for a negative review, ``points`` otherwise."""
    p = _col(points)
    return F.when(is_negative(evaluation), -p).otherwise(p)


def negative_percentage(neg_reviews: str | Column = "neg_reviews", reviews: str | Column = "reviews") -> Column:
    """Share of negative reviews in percent: divide first, then multiply by 100."""
    return (_col(neg_reviews).cast("double") / _col(reviews).cast("double")) * F.lit(100.0)


def average_points(net_points: str | Column = "net_points", reviews: str | Column = "reviews") -> Column:
    """Net signed points per review, over all reviews of the key."""
    return _col(net_points).cast("double") / _col(reviews).cast("double")


def inverse_share(total_reviews: str | Column, reviews: str | Column = "reviews") -> Column:
    """All reviews over this key's reviews, rounded half up to one decimal."""
    return F.round(_col(total_reviews).cast("double") / _col(reviews).cast("double"), 1)


def rounded_percentage(pct: str | Column) -> Column:
    """A percentage rounded half up to one decimal, for display only."""
    return F.round(_col(pct), 1)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
