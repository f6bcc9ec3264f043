"""The 1 to 5 rating scale and conversions from model outputs to ratings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RATINGS = (1, 2, 3, 4, 5)
LOWEST, HIGHEST = RATINGS[0], RATINGS[-1]
TARGETS = ("clarity", "difficulty")


def rating_column(target: str) -> str:
    """Return the name of the rating column for ``target``."""
    return f"{target}_rating"


def valid_rating(rating: Column) -> Column:
    """Return the unrounded rating if it is in range, otherwise null."""
    return F.when(rating.between(LOWEST, HIGHEST), rating)


def whole_rating(rating: Column) -> Column:
    """Truncate a rating to an integer, returning null if it is out of range."""
    return valid_rating(rating).cast("int")


def mean_valid_ratings() -> list[Column]:
    """Return the ``avg_clarity`` and ``avg_difficulty`` aggregates, ignoring out-of-range ratings."""
    return [
        F.avg(valid_rating(F.col(rating_column(target)))).alias(f"avg_{target}")
        for target in TARGETS
    ]


def explode_targets(
    get_fields: Callable[[str], Sequence[Column]], targets: Sequence[str] = TARGETS
) -> Column:
    """Generate one row per target, with ``target_col`` and the columns from ``get_fields(target)``."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(target).alias("target_col"), *get_fields(target))
                for target in targets
            )
        )
    )


def nearest_rating(estimate: Column) -> Column:
    """Round an estimate half-even and clip it to the rating range."""
    clipped = F.least(F.greatest(F.rint(estimate), F.lit(LOWEST)), F.lit(HIGHEST))
    return F.when(estimate.isNotNull(), clipped).cast("int")


def argmax_position(scores: Column) -> Column:
    """Return the 1-based index of the highest score, taking the first on ties. For five scores this is the rating."""
    return F.array_position(scores, F.array_max(scores)).cast("int")


def ordinal_shares(above: Column) -> Column:
    """Difference P(rating > k), k = 1..4, into five raw class probabilities; negative where non-monotonic."""
    clipped = F.transform(
        above, lambda p: F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    )
    return F.zip_with(
        F.array_prepend(clipped, 1.0),
        F.array_append(clipped, 0.0),
        lambda upper, lower: upper - lower,
    )


def ordinal_probabilities(above: Column) -> Column:
    """Convert four cumulative probabilities to five class probabilities, clipping negatives to 0 and renormalizing."""
    raw_probs = F.transform(ordinal_shares(above), lambda p: F.greatest(p, F.lit(0.0)))
    return F.aggregate(
        raw_probs,
        F.lit(0.0),
        lambda acc, p: acc + p,
        lambda total: F.transform(raw_probs, lambda p: p / total),
    )
