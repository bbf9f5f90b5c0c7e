"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cancellation codes of the on-time extract and the reason each stands for.
CANCELLATION_REASONS: dict[str, str] = {
    "A": "carrier",
    "B": "weather",
    "C": "national aviation system",
    "D": "security",
}


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentage(part: Column | str, total: Column | str) -> Column:
    """100 * part / total as a double; NULL when total is zero or NULL."""
    return F.try_divide(F.lit(100.0) * col_(part), col_(total))


def cancellation_reason(code: Column | str) -> Column:
    """Readable reason for a cancellation code; unknown codes pass through unchanged."""
    code = col_(code)
    expr = None
    for key, label in CANCELLATION_REASONS.items():
        expr = (F.when(code == key, F.lit(label)) if expr is None
                else expr.when(code == key, F.lit(label)))
    return expr.otherwise(code)


def delay_points(delayed: Column | str) -> Column:
    """One point per 15 delayed flights, plus one; zero without a delayed flight."""
    delayed = col_(delayed)
    return F.when(delayed > 0, F.floor(delayed / F.lit(15)) + F.lit(1)).otherwise(F.lit(0))


def penalty_score(flights: Column | str, delayed: Column | str,
                  cancelled: Column | str) -> Column:
    """(delay points + 20 * cancelled flights) / flights."""
    points = delay_points(delayed) + F.lit(20) * col_(cancelled)
    return F.try_divide(points.cast("double"), col_(flights).cast("double"))


def inefficiency_index(*ranks: Column | str) -> Column:
    """Sum of the ranks plus their population standard deviation.

    With ``s`` the sum and ``q`` the sum of squares of the three ranks, the
    deviation is ``sqrt(3q - s^2) / 3``.  Both sums are exact integers, so
    permutations of the same ranks give bit-identical indexes.
    """
    if len(ranks) != 3:
        raise ValueError("the index combines exactly three ranks")
    rs = [col_(r).cast("long") for r in ranks]
    s = rs[0] + rs[1] + rs[2]
    q = rs[0] * rs[0] + rs[1] * rs[1] + rs[2] * rs[2]
    return s.cast("double") + F.sqrt((F.lit(3) * q - s * s).cast("double")) / F.lit(3.0)


def min_max_scale(x: Column | str, lo: Column | str, hi: Column | str,
                  invert: bool = False) -> Column:
    """(x - lo) / (hi - lo), or one minus that; not clamped, NULL for a zero range."""
    x, lo, hi = col_(x), col_(lo), col_(hi)
    scaled = F.try_divide((x - lo).cast("double"), (hi - lo).cast("double"))
    return F.lit(1.0) - scaled if invert else scaled


def count_if(pred: Column) -> Column:
    """Number of rows where ``pred`` is true (NULL counts as false); 0 for no rows."""
    return F.count(F.when(pred, F.lit(1)))
