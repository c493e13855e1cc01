"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
Null handling is explicit: ``least``/``greatest`` skip nulls and would turn a missing value into
a bound, so bounding is written with ``when``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: str | Column, lo=None, hi=None) -> Column:
    """Bound a value to ``[lo, hi]``; a null stays null."""
    x = col_or(c)
    out = x
    if lo is not None and hi is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)
    elif lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(x)
    elif hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(x)
    return out


def bin_label(c: str | Column, edges: Sequence[float], labels: Sequence[str],
              right: bool = True) -> Column:
    """Label of the bin holding a value, null outside all bins.

    ``right=True`` gives right-closed bins ``(e[i], e[i+1]]``; ``right=False`` left-closed
    ``[e[i], e[i+1])``.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    x = col_or(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi) if right else (x >= lo) & (x < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


# Popularity bands and listener age groups: right-closed edges and their labels.
POPULARITY_EDGES = [0, 25, 50, 75, 100]
POPULARITY_LABELS = ["Low", "Medium", "High", "Very High"]
AGE_EDGES = [0, 18, 25, 35, 50, 100]
AGE_LABELS = ["Under 18", "18-24", "25-34", "35-49", "50+"]


def popularity_category(c: str | Column = "popularity") -> Column:
    return bin_label(c, POPULARITY_EDGES, POPULARITY_LABELS, right=True)


def age_group(c: str | Column = "user_age") -> Column:
    return bin_label(c, AGE_EDGES, AGE_LABELS, right=True)


def listen_percentage(listened: str | Column = "listened_ms",
                      duration: str | Column = "duration_ms") -> Column:
    """``min(100, listened / duration * 100)``; null when either is null or duration is 0."""
    pct = F.try_divide(col_or(listened).cast("double"), col_or(duration).cast("double")) * 100.0
    return F.when(pct > 100.0, F.lit(100.0)).otherwise(pct)


def complete_listen(pct: str | Column = "listen_percentage", threshold: float = 85.0) -> Column:
    """Strictly above the threshold; a null percentage is not complete."""
    return F.coalesce(col_or(pct) > F.lit(threshold), F.lit(False))


def ratio(num: str | Column, den: str | Column) -> Column:
    """Division that yields null instead of failing on a zero denominator."""
    return F.try_divide(col_or(num).cast("double"), col_or(den).cast("double"))


def share(predicate: Column) -> Column:
    """Aggregate: fraction of rows for which ``predicate`` is true (null counts as false)."""
    return ratio(F.count_if(F.coalesce(predicate, F.lit(False))), F.count(F.lit(1)))


def round_ratio_half_up(num: str, den: str, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    ``num`` and ``den`` are SQL expressions of non-negative integers.  The rounding is done with integer
    division, so a tie such as 3.005 is decided on the exact quotient rather than on the
    nearest binary double of it.
    """
    factor = 10 ** scale
    rounded = F.expr(f"(CAST({num} AS BIGINT) * {2 * factor} + CAST({den} AS BIGINT)) "
                     f"div (CAST({den} AS BIGINT) * 2)")
    return F.when(F.expr(den) > 0, rounded.cast("double") / F.lit(float(factor)))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, for timestamps without zone."""
    micros = F.timestamp_diff("MICROSECOND", col_or(start), col_or(end))
    return F.floor(micros / F.lit(86_400_000_000))


def count_pieces(c: str | Column, sep: str = ",") -> Column:
    """Number of pieces after splitting on ``sep`` (empty pieces count); null gives 0."""
    x = col_or(c)
    return F.when(x.isNull(), F.lit(0)).otherwise(F.size(F.split(x, _regex_literal(sep), -1)))


def _regex_literal(s: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in s)
