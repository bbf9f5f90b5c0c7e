"""Positions, per-group ranks, series means and top-k.

Rankings always break ties by the grouping key, so every result is independent
of partitioning and input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column]


def asc_first(c: str) -> Column:
    """Ascending, NULL first (a NULL metric ranks best)."""
    return F.col(c).asc_nulls_first()


def asc_last(c: str) -> Column:
    """Ascending, NULL last (the tie-break order of grouping keys)."""
    return F.col(c).asc_nulls_last()


def desc_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def global_position(df: DataFrame, order: OrderSpec, name: str) -> DataFrame:
    """0-based position in ``order`` over the whole frame, as a long.

    An unpartitioned window runs in one task, so use it only on an aggregate with
    one row per airport, state or region, never on flight rows.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - F.lit(1)).cast("long"))


def rank_within(df: DataFrame, partition: Sequence[str], order: OrderSpec,
                name: str) -> DataFrame:
    """1-based position within each partition (for example per year), as an int."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def rank_within_year(df: DataFrame, order: OrderSpec, name: str,
                     year: str = "year") -> DataFrame:
    """1-based position within each year."""
    return rank_within(df, [year], order, name)


def series_mean(df: DataFrame, key: Sequence[str] | str, value: str,
                name: str = "series_mean") -> DataFrame:
    """Unweighted mean of ``value`` over each key's rows, NULL values skipped."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.withColumn(name, F.avg(value).over(Window.partitionBy(*keys)))


def sort_rows(df: DataFrame, order: OrderSpec) -> DataFrame:
    return df.orderBy(*order)


def top_k(df: DataFrame, order: OrderSpec, k: int, rank_name: str | None = None) -> DataFrame:
    """First ``k`` rows by ``order``; optionally number them from 1.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps its own
    k best rows and only those reach the final merge.
    """
    out = df.orderBy(*order).limit(int(k))
    if rank_name:
        out = out.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out


def top_k_per_group(df: DataFrame, group: Sequence[str], order: OrderSpec, k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1.

    Spark plans the ``row_number() <= k`` filter as a WindowGroupLimit, which
    drops rows beyond the k-th before the shuffle.
    """
    out = rank_within(df, group, order, rank_name)
    return out.where(F.col(rank_name) <= F.lit(int(k)))
