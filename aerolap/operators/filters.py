"""Row filters on the flight facts.

Each filter is a plain predicate on stored columns, so Catalyst pushes it into
the Parquet scan (and prunes ``Year`` partitions of a partitioned layout).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUSES = ("early", "on_time", "late")


def project_columns(df: DataFrame, columns: dict[str, Column | str] | list[str]) -> DataFrame:
    """Select, rename and derive columns: a list keeps names, a dict maps new name to source."""
    if isinstance(columns, dict):
        return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name)
                           for name, src in columns.items()])
    return df.select(*columns)


def year_range_predicate(start: int | None, end: int | None, column: str = "Year") -> Column:
    """Inclusive year range; reversed bounds are swapped, a missing bound is open."""
    if start is not None and end is not None and start > end:
        start, end = end, start
    pred = F.col(column).isNotNull()
    if start is not None:
        pred = pred & (F.col(column) >= F.lit(int(start)))
    if end is not None:
        pred = pred & (F.col(column) <= F.lit(int(end)))
    return pred


def filter_year_range(df: DataFrame, start: int | None, end: int | None,
                      column: str = "Year") -> DataFrame:
    return df.where(year_range_predicate(start, end, column))


def distinct_years(years: Iterable[int]) -> list[int]:
    return sorted({int(y) for y in years})


def filter_years(df: DataFrame, years: Iterable[int] | int, column: str = "Year") -> DataFrame:
    """Rows whose year is one of ``years``; repeats in the list change nothing."""
    if isinstance(years, int):
        years = [years]
    return df.where(F.col(column).isin(distinct_years(years)))


def departure_status_predicate(status: str, delay: str = "DepDelay") -> Column:
    """early: delay < 0, on_time: delay = 0, late: delay > 0; a NULL delay matches none."""
    d = F.col(delay)
    if status == "early":
        return d < 0
    if status == "on_time":
        return d == 0
    if status == "late":
        return d > 0
    raise ValueError(f"unknown departure status {status!r}; expected one of {STATUSES}")


def filter_departure_status(df: DataFrame, status: str) -> DataFrame:
    return df.where(departure_status_predicate(status))


def cancelled_predicate(cancelled: bool = True) -> Column:
    """Cancelled = 1 or operated = 0; a NULL flag is neither."""
    return F.col("Cancelled") == (1 if cancelled else 0)


def filter_cancelled(df: DataFrame, cancelled: bool = True) -> DataFrame:
    return df.where(cancelled_predicate(cancelled))


def filter_reason_recorded(df: DataFrame) -> DataFrame:
    return df.where(F.col("CancellationCode").isNotNull())


def clean_state_names(states: Iterable[str] | str) -> list[str]:
    """Trim the requested names; the data is matched exactly, case included."""
    if isinstance(states, str):
        states = states.split(",")
    return sorted({s.strip() for s in states if s is not None and s.strip()})


def filter_origin_states(df: DataFrame, states: Iterable[str] | str) -> DataFrame:
    return df.where(F.col("OriginStateName").isin(clean_state_names(states)))


def contiguous_state_names(states: DataFrame) -> DataFrame:
    """Names of the 48 contiguous states, from the state geography table.

    Not de-duplicated: the only consumer is a semi join, which a repeated name
    cannot multiply.
    """
    return states.where(F.col("contiguous")).select(F.col("state_name").alias("_cont_name"))


def filter_continental(df: DataFrame, states: DataFrame) -> DataFrame:
    """Departures from a contiguous state, matched exactly by origin state name.

    The geography table has a fixed size (one row per state or territory), so it
    is broadcast and the semi join runs inside the scan's stage without a shuffle.
    """
    names = F.broadcast(contiguous_state_names(states))
    return df.join(names, df["OriginStateName"] == names["_cont_name"], "left_semi")
