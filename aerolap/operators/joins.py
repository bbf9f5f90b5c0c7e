"""Joins of the flight analyses.

The lookups and the state geography are reference data whose size is set by a
code system, not by the number of flights: airport ids are five-digit codes
(fewer than 90,000), carrier codes a few thousand at most, states 56.  They are
resolved to one row per code and broadcast, so joining them to flight-sized
data never shuffles the flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolap.functions.expressions import count_if
from aerolap.operators.filters import cancelled_predicate
from aerolap.sources.lookups import resolve_lookup


def airport_traffic(df: DataFrame) -> DataFrame:
    """Operated departures and arrivals per airport id, for airports with both.

    One scan: every flight row is emitted twice (as origin and as destination)
    and a single grouped aggregate counts both roles, instead of two scans and
    a join.  NULL ids are dropped.
    """
    op = cancelled_predicate(False)
    roles = df.select(
        F.explode(F.array(
            F.struct(F.col("OriginAirportID").alias("airport_id"), F.lit(True).alias("dep")),
            F.struct(F.col("DestAirportID").alias("airport_id"), F.lit(False).alias("dep")),
        )).alias("r"),
        op.alias("op"),
    ).where(F.col("op") & F.col("r.airport_id").isNotNull())
    counts = roles.groupBy(F.col("r.airport_id").alias("airport_id")).agg(
        count_if(F.col("r.dep")).alias("departures"),
        count_if(~F.col("r.dep")).alias("arrivals"),
    )
    return (counts.where((F.col("departures") > 0) & (F.col("arrivals") > 0))
            .withColumn("total_flights", F.col("departures") + F.col("arrivals")))


def join_metrics(frames: Sequence[DataFrame], key: Sequence[str] | str,
                 how: str = "inner") -> DataFrame:
    """Align several per-key metric tables on their key (airport, state, region, year)."""
    keys = [key] if isinstance(key, str) else list(key)
    out = frames[0]
    for frame in frames[1:]:
        out = out.join(frame, on=keys, how=how)
    return out


def join_yearly_metrics(frames: Sequence[DataFrame], key: str) -> DataFrame:
    return join_metrics(frames, [key, "year"])


def join_airport_names(df: DataFrame, airports: DataFrame, on: str = "airport_id",
                       name: str = "airport_name") -> DataFrame:
    """Add airport descriptions and drop rows whose airport is not in the lookup."""
    return lookup_description(df, airports, on, name, how="inner")


def lookup_description(df: DataFrame, lookup: DataFrame, key: str, name: str,
                       how: str = "left") -> DataFrame:
    """Add the smallest description of ``key``'s code; NULL when absent (left join)."""
    resolved = F.broadcast(resolve_lookup(lookup).select(
        F.col("code").alias("_lk_code"), F.col("description").alias(name)))
    out = df.join(resolved, df[key] == resolved["_lk_code"], how)
    return out.drop("_lk_code")


def align_carrier_counts(totals: DataFrame, delayed: DataFrame,
                         cancelled: DataFrame, key: str = "carrier") -> DataFrame:
    """Combine per-carrier counts by carrier code; a missing count becomes 0."""
    out = totals.join(delayed, key, "left").join(cancelled, key, "left")
    return out.fillna(0, subset=["delayed", "cancelled"])


def attach_bounds(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Make global aggregates (such as min and max) available on every row.

    Written as unpartitioned window aggregates; use it on small aggregated
    frames (one row per state, region or year), never on flight rows.
    """
    w = Window.partitionBy()
    for name, agg in columns.items():
        df = df.withColumn(name, agg.over(w))
    return df


def region_map(states: DataFrame) -> DataFrame:
    """FIPS code to census region, one row per code (NULL region for non-members)."""
    return states.groupBy(F.col("state_fips").cast("int").alias("_rg_fips")).agg(
        F.min("region").alias("_rg_region"))


def with_region(df: DataFrame, states: DataFrame, fips: str = "OriginStateFips",
                name: str = "region") -> DataFrame:
    """Label rows with the census region of a FIPS code.

    NULL FIPS gives NULL; a FIPS without a region (not in the geography, or a
    state outside the four regions) gives its decimal text.
    """
    rm = F.broadcast(region_map(states))
    out = df.join(rm, df[fips] == rm["_rg_fips"], "left")
    label = (F.when(F.col(fips).isNull(), F.lit(None).cast("string"))
             .otherwise(F.coalesce(F.col("_rg_region"), F.col(fips).cast("string"))))
    return out.withColumn(name, label).drop("_rg_fips", "_rg_region")


def region_of(df: DataFrame, states: DataFrame, fips: str = "OriginStateFips") -> DataFrame:
    """The census region label of each row's FIPS code (see ``with_region``)."""
    return with_region(df, states, fips, "region")


def with_continental_flag(df: DataFrame, states: DataFrame, name: str = "continental",
                          state_name: str = "OriginStateName") -> DataFrame:
    """True when the origin state name is exactly a contiguous state's name."""
    names = F.broadcast(states.where(F.col("contiguous"))
                        .select(F.col("state_name").alias("_ct_name")).distinct()
                        .withColumn("_ct_hit", F.lit(True)))
    out = df.join(names, df[state_name] == names["_ct_name"], "left")
    return out.withColumn(name, F.coalesce(F.col("_ct_hit"), F.lit(False))).drop(
        "_ct_name", "_ct_hit")


def expand_region_to_states(df: DataFrame, states: DataFrame,
                            region: str = "region") -> DataFrame:
    """Repeat each region's row for every contiguous member state (one-to-many join)."""
    members = F.broadcast(states.where(F.col("contiguous")).select(
        F.col("state_abbr").alias("state"), F.col("region").alias("_mem_region")))
    return df.join(members, df[region] == members["_mem_region"], "inner").drop("_mem_region")
