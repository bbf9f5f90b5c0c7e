"""Runs of consecutive days and months: airport disruptions and route service.

Flights are first reduced to one row per day or month.  A run is found by subtracting each
row's place from its date: the difference stays the same while no date is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolap.functions.expressions import count_if
from aerolap.operators.filters import cancelled_predicate


def airport_disruption_events(flights: DataFrame, share: float = 0.25) -> DataFrame:
    """Spells of consecutive days on which an airport cancelled at least ``share`` of its departures.

    Repeated rows count once.  Each airport-day keeps its figures by cancellation code, so an
    event's most frequent code (the smallest of equally frequent ones) needs no second look
    at the flights.
    """
    by_code = flights.dropDuplicates().groupBy(
        F.col("OriginAirportID").alias("airport_id"), F.col("FlightDate").alias("day"),
        F.col("CancellationCode").alias("code")).agg(
        F.count("Cancelled").alias("flights"), count_if(cancelled_predicate(True)).alias("cancelled"))
    days = by_code.groupBy("airport_id", "day").agg(
        F.sum("flights").alias("_flights"), F.sum("cancelled").alias("_cancelled"),
        F.collect_list(F.struct("code", "flights", "cancelled")).alias("_codes")).where(
        (F.col("_cancelled") > 0) & (F.col("_cancelled") / F.col("_flights") >= share))
    place = F.row_number().over(Window.partitionBy("airport_id").orderBy("day"))
    events = days.withColumn("_run", F.unix_date("day") - place).select(
        "airport_id", "_run", "day", F.inline("_codes")).groupBy("airport_id", "_run", "code").agg(
        F.min("day").alias("_first"), F.max("day").alias("_last"),
        F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled"))
    reason = F.when(F.col("code").isNotNull() & (F.col("cancelled") > 0),
                    F.struct(-F.col("cancelled"), "code"))
    start, end = F.min("_first"), F.max("_last")
    return events.groupBy("airport_id", "_run").agg(
        start.alias("start_date"), end.alias("end_date"),
        (F.datediff(end, start) + 1).cast("long").alias("days"),
        F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled"),
        F.min(reason)["code"].alias("main_code")).drop("_run")


AIRPORT_DISRUPTION_EVENTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM ontime),
d AS (SELECT OriginAirportID AS a, FlightDate AS t, count(Cancelled) AS n,
             count(CASE WHEN Cancelled = 1 THEN 1 END) AS c FROM u GROUP BY 1, 2),
r AS (SELECT *, t - CAST(row_number() OVER (PARTITION BY a ORDER BY t) AS INTEGER) AS run FROM d
      WHERE c > 0 AND CAST(c AS DOUBLE) / n >= 0.25),
e AS (SELECT a, run, min(t) AS s, max(t) AS e, count(*) AS days, sum(n) AS n, sum(c) AS c FROM r GROUP BY 1, 2),
k AS (SELECT r.a, r.run, u.CancellationCode AS code, count(*) AS n FROM r
      JOIN u ON u.OriginAirportID = r.a AND u.FlightDate = r.t
      WHERE u.Cancelled = 1 AND u.CancellationCode IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT a, run, first(code ORDER BY n DESC, code) AS code FROM k GROUP BY 1, 2)
SELECT e.a AS airport_id, s AS start_date, e AS end_date, CAST(days AS BIGINT) AS days,
       CAST(e.n AS BIGINT) AS flights, CAST(c AS BIGINT) AS cancelled, m.code AS main_code
FROM e LEFT JOIN m ON m.a = e.a AND m.run = e.run
"""


def carrier_route_service_spells(flights: DataFrame) -> DataFrame:
    """When each carrier started, suspended, resumed and ended service on each directed route.

    A spell is a run of calendar months with at least one operated flight.
    ``months_suspended`` counts the months without service since the carrier's previous
    spell there.
    """
    route = ["carrier", "origin_airport_id", "dest_airport_id"]
    months = flights.where(cancelled_predicate(False)).groupBy(
        F.col("Reporting_Airline").alias("carrier"),
        F.col("OriginAirportID").alias("origin_airport_id"),
        F.col("DestAirportID").alias("dest_airport_id"),
        (F.year("FlightDate") * 12 + F.month("FlightDate") - 1).alias("_month")).agg(
        F.count(F.lit(1)).alias("operated"))
    place = F.row_number().over(Window.partitionBy(*route).orderBy("_month"))
    spells = months.withColumn("_run", F.col("_month") - place).groupBy(*route, "_run").agg(
        F.min("_month").alias("_first"), F.max("_month").alias("_last"),
        F.count(F.lit(1)).alias("months"), F.sum("operated").alias("operated"))
    before = F.lag("_last").over(Window.partitionBy(*route).orderBy("_first"))

    def first_day(month: str):
        return F.make_date(F.expr(f"int({month} div 12)"), F.col(month) % 12 + 1, F.lit(1))

    return spells.select(
        *route, first_day("_first").alias("first_month"), first_day("_last").alias("last_month"),
        "months", "operated", (F.col("_first") - before - 1).cast("long").alias("months_suspended"))


CARRIER_ROUTE_SERVICE_SPELLS_SQL = """
WITH m AS (SELECT Reporting_Airline AS carrier, OriginAirportID AS o, DestAirportID AS d,
                  CAST(date_trunc('month', FlightDate) AS DATE) AS t, count(*) AS n
           FROM ontime WHERE Cancelled = 0 GROUP BY 1, 2, 3, 4),
r AS (SELECT *, datediff('month', DATE '1900-01-01', t)
                - row_number() OVER (PARTITION BY carrier, o, d ORDER BY t) AS run FROM m),
s AS (SELECT carrier, o, d, min(t) AS f, max(t) AS l, count(*) AS months, sum(n) AS operated
      FROM r GROUP BY carrier, o, d, run)
SELECT carrier, o AS origin_airport_id, d AS dest_airport_id, f AS first_month, l AS last_month,
       CAST(months AS BIGINT) AS months, CAST(operated AS BIGINT) AS operated,
       CAST(datediff('month', lag(l) OVER (PARTITION BY carrier, o, d ORDER BY f), f) - 1 AS BIGINT)
         AS months_suspended
FROM s
"""
