"""Aircraft (tail number) analyses and day-by-day rolling punctuality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolap.functions.expressions import count_if
from aerolap.operators.filters import cancelled_predicate


def distinct_aircraft_per_carrier(flights: DataFrame) -> DataFrame:
    """Exact distinct tail numbers per carrier and year, with flights per aircraft.

    Spark plans the distinct count as an aggregate on (carrier, year, tail)
    first, so a carrier with most of the rows is spread over its tails.
    """
    per = flights.groupBy(F.col("Reporting_Airline").alias("carrier"),
                          F.col("Year").alias("year")).agg(
        F.count_distinct("Tail_Number").alias("aircraft"),
        F.count(F.lit(1)).alias("flights"),
        F.count("Tail_Number").alias("_tailed"))
    return per.select("carrier", "year", "aircraft", "flights",
                      F.try_divide(F.col("_tailed").cast("double"), F.col("aircraft"))
                      .alias("flights_per_aircraft"))


DISTINCT_AIRCRAFT_PER_CARRIER_SQL = """
WITH c AS (SELECT Reporting_Airline AS carrier, Year AS year, count(DISTINCT Tail_Number) AS aircraft,
                  count(*) AS flights, count(Tail_Number) AS tailed FROM ontime GROUP BY 1, 2)
SELECT carrier, year, CAST(aircraft AS BIGINT) AS aircraft, CAST(flights AS BIGINT) AS flights,
       CASE WHEN aircraft = 0 THEN NULL ELSE CAST(tailed AS DOUBLE) / aircraft END AS flights_per_aircraft
FROM c
"""


def aircraft_daily_utilization(flights: DataFrame) -> DataFrame:
    """Legs flown and airports served per aircraft and day."""
    rows = flights.where(F.col("Tail_Number").isNotNull())
    return rows.groupBy(F.col("Tail_Number").alias("tail_number"),
                        F.col("FlightDate").alias("flight_date")).agg(
        F.min("Reporting_Airline").alias("carrier"),
        F.count(F.lit(1)).alias("scheduled"),
        count_if(cancelled_predicate(False)).alias("legs"),
        F.count_distinct("OriginAirportID").alias("airports"),
        F.min("CRSDepTime").alias("first_dep"),
        F.max("CRSDepTime").alias("last_dep"))


AIRCRAFT_DAILY_UTILIZATION_SQL = """
SELECT Tail_Number AS tail_number, FlightDate AS flight_date, min(Reporting_Airline) AS carrier,
       CAST(count(*) AS BIGINT) AS scheduled,
       CAST(count(CASE WHEN Cancelled = 0 THEN 1 END) AS BIGINT) AS legs,
       CAST(count(DISTINCT OriginAirportID) AS BIGINT) AS airports,
       min(CRSDepTime) AS first_dep, max(CRSDepTime) AS last_dep
FROM ontime WHERE Tail_Number IS NOT NULL GROUP BY 1, 2
"""

LATE = 15


def delay_propagation_by_tail(flights: DataFrame) -> DataFrame:
    """How often a late aircraft's next leg the same day also leaves late.

    A leg's previous leg is the same tail's operated leg that day with the
    greatest scheduled time strictly below its own (largest delay on a tie).
    One window partitioned by (tail, day): the frame of earlier scheduled times
    is a RANGE up to one minute before the leg, and the maximum of
    (time, delay) over it picks exactly that leg.
    """
    legs = flights.where(cancelled_predicate(False) & F.col("Tail_Number").isNotNull()
                         & F.col("DepDelay").isNotNull()).select(
        "Reporting_Airline", "Year", "Tail_Number", "FlightDate", "CRSDepTime", "DepDelay")
    w = (Window.partitionBy("Tail_Number", "FlightDate").orderBy("CRSDepTime")
         .rangeBetween(Window.unboundedPreceding, -1))
    prev = F.max(F.struct(F.col("CRSDepTime").alias("t"), F.col("DepDelay").alias("d"))).over(w)
    paired = legs.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
    before = F.col("_prev.d") >= LATE
    after = F.col("DepDelay") >= LATE
    per = paired.groupBy(F.col("Reporting_Airline").alias("carrier"),
                         F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("pairs"),
        count_if(before).alias("late_before"),
        count_if(before & after).alias("late_after_late"))
    return per.withColumn("propagation_rate",
                          F.try_divide(F.col("late_after_late").cast("double"),
                                       F.col("late_before").cast("double")))


DELAY_PROPAGATION_BY_TAIL_SQL = """
WITH legs AS (SELECT Reporting_Airline, Year, Tail_Number, FlightDate, CRSDepTime, DepDelay FROM ontime
              WHERE Cancelled = 0 AND Tail_Number IS NOT NULL AND DepDelay IS NOT NULL),
t AS (SELECT Tail_Number, FlightDate, CRSDepTime, max(DepDelay) AS g FROM legs GROUP BY 1, 2, 3),
tp AS (SELECT *, lag(CRSDepTime) OVER w AS pc, lag(g) OVER w AS pg FROM t
       WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime)),
j AS (SELECT l.Reporting_Airline, l.Year, l.DepDelay, tp.pg FROM legs l
      JOIN tp ON tp.Tail_Number = l.Tail_Number AND tp.FlightDate = l.FlightDate
             AND tp.CRSDepTime = l.CRSDepTime
      WHERE tp.pc IS NOT NULL),
c AS (SELECT Reporting_Airline AS carrier, Year AS year, count(*) AS pairs,
             count(CASE WHEN pg >= 15 THEN 1 END) AS late_before,
             count(CASE WHEN pg >= 15 AND DepDelay >= 15 THEN 1 END) AS late_after_late
      FROM j GROUP BY 1, 2)
SELECT carrier, year, CAST(pairs AS BIGINT) AS pairs, CAST(late_before AS BIGINT) AS late_before,
       CAST(late_after_late AS BIGINT) AS late_after_late,
       CASE WHEN late_before = 0 THEN NULL ELSE CAST(late_after_late AS DOUBLE) / late_before END
         AS propagation_rate
FROM c
"""


def rolling_punctuality_by_airport(flights: DataFrame, days: int = 7) -> DataFrame:
    """Trailing share of departures leaving early or on time, per airport and day.

    Flights are first reduced to one row per airport and day; the trailing
    window then ranges over calendar days (days without flights count as
    empty), partitioned by airport, so its input is at most one row per day.
    """
    daily = flights.groupBy(F.col("OriginAirportID").alias("airport_id"),
                            F.col("FlightDate").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count("DepDelay").alias("_delays"),
        count_if(F.col("DepDelay") <= 0).alias("_punctual"))
    w = (Window.partitionBy("airport_id").orderBy(F.unix_date("flight_date"))
         .rangeBetween(-(days - 1), 0))
    out = daily.select(
        "airport_id", "flight_date", "departures",
        F.sum("_delays").over(w).alias("window_delays"),
        F.sum("_punctual").over(w).alias("window_punctual"))
    return out.withColumn("punctual_share", F.try_divide(
        F.col("window_punctual").cast("double"), F.col("window_delays").cast("double")))


ROLLING_PUNCTUALITY_BY_AIRPORT_SQL = """
WITH d AS (SELECT OriginAirportID AS airport_id, FlightDate AS flight_date, count(*) AS departures,
                  count(DepDelay) AS dl, count(CASE WHEN DepDelay <= 0 THEN 1 END) AS pu
           FROM ontime GROUP BY 1, 2),
w AS (SELECT airport_id, flight_date, departures,
        sum(dl) OVER (PARTITION BY airport_id ORDER BY flight_date
                      RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS window_delays,
        sum(pu) OVER (PARTITION BY airport_id ORDER BY flight_date
                      RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS window_punctual
      FROM d)
SELECT airport_id, flight_date, CAST(departures AS BIGINT) AS departures,
       CAST(window_delays AS BIGINT) AS window_delays, CAST(window_punctual AS BIGINT) AS window_punctual,
       CASE WHEN window_delays = 0 THEN NULL ELSE CAST(window_punctual AS DOUBLE) / window_delays END
         AS punctual_share
FROM w
"""
