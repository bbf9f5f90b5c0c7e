"""Flights seen beside those before or after them: features for models, waits after cancellations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolap.functions.expressions import count_if
from aerolap.operators.keys import distinct_rows
from aerolap.plans.schedule import DAY_MINUTES, clock_minutes
from aerolap.session import stored


def flight_delay_features(flights: DataFrame, days: int = 28) -> DataFrame:
    """Per flight, how its route, airport and carrier did in the ``days`` days before its date.

    The flight's own date never counts, so no feature knows what it is to predict.  Repeated rows
    count once; of each flight only the needed columns are then stored.  One summary per day,
    carrier and route is rolled up to daily totals of each route, airport and carrier, and the
    windows run over those totals, one row per date.  The histories of a route and its airport
    are put together first, so the flights themselves move once to look both up.
    """
    once = stored(distinct_rows(flights, wanted=[
        "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "OriginAirportID",
        "DestAirportID", "CRSDepTime", "DepDelay", "Cancelled"]), "distinct-flights")
    keys = {"route": ["OriginAirportID", "DestAirportID"], "airport": ["OriginAirportID"],
            "carrier": ["Reporting_Airline"]}
    daily = stored(once.groupBy("FlightDate", "Reporting_Airline", "OriginAirportID", "DestAirportID").agg(
        F.count("DepDelay").alias("flights"), F.sum("DepDelay").alias("delay"),
        F.count("Cancelled").alias("known"), F.sum("Cancelled").alias("cancelled")), "daily-flights")

    def history(name: str) -> DataFrame:
        totals = daily.groupBy("FlightDate", *keys[name]).agg(
            *[F.sum(c).alias(c) for c in ("flights", "delay", "known", "cancelled")])
        before = Window.partitionBy(*keys[name]).orderBy(F.unix_date("FlightDate")).rangeBetween(-days, -1)

        def mean(total: str, count: str) -> Column:
            return F.try_divide(F.sum(total).over(before), F.sum(count).over(before))

        columns = [F.coalesce(F.sum("flights").over(before), F.lit(0)).alias(f"{name}_flights"),
                   mean("delay", "flights").alias(f"{name}_delay")]
        if name == "airport":
            columns.append(mean("cancelled", "known").alias("airport_cancelled"))
        return totals.select("FlightDate", *keys[name], *columns)

    places = history("route").join(history("airport"), ["FlightDate", *keys["airport"]])
    # Stored, the few carriers' days have a known size, by which Spark can choose to broadcast them.
    carriers = stored(history("carrier"), "carrier-history")
    return once.join(carriers, ["FlightDate", *keys["carrier"]]).join(places, ["FlightDate", *keys["route"]]).select(
        F.col("FlightDate").alias("flight_date"), F.col("Reporting_Airline").alias("carrier"),
        F.col("Flight_Number_Reporting_Airline").alias("flight_number"),
        F.col("OriginAirportID").alias("origin_airport_id"), F.col("DestAirportID").alias("dest_airport_id"),
        F.col("CRSDepTime").alias("crs_dep_time"), "route_flights", "route_delay", "airport_flights",
        "airport_delay", "carrier_flights", "carrier_delay", "airport_cancelled",
        F.col("DepDelay").alias("dep_delay"), F.col("Cancelled").alias("cancelled"))


FLIGHT_DELAY_FEATURES_SQL = """
WITH f AS (SELECT DISTINCT * FROM ontime),
k AS (SELECT DISTINCT FlightDate AS t, OriginAirportID AS o, DestAirportID AS d FROM f),
c AS (SELECT DISTINCT FlightDate AS t, Reporting_Airline AS c FROM f),
r AS (SELECT t, o, d, count(DepDelay) AS n, avg(DepDelay) AS m FROM k LEFT JOIN f ON OriginAirportID = o
      AND DestAirportID = d AND FlightDate BETWEEN t - 28 AND t - 1 GROUP BY ALL),
a AS (SELECT t, o, count(DepDelay) AS n, avg(DepDelay) AS m, avg(Cancelled) AS x
      FROM (SELECT DISTINCT t, o FROM k) LEFT JOIN f ON OriginAirportID = o
      AND FlightDate BETWEEN t - 28 AND t - 1 GROUP BY ALL),
l AS (SELECT t, c, count(DepDelay) AS n, avg(DepDelay) AS m FROM c LEFT JOIN f ON Reporting_Airline = c
      AND FlightDate BETWEEN t - 28 AND t - 1 GROUP BY ALL)
SELECT FlightDate AS flight_date, Reporting_Airline AS carrier,
       Flight_Number_Reporting_Airline AS flight_number, OriginAirportID AS origin_airport_id,
       DestAirportID AS dest_airport_id, CRSDepTime AS crs_dep_time, r.n AS route_flights,
       r.m AS route_delay, a.n AS airport_flights, a.m AS airport_delay, l.n AS carrier_flights,
       l.m AS carrier_delay, a.x AS airport_cancelled, DepDelay AS dep_delay, Cancelled AS cancelled
FROM f JOIN r ON r.t = FlightDate AND r.o = OriginAirportID AND r.d = DestAirportID
JOIN a ON a.t = FlightDate AND a.o = OriginAirportID JOIN l ON l.t = FlightDate AND l.c = Reporting_Airline
"""


def rebooking_wait_by_airport(flights: DataFrame) -> DataFrame:
    """How long passengers of cancelled flights wait for the next flight flown on their route.

    Repeated rows count once.  Flights are reduced to one row per route and scheduled minute; a
    running minimum from the latest minute backwards finds the next one with a flown flight.  The
    medians come from counts of equal waits, so no group's values are collected.
    """
    minute = F.unix_date("FlightDate").cast("long") * DAY_MINUTES + clock_minutes("CRSDepTime")
    times = flights.dropDuplicates().groupBy(
        "OriginAirportID", "DestAirportID", minute.alias("minute")).agg(
        count_if(F.col("Cancelled") == 1).alias("n"), count_if(F.col("Cancelled") == 0).alias("flown"))
    later = Window.partitionBy("OriginAirportID", "DestAirportID").orderBy(F.desc("minute")).rowsBetween(
        Window.unboundedPreceding, -1)
    following = F.min(F.when(F.col("flown") > 0, F.col("minute"))).over(later)
    waits = times.withColumn("wait", following - F.col("minute")).where("n > 0").groupBy(
        F.col("OriginAirportID").alias("airport_id"), "wait").agg(F.sum("n").alias("n"))
    airport = Window.partitionBy("airport_id")
    known = F.when(F.col("wait").isNotNull(), F.col("n"))
    running = waits.withColumn("_upto", F.sum(known).over(airport.orderBy(F.asc_nulls_last("wait")))).withColumn(
        "_all", F.sum(known).over(airport))

    def wait_at(place: str) -> Column:
        return F.min(F.when(F.col("_upto") >= F.expr(place), F.col("wait")))

    return running.groupBy("airport_id").agg(
        F.sum("n").alias("cancelled"),
        F.coalesce(F.sum(F.when(F.col("wait").isNull(), F.col("n"))), F.lit(0)).alias("no_next"),
        F.coalesce(F.sum(F.when(F.col("wait") <= DAY_MINUTES, F.col("n"))), F.lit(0)).alias("within_day"),
        ((wait_at("(_all + 1) div 2") + wait_at("_all div 2 + 1")) / 2).alias("median_wait"),
        F.max("wait").alias("longest_wait"))


REBOOKING_WAIT_BY_AIRPORT_SQL = """
WITH f AS (SELECT OriginAirportID AS o, DestAirportID AS d, Cancelled,
                  epoch(FlightDate) // 60 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS t
           FROM (SELECT DISTINCT * FROM ontime)),
w AS (SELECT c.o, n.t - c.t AS wait FROM (SELECT * FROM f WHERE Cancelled = 1) c
      ASOF LEFT JOIN (SELECT * FROM f WHERE Cancelled = 0) n ON n.o = c.o AND n.d = c.d AND n.t > c.t)
SELECT o AS airport_id, CAST(count(*) AS BIGINT) AS cancelled,
       CAST(count(*) - count(wait) AS BIGINT) AS no_next,
       CAST(count(*) FILTER (wait <= 1440) AS BIGINT) AS within_day,
       CAST(median(wait) AS DOUBLE) AS median_wait, CAST(max(wait) AS BIGINT) AS longest_wait
FROM w GROUP BY 1
"""
