"""Analyses of flights with their taxi, air and arrival times (the ``flight_times`` table).

Aircraft rotations, missed connections, and where time is lost between the gates.  Times are
local clock times written as hhmm, 2400 for the end of the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolap.functions.expressions import count_if, percentage
from aerolap.operators.filters import cancelled_predicate

DAY_MINUTES = 24 * 60
#: An arrival this much earlier on the clock than the departure is on the next day; less is
#: the effect of flying west across time zones.
WESTWARD_MINUTES = 120


def numbered_legs(flights: DataFrame) -> DataFrame:
    """Flown legs of known aircraft with their place ``leg`` in the day and their ``rotation``.

    A rotation ends where the next leg does not start at the airport where the last one ended.
    Repeated rows count once.  One shuffle by aircraft and day serves all steps, and whatever
    is grouped by aircraft and day afterwards.
    """
    day = ["Tail_Number", "FlightDate"]
    legs = (flights.where(cancelled_predicate(False) & F.col("Tail_Number").isNotNull())
            .repartition(*day).dropDuplicates())
    in_order = Window.partitionBy(*day).orderBy(
        "CRSDepTime", "CRSArrTime", "Flight_Number_Reporting_Airline", "OriginAirportID",
        "DestAirportID", "DepDelay", "ArrDelay")
    continues = F.col("OriginAirportID") == F.lag("DestAirportID").over(in_order)
    numbered = legs.withColumn("leg", F.row_number().over(in_order)).withColumn(
        "_starts", F.when(continues, 0).otherwise(1))
    return numbered.withColumn("rotation", F.sum("_starts").over(
        Window.partitionBy(*day).orderBy("leg")).cast("int")).drop("_starts")


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Unbroken chains of legs per aircraft and day.

    Every further rotation of a day shows an unreported leg.  Repeated rows count once.
    """
    stops = F.array_sort(F.collect_list(F.struct("leg", "DestAirportID")))
    return numbered_legs(flights).groupBy(
        F.col("Tail_Number").alias("tail_number"), F.col("FlightDate").alias("flight_date"), "rotation").agg(
        F.count(F.lit(1)).alias("legs"),
        F.concat(F.array(F.min_by("OriginAirportID", "leg")), stops["DestAirportID"]).alias("route"),
        F.min_by("DepDelay", "leg").alias("start_delay"),
        F.max_by("ArrDelay", "leg").alias("end_delay"),
        F.sum("Distance").alias("distance"))


AIRCRAFT_ROTATIONS_SQL = """
WITH l AS (SELECT DISTINCT * FROM flight_times WHERE Cancelled = 0 AND Tail_Number IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS leg, lag(DestAirportID) OVER w AS last_dest FROM l
      WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime NULLS FIRST,
        CRSArrTime NULLS FIRST, Flight_Number_Reporting_Airline NULLS FIRST,
        OriginAirportID NULLS FIRST, DestAirportID NULLS FIRST, DepDelay NULLS FIRST,
        ArrDelay NULLS FIRST)),
c AS (SELECT *, sum(CASE WHEN OriginAirportID = last_dest THEN 0 ELSE 1 END)
                OVER (PARTITION BY Tail_Number, FlightDate ORDER BY leg) AS rotation FROM n)
SELECT Tail_Number AS tail_number, FlightDate AS flight_date, CAST(rotation AS INTEGER) AS rotation,
       CAST(count(*) AS BIGINT) AS legs,
       list_concat([first(OriginAirportID ORDER BY leg)], list(DestAirportID ORDER BY leg)) AS route,
       first(DepDelay ORDER BY leg) AS start_delay, last(ArrDelay ORDER BY leg) AS end_delay,
       sum(Distance) AS distance
FROM c GROUP BY 1, 2, 3
"""


def clock_minutes(hhmm: str) -> Column:
    """Minutes since midnight of an hhmm time."""
    return F.expr(f"{hhmm} div 100 * 60 + {hhmm} % 100").cast("long")


def scheduled_minutes(flights: DataFrame) -> DataFrame:
    """Adds ``leaves`` and ``arrives``, the scheduled times in minutes since 1970."""
    minute = F.unix_date("FlightDate").cast("long") * DAY_MINUTES
    leaves, arrives = clock_minutes("CRSDepTime"), clock_minutes("CRSArrTime")
    overnight = F.when(leaves - arrives > WESTWARD_MINUTES, DAY_MINUTES).otherwise(0)
    return flights.withColumns({"leaves": minute + leaves, "arrives": minute + arrives + overnight})


def offered_connections(flights: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Pairs of flights of one carrier that connect, with columns ``in_...`` and ``out_...``.

    The second flight leaves ``shortest`` to ``longest`` minutes after the scheduled arrival of
    the first and does not go back to where that came from.  Repeated rows count once.

    Flights meet by carrier, airport and time slot.  A slot is as long as the span of
    possible departures, so every arrival looks into two slots at most, and a hub's
    traffic is spread over all slots of all days.
    """
    slot = max(longest - shortest, 0) + 1
    once = scheduled_minutes(flights.dropDuplicates())
    arriving = once.select(
        *[F.col(c).alias(f"in_{c}") for c in once.columns],
        F.explode(F.sequence(F.floor((F.col("arrives") + shortest) / slot),
                             F.floor((F.col("arrives") + longest) / slot))).alias("in_slot"))
    leaving = once.select(*[F.col(c).alias(f"out_{c}") for c in once.columns],
                          F.floor(F.col("leaves") / slot).alias("out_slot"))
    meet = ((F.col("in_Reporting_Airline") == F.col("out_Reporting_Airline"))
            & (F.col("in_DestAirportID") == F.col("out_OriginAirportID"))
            & (F.col("in_slot") == F.col("out_slot")))
    return arriving.join(leaving, meet).where(
        (F.col("out_leaves") - F.col("in_arrives")).between(shortest, longest)
        & (F.col("out_DestAirportID") != F.col("in_OriginAirportID")))


def missed_connections_by_airport(flights: DataFrame, shortest: int = 30,
                                  longest: int = 180) -> DataFrame:
    """Same-carrier connections that each airport's schedule offers, and how many were lost."""
    here = F.when(F.col("in_Cancelled") != 1, F.col("in_arrives") + F.col("in_ArrDelay"))
    gone = F.when(F.col("out_Cancelled") != 1, F.col("out_leaves") + F.col("out_DepDelay"))
    return offered_connections(flights, shortest, longest).groupBy(
        F.col("in_DestAirportID").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("connections"),
        count_if(here.isNull() | gone.isNull()).alias("not_flown"),
        count_if(here > gone).alias("missed")).withColumn(
        "lost_pct", percentage(F.col("not_flown") + F.col("missed"), "connections"))


MISSED_CONNECTIONS_BY_AIRPORT_SQL = """
WITH f AS (
  SELECT *, epoch(FlightDate) // 60 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS leaves,
         epoch(FlightDate) // 60 + CRSArrTime // 100 * 60 + CRSArrTime % 100
         + CASE WHEN (CRSDepTime // 100 * 60 + CRSDepTime % 100)
                   - (CRSArrTime // 100 * 60 + CRSArrTime % 100) > 120 THEN 1440 ELSE 0 END AS arrives
  FROM (SELECT DISTINCT * FROM flight_times)),
p AS (
  SELECT f.DestAirportID AS airport_id,
         f.Cancelled = 1 OR g.Cancelled = 1 OR f.ArrDelay IS NULL OR g.DepDelay IS NULL AS off,
         f.arrives + f.ArrDelay > g.leaves + g.DepDelay AS late
  FROM f JOIN f g ON g.Reporting_Airline = f.Reporting_Airline AND g.OriginAirportID = f.DestAirportID
   AND g.leaves BETWEEN f.arrives + 30 AND f.arrives + 180
  WHERE g.DestAirportID <> f.OriginAirportID)
SELECT airport_id, CAST(count(*) AS BIGINT) AS connections,
       CAST(count(CASE WHEN off THEN 1 END) AS BIGINT) AS not_flown,
       CAST(count(CASE WHEN NOT off AND late THEN 1 END) AS BIGINT) AS missed,
       100.0 * CAST(count(CASE WHEN off OR late THEN 1 END) AS DOUBLE) / count(*) AS lost_pct
FROM p GROUP BY 1
"""

def one_stop_connections(flights: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """One-stop itineraries between airports that no flight links directly, and the fastest stop.

    Cancelled flights count, as it is the schedule that is asked.  ``minutes`` is the time from
    the first departure to the last arrival on the shortest itinerary; of equally fast stops the
    smallest airport id is named.  Itineraries are first totalled per stop, so that only
    one row per route and stop is left to compare.
    """
    minutes = (F.col("in_CRSElapsedTime") + F.col("out_CRSElapsedTime")
               + F.col("out_leaves") - F.col("in_arrives"))
    moves = ((F.col("in_OriginAirportID") != F.col("in_DestAirportID"))
             & (F.col("out_OriginAirportID") != F.col("out_DestAirportID")))
    per_stop = offered_connections(flights, shortest, longest).where(moves).groupBy(
        F.col("in_OriginAirportID").alias("origin_airport_id"),
        F.col("out_DestAirportID").alias("dest_airport_id"),
        F.col("in_DestAirportID").alias("via_airport_id")).agg(
        F.count(F.lit(1)).alias("n"), F.min(minutes).alias("minutes"))
    best = F.min(F.struct("minutes", "via_airport_id"))
    routes = per_stop.groupBy("origin_airport_id", "dest_airport_id").agg(
        F.sum("n").alias("itineraries"), F.count(F.lit(1)).alias("hubs"), best.alias("_best"))
    nonstop = flights.select(F.col("OriginAirportID").alias("origin_airport_id"),
                             F.col("DestAirportID").alias("dest_airport_id")).distinct()
    return routes.join(nonstop, ["origin_airport_id", "dest_airport_id"], "left_anti").select(
        "origin_airport_id", "dest_airport_id", "itineraries", "hubs", "_best.via_airport_id",
        "_best.minutes")


ONE_STOP_CONNECTIONS_SQL = """
WITH f AS (
  SELECT *, epoch(FlightDate) // 60 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS leaves,
         epoch(FlightDate) // 60 + CRSArrTime // 100 * 60 + CRSArrTime % 100
         + CASE WHEN (CRSDepTime // 100 * 60 + CRSDepTime % 100)
                   - (CRSArrTime // 100 * 60 + CRSArrTime % 100) > 120 THEN 1440 ELSE 0 END AS arrives
  FROM (SELECT DISTINCT * FROM flight_times)),
p AS (
  SELECT f.OriginAirportID AS a, f.DestAirportID AS h, g.DestAirportID AS b,
         f.CRSElapsedTime + g.CRSElapsedTime + g.leaves - f.arrives AS minutes
  FROM f JOIN f g ON g.Reporting_Airline = f.Reporting_Airline AND g.OriginAirportID = f.DestAirportID
   AND g.leaves BETWEEN f.arrives + 30 AND f.arrives + 180
  WHERE g.DestAirportID <> f.OriginAirportID AND f.OriginAirportID <> f.DestAirportID
    AND g.OriginAirportID <> g.DestAirportID)
SELECT a AS origin_airport_id, b AS dest_airport_id, CAST(count(*) AS BIGINT) AS itineraries,
       CAST(count(DISTINCT h) AS BIGINT) AS hubs, first(h ORDER BY minutes, h) AS via_airport_id,
       CAST(min(minutes) AS DOUBLE) AS minutes
FROM p WHERE NOT EXISTS (SELECT 1 FROM flight_times n WHERE n.OriginAirportID = a AND n.DestAirportID = b)
GROUP BY 1, 2
"""

# Column of each phase between the gates, and the name of its result.
PHASES = {"TaxiOut": "taxi_out_lost", "AirTime": "air_lost", "TaxiIn": "taxi_in_lost"}


def carrier_time_lost_by_phase(flights: DataFrame) -> DataFrame:
    """Mean minutes each carrier loses per phase against the median of all flights on the route.

    The rows are reduced once to counts of (carrier, route, phase, minutes).  A running total
    of those counts gives each route's exact median (the mean of the two middle values of an
    even number), and the same counts weigh every carrier's difference from it, so no
    group's values are collected and the flights are scanned once.
    """
    whole = flights.where(" and ".join(f"{c} is not null" for c in PHASES))
    phases = F.explode(F.array(*[
        F.struct(F.lit(c).alias("phase"), F.col(c).alias("minutes")) for c in PHASES])).alias("_p")
    counts = whole.select("Reporting_Airline", "OriginAirportID", "DestAirportID", phases).groupBy(
        F.col("Reporting_Airline").alias("carrier"), "OriginAirportID", "DestAirportID", "_p.phase",
        "_p.minutes").agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy("OriginAirportID", "DestAirportID", "phase")
    running = counts.withColumn("_upto", F.sum("n").over(route.orderBy("minutes"))).withColumn(
        "_all", F.sum("n").over(route))

    def value_at(place: str) -> Column:
        return F.min(F.when(F.col("_upto") >= F.expr(place), F.col("minutes"))).over(route)

    median = (value_at("(_all + 1) div 2") + value_at("_all div 2 + 1")) / 2
    lost = running.withColumn("_lost", F.col("n") * (F.col("minutes") - median))
    flown = F.sum(F.when(F.col("phase") == "TaxiOut", F.col("n")))
    return lost.groupBy("carrier").agg(
        flown.alias("flights"),
        *[(F.sum(F.when(F.col("phase") == phase, F.col("_lost"))) / flown).alias(name)
          for phase, name in PHASES.items()])


CARRIER_TIME_LOST_BY_PHASE_SQL = """
WITH f AS (SELECT * FROM flight_times WHERE TaxiOut IS NOT NULL AND AirTime IS NOT NULL AND TaxiIn IS NOT NULL),
m AS (SELECT OriginAirportID AS o, DestAirportID AS d, median(TaxiOut) AS t, median(AirTime) AS a,
             median(TaxiIn) AS i FROM f GROUP BY 1, 2)
SELECT Reporting_Airline AS carrier, CAST(count(*) AS BIGINT) AS flights, avg(TaxiOut - t) AS taxi_out_lost,
       avg(AirTime - a) AS air_lost, avg(TaxiIn - i) AS taxi_in_lost
FROM f JOIN m ON m.o = f.OriginAirportID AND m.d = f.DestAirportID GROUP BY 1
"""


def taxi_out_congestion(flights: DataFrame, free_percent: int = 10) -> DataFrame:
    """Taxi-out minutes lost per airport and scheduled hour, against the airport's free flow.

    Free flow is the smallest taxi time that at least ``free_percent`` percent of the
    airport's departures do not exceed.  It comes from a running total of the same
    (airport, hour, minutes) counts that give the averages and losses: one scan.
    """
    counts = flights.where(F.col("TaxiOut").isNotNull()).groupBy(
        F.col("OriginAirportID").alias("airport_id"),
        F.expr("CRSDepTime div 100 % 24").cast("int").alias("hour"),
        F.col("TaxiOut").alias("minutes")).agg(F.count(F.lit(1)).alias("n"))
    airport = Window.partitionBy("airport_id")
    running = counts.withColumn("_upto", F.sum("n").over(airport.orderBy("minutes"))).withColumn(
        "_all", F.sum("n").over(airport))
    enough = F.col("_upto") * 100 >= F.col("_all") * free_percent
    measured = running.withColumn(
        "free_taxi_out", F.min(F.when(enough, F.col("minutes"))).over(airport))
    over = F.greatest(F.col("minutes") - F.col("free_taxi_out"), F.lit(0.0))
    return measured.groupBy("airport_id", "hour").agg(
        F.sum("n").alias("departures"),
        (F.sum(F.col("n") * F.col("minutes")) / F.sum("n")).alias("avg_taxi_out"),
        F.first("free_taxi_out").alias("free_taxi_out"),
        F.sum(F.col("n") * over).alias("lost_minutes"))


TAXI_OUT_CONGESTION_SQL = """
WITH f AS (SELECT OriginAirportID AS airport_id, CRSDepTime // 100 % 24 AS hour, TaxiOut FROM flight_times
           WHERE TaxiOut IS NOT NULL),
b AS (SELECT airport_id, quantile_disc(TaxiOut, 0.1) AS free FROM f GROUP BY 1)
SELECT f.airport_id, CAST(hour AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS departures,
       avg(TaxiOut) AS avg_taxi_out, free AS free_taxi_out, sum(greatest(TaxiOut - free, 0.0)) AS lost_minutes
FROM f JOIN b ON b.airport_id = f.airport_id GROUP BY f.airport_id, hour, free
"""
