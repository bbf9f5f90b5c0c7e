"""What happens to aircraft between their flights: inherited lateness, and time at the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolap.plans.schedule import DAY_MINUTES, numbered_legs, scheduled_minutes


def delay_source_airports(flights: DataFrame, late: float = 15.0) -> DataFrame:
    """Airports where an aircraft's lateness began, and the delay it then carried elsewhere.

    A run of legs that leave at least ``late`` minutes late, without a break in the aircraft's
    rotation, is charged to the airport of its first leg.  The legs are totalled per pair of
    charged and hit airport first, so counting the airports hit needs no distinct count.
    """
    day = Window.partitionBy("Tail_Number", "FlightDate")
    is_late = F.coalesce(F.col("DepDelay") >= late, F.lit(False))
    rotation = Window.partitionBy("Tail_Number", "FlightDate", "rotation").orderBy("leg")
    marked = numbered_legs(flights).withColumn("_late", is_late).withColumn(
        "_first", F.col("_late") & ~F.coalesce(F.lag("_late").over(rotation), F.lit(False)))
    charged = marked.withColumn("airport_id", F.last(
        F.when(F.col("_first"), F.col("OriginAirportID")), ignorenulls=True).over(day.orderBy("leg")))
    first, later = F.when(F.col("_first"), F.col("DepDelay")), F.when(~F.col("_first"), F.col("DepDelay"))
    pairs = charged.where("_late").groupBy("airport_id", "OriginAirportID").agg(
        F.count(first).alias("runs"), F.sum(first).alias("own"),
        F.count(later).alias("later_legs"), F.sum(later).alias("later"))
    elsewhere = (F.col("later_legs") > 0) & (F.col("OriginAirportID") != F.col("airport_id"))
    return pairs.groupBy("airport_id").agg(
        F.sum("runs").alias("runs"), F.sum("own").alias("own_minutes"),
        F.sum("later_legs").alias("later_legs"),
        F.coalesce(F.sum("later"), F.lit(0.0)).alias("later_minutes"),
        F.count(F.when(elsewhere, F.lit(1))).alias("airports_hit"))


DELAY_SOURCE_AIRPORTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM flight_times WHERE Cancelled = 0 AND Tail_Number IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS leg, lag(DestAirportID) OVER w AS last_dest,
             coalesce(lag(DepDelay) OVER w, 0) AS last_delay FROM l
      WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime, CRSArrTime,
        Flight_Number_Reporting_Airline, OriginAirportID, DestAirportID, DepDelay NULLS FIRST,
        ArrDelay NULLS FIRST)),
s AS (SELECT *, NOT (last_delay >= 15 AND last_dest IS NOT DISTINCT FROM OriginAirportID) AS starts
      FROM n WHERE DepDelay >= 15),
r AS (SELECT *, sum(starts::INT) OVER (PARTITION BY Tail_Number, FlightDate ORDER BY leg) AS run FROM s),
c AS (SELECT *, first_value(OriginAirportID) OVER (PARTITION BY Tail_Number, FlightDate, run
                                                   ORDER BY leg) AS airport_id FROM r)
SELECT airport_id, CAST(count(*) FILTER (starts) AS BIGINT) AS runs,
       sum(DepDelay) FILTER (starts) AS own_minutes,
       CAST(count(*) FILTER (NOT starts) AS BIGINT) AS later_legs,
       coalesce(sum(DepDelay) FILTER (NOT starts), 0.0) AS later_minutes,
       CAST(count(DISTINCT OriginAirportID) FILTER (NOT starts AND OriginAirportID <> airport_id) AS BIGINT)
         AS airports_hit
FROM c GROUP BY 1
"""


def ground_stays(flights: DataFrame) -> DataFrame:
    """Scheduled stays of aircraft: ``airport_id``, ``since`` and ``until`` in minutes since 1970.

    An aircraft stays where its next leg, on whatever date, starts from.  Next legs are found
    within each day; only the first and last leg of a day then meet those of the aircraft's
    other days, so a tail number shared by very many flights is still spread over all days.
    """
    legs = scheduled_minutes(numbered_legs(flights))
    day = ["Tail_Number", "FlightDate"]
    start, end = F.struct("OriginAirportID", "leaves"), F.struct("DestAirportID", "arrives")
    within = legs.select(end.alias("_end"), F.lead(start).over(
        Window.partitionBy(*day).orderBy("leg")).alias("_next"))
    days = legs.groupBy(*day).agg(F.min_by(start, "leg").alias("_start"), F.max_by(end, "leg").alias("_end"))
    between = days.select("_end", F.lead("_start").over(
        Window.partitionBy("Tail_Number").orderBy("FlightDate")).alias("_next"))
    return within.unionByName(between).where(
        (F.col("_next.OriginAirportID") == F.col("_end.DestAirportID"))
        & (F.col("_next.leaves") > F.col("_end.arrives"))).select(
        F.col("_end.DestAirportID").alias("airport_id"), F.col("_end.arrives").alias("since"),
        F.col("_next.leaves").alias("until"))


def airport_gate_demand(flights: DataFrame) -> DataFrame:
    """Most aircraft standing at each airport at once, per day, and the minute this begins.

    Every stay adds one aircraft when it begins and takes one away when it ends, on each date
    that it touches.  The changes are summed per minute, at most 1440 rows per airport and day, and
    a running total over those gives the peak.
    """
    stays = ground_stays(flights)
    last_day = F.floor((F.col("until") - 1) / DAY_MINUTES)
    daily = stays.select("*", F.explode(F.sequence(
        F.floor(F.col("since") / DAY_MINUTES), last_day)).alias("day"))
    midnight = F.col("day") * DAY_MINUTES
    begins = F.struct(F.greatest(F.col("since") - midnight, F.lit(0)).alias("minute"),
                      F.lit(1).alias("change"), F.lit(1).alias("stay"))
    ends = F.struct((F.col("until") - midnight).alias("minute"), F.lit(-1).alias("change"),
                    F.lit(0).alias("stay"))
    changes = daily.select("airport_id", "day", F.explode(F.array(begins, ends)).alias("_c")).where(
        F.col("_c.minute") < DAY_MINUTES)
    minutes = changes.groupBy("airport_id", "day", "_c.minute").agg(
        F.sum("_c.change").alias("change"), F.sum("_c.stay").alias("stays"))
    standing = minutes.withColumn("aircraft", F.sum("change").over(
        Window.partitionBy("airport_id", "day").orderBy("minute")))
    peak = F.max(F.struct("aircraft", (-F.col("minute")).alias("before")))
    return standing.groupBy("airport_id", "day").agg(F.sum("stays").alias("stays"), peak.alias("_p")).select(
        "airport_id", F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "stays",
        F.col("_p.aircraft").alias("peak_aircraft"), (-F.col("_p.before")).cast("int").alias("peak_minute"))


AIRPORT_GATE_DEMAND_SQL = """
WITH l AS (
  SELECT *, epoch(FlightDate) // 60 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS leaves,
         epoch(FlightDate) // 60 + CRSArrTime // 100 * 60 + CRSArrTime % 100
         + CASE WHEN (CRSDepTime // 100 * 60 + CRSDepTime % 100)
                   - (CRSArrTime // 100 * 60 + CRSArrTime % 100) > 120 THEN 1440 ELSE 0 END AS arrives
  FROM (SELECT DISTINCT * FROM flight_times WHERE Cancelled = 0 AND Tail_Number IS NOT NULL)),
n AS (SELECT DestAirportID AS airport_id, arrives, lead(OriginAirportID) OVER w AS next_origin,
             lead(leaves) OVER w AS until FROM l
      WINDOW w AS (PARTITION BY Tail_Number ORDER BY FlightDate, CRSDepTime, CRSArrTime,
        Flight_Number_Reporting_Airline, OriginAirportID, DestAirportID, DepDelay NULLS FIRST,
        ArrDelay NULLS FIRST)),
d AS (SELECT airport_id, arrives, until, unnest(generate_series(CAST(floor(arrives / 1440) AS BIGINT),
                                                                CAST(floor((until - 1) / 1440) AS BIGINT))) AS day
      FROM n WHERE next_origin = airport_id AND until > arrives),
m AS (SELECT DISTINCT airport_id, day, greatest(arrives, day * 1440) AS minute FROM d),
c AS (SELECT m.airport_id, m.day, m.minute, count(*) AS aircraft
      FROM m JOIN d ON d.airport_id = m.airport_id AND d.day = m.day AND d.arrives <= m.minute
                   AND d.until > m.minute GROUP BY 1, 2, 3),
p AS (SELECT airport_id, day, max(aircraft) AS peak, first(minute ORDER BY aircraft DESC, minute) AS minute
      FROM c GROUP BY 1, 2),
s AS (SELECT airport_id, day, count(*) AS stays FROM d GROUP BY 1, 2)
SELECT p.airport_id, DATE '1970-01-01' + CAST(p.day AS INTEGER) AS date, CAST(stays AS BIGINT) AS stays,
       CAST(peak AS BIGINT) AS peak_aircraft, CAST(minute - p.day * 1440 AS INTEGER) AS peak_minute
FROM p JOIN s ON s.airport_id = p.airport_id AND s.day = p.day
"""
