"""The six interactive analyses: traffic, punctuality, cancellations, airports, carriers.

Each function takes DataFrames and typed parameters and returns a lazy
DataFrame.  Each reads the fact table once: the counts that a naive version
would gather with one action per metric are conditional aggregates of a single
grouped pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolap.functions.expressions import (
    cancellation_reason, count_if, inefficiency_index, penalty_score, percentage)
from aerolap.operators.filters import (
    cancelled_predicate, clean_state_names, departure_status_predicate, distinct_years,
    filter_origin_states, filter_year_range, filter_years)
from aerolap.operators.joins import lookup_description
from aerolap.operators.metrics import count_where
from aerolap.operators.ranking import (
    asc_first, asc_last, desc_last, global_position, rank_within, top_k, top_k_per_group)

DEFAULT_PUNCTUAL_YEARS = (1987, 1997, 2007, 2017)
DEFAULT_STATES = ("California", "Texas")


def _requested_years(spark_df: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """The requested years as a one-column frame, or every year present when None."""
    if years is None:
        return spark_df.where(F.col("Year").isNotNull()).select(
            F.col("Year").alias("year")).distinct()
    spark = spark_df.sparkSession
    return spark.createDataFrame([(y,) for y in distinct_years(years)], "year int")


def flights_per_year(flights: DataFrame, start: int | None = None,
                     end: int | None = None) -> DataFrame:
    """Scheduled flights, cancelled included, per year of an inclusive range."""
    rows = filter_year_range(flights, start, end)
    return (rows.groupBy(F.col("Year").alias("year"))
            .agg(F.count(F.lit(1)).alias("flights")))


FLIGHTS_PER_YEAR_SQL = """
SELECT Year AS year, CAST(count(*) AS BIGINT) AS flights
FROM ontime WHERE Year IS NOT NULL GROUP BY Year
"""


def departure_status_share(flights: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Early, on-time and late departures per requested year, as counts and percentages.

    The denominator is every row of the year, so NULL delays leave the three
    percentages summing to less than 100.
    """
    rows = flights.where(F.col("Year").isNotNull())
    if years is not None:
        rows = filter_years(rows, years)
    preds = {s: departure_status_predicate(s) for s in ("early", "on_time", "late")}
    counts = count_where(rows, preds, keys=["Year"])
    return counts.select(
        F.col("Year").alias("year"), "flights", "early", "on_time", "late",
        percentage("early", "flights").alias("pct_early"),
        percentage("on_time", "flights").alias("pct_on_time"),
        percentage("late", "flights").alias("pct_late"),
    )


DEPARTURE_STATUS_SHARE_SQL = """
WITH c AS (
  SELECT Year AS year, count(*) AS flights,
         count(CASE WHEN DepDelay < 0 THEN 1 END) AS early,
         count(CASE WHEN DepDelay = 0 THEN 1 END) AS on_time,
         count(CASE WHEN DepDelay > 0 THEN 1 END) AS late
  FROM ontime WHERE Year IS NOT NULL GROUP BY Year)
SELECT year, CAST(flights AS BIGINT) AS flights, CAST(early AS BIGINT) AS early,
       CAST(on_time AS BIGINT) AS on_time, CAST(late AS BIGINT) AS late,
       CAST(100.0 AS DOUBLE) * early / flights AS pct_early,
       CAST(100.0 AS DOUBLE) * on_time / flights AS pct_on_time,
       CAST(100.0 AS DOUBLE) * late / flights AS pct_late
FROM c
"""


def top_cancellation_reason(flights: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Whether each requested year had cancellations, and its commonest recorded reason.

    status is ``no_cancellations`` (no row with Cancelled = 1, including years
    without data), ``reason_not_recorded`` (every cancelled row lacks a code) or
    ``reported``, with the mode of the codes; ties go to the smallest code.
    One scan: a single aggregate per (year, code) counts cancelled rows, and the
    years present, the totals and the mode all come from that small table.
    """
    rows = flights.where(F.col("Year").isNotNull())
    if years is not None:
        rows = filter_years(rows, years)
    per_code = rows.groupBy(F.col("Year").alias("year"), "CancellationCode").agg(
        count_if(cancelled_predicate(True)).alias("n"))
    w_year = Window.partitionBy("year")
    recorded = F.col("CancellationCode").isNotNull() & (F.col("n") > 0)
    best_first = w_year.orderBy(recorded.desc(), F.col("n").desc(),
                                F.col("CancellationCode").asc_nulls_last())
    ranked = (per_code.withColumn("_total", F.sum("n").over(w_year))
              .withColumn("_recorded", recorded)
              .withColumn("_pos", F.row_number().over(best_first)))
    best = ranked.where(F.col("_pos") == 1).select(
        "year", "_total", F.when(F.col("_recorded"), F.col("CancellationCode")).alias("_code"),
        F.when(F.col("_recorded"), F.col("n")).alias("_count"))
    if years is not None:
        best = _requested_years(flights, years).join(best, "year", "left")
    status = (F.when(F.coalesce(F.col("_total"), F.lit(0)) == 0, F.lit("no_cancellations"))
              .when(F.col("_code").isNull(), F.lit("reason_not_recorded"))
              .otherwise(F.lit("reported")))
    return best.select(
        F.col("year").cast("int").alias("year"),
        status.alias("status"),
        F.col("_code").alias("cancellation_code"),
        cancellation_reason("_code").alias("reason"),
        F.col("_count").cast("long").alias("reason_count"),
    )


TOP_CANCELLATION_REASON_SQL = """
WITH req AS (SELECT DISTINCT Year AS year FROM ontime WHERE Year IS NOT NULL),
c AS (SELECT Year AS year, CancellationCode AS code, count(*) AS n
      FROM ontime WHERE Cancelled = 1 AND Year IS NOT NULL GROUP BY 1, 2),
t AS (SELECT year, sum(n) AS total FROM c GROUP BY year),
m AS (SELECT year, code, n FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, code ASC) AS rn
        FROM c WHERE code IS NOT NULL) WHERE rn = 1)
SELECT CAST(req.year AS INTEGER) AS year,
       CASE WHEN t.total IS NULL THEN 'no_cancellations'
            WHEN m.code IS NULL THEN 'reason_not_recorded' ELSE 'reported' END AS status,
       m.code AS cancellation_code,
       CASE m.code WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather'
            WHEN 'C' THEN 'national aviation system' WHEN 'D' THEN 'security'
            ELSE m.code END AS reason,
       CAST(m.n AS BIGINT) AS reason_count
FROM req LEFT JOIN t ON t.year = req.year LEFT JOIN m ON m.year = req.year
"""


def most_punctual_airports(flights: DataFrame, airports: DataFrame,
                           years: Iterable[int] = DEFAULT_PUNCTUAL_YEARS,
                           k: int = 3) -> DataFrame:
    """Per requested year, the k (airport, city) groups with most zero-delay departures.

    A count, not a rate, and cancellation is ignored.  Ties go to the smaller
    airport id, then the smaller city (NULL last).
    """
    rows = filter_years(flights, years).where(departure_status_predicate("on_time"))
    counts = rows.groupBy("Year", "OriginAirportID", "OriginCityName").agg(
        F.count(F.lit(1)).alias("on_time_flights"))
    top = top_k_per_group(
        counts, ["Year"],
        [F.col("on_time_flights").desc(), asc_last("OriginAirportID"), asc_last("OriginCityName")],
        k, rank_name="rank")
    named = lookup_description(top, airports, "OriginAirportID", "airport_name")
    return named.select(
        F.col("Year").alias("year"), F.col("rank").cast("int").alias("rank"),
        F.col("OriginAirportID").alias("airport_id"), "airport_name",
        F.col("OriginCityName").alias("city"), "on_time_flights")


MOST_PUNCTUAL_AIRPORTS_SQL = """
WITH c AS (
  SELECT Year, OriginAirportID, OriginCityName, count(*) AS n FROM ontime
  WHERE Year IN (1987, 1997, 2007, 2017) AND DepDelay = 0 GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY Year ORDER BY n DESC,
        OriginAirportID ASC NULLS LAST, OriginCityName ASC NULLS LAST) AS rk FROM c),
a AS (SELECT Code, min(Description) AS d FROM l_airport_id GROUP BY Code)
SELECT r.Year AS year, CAST(rk AS INTEGER) AS rank, OriginAirportID AS airport_id,
       a.d AS airport_name, OriginCityName AS city, CAST(n AS BIGINT) AS on_time_flights
FROM r LEFT JOIN a ON a.Code = r.OriginAirportID WHERE rk <= 3
"""


def carrier_counts(flights: DataFrame, keys: list[str]) -> DataFrame:
    """Flights, delayed departures and cancellations per key, in one pass."""
    return flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        count_if(departure_status_predicate("late")).alias("delayed"),
        count_if(cancelled_predicate(True)).alias("cancelled"),
    )


def worst_carriers(flights: DataFrame, carriers: DataFrame, start: int = 1987,
                   end: int = 1999, k: int = 3) -> DataFrame:
    """The k carriers with the highest penalty per flight over a year range.

    All three counts come from one conditional aggregate, so each carrier's
    figures always line up and a carrier without delays or cancellations scores
    zero for that part.
    """
    rows = filter_year_range(flights, start, end).withColumnRenamed("Reporting_Airline", "carrier")
    counts = carrier_counts(rows, ["carrier"])
    scored = counts.withColumn("score", penalty_score("flights", "delayed", "cancelled"))
    top = top_k(scored, [desc_last("score"), asc_last("carrier")], k, rank_name="rank")
    named = lookup_description(top, carriers, "carrier", "carrier_name")
    return named.select("rank", "carrier", "carrier_name", "flights", "delayed",
                        "cancelled", "score")


WORST_CARRIERS_SQL = """
WITH c AS (
  SELECT Reporting_Airline AS carrier, count(*) AS flights,
         count(CASE WHEN DepDelay > 0 THEN 1 END) AS delayed,
         count(CASE WHEN Cancelled = 1 THEN 1 END) AS cancelled
  FROM ontime WHERE Year BETWEEN 1987 AND 1999 GROUP BY 1),
s AS (SELECT *, CAST((CASE WHEN delayed > 0 THEN floor(delayed / 15) + 1 ELSE 0 END)
                     + 20 * cancelled AS DOUBLE) / flights AS score FROM c),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, carrier ASC NULLS LAST) AS rk
      FROM s),
n AS (SELECT Code, min(Description) AS d FROM l_unique_carriers GROUP BY Code)
SELECT CAST(rk AS INTEGER) AS rank, carrier, n.d AS carrier_name, CAST(flights AS BIGINT) AS flights,
       CAST(delayed AS BIGINT) AS delayed, CAST(cancelled AS BIGINT) AS cancelled, score
FROM r LEFT JOIN n ON n.Code = r.carrier WHERE rk <= 3
"""


def _airport_index(flights: DataFrame, airports: DataFrame, states: Iterable[str] | str,
                   by: list[str]) -> DataFrame:
    """The airport index of the chosen states, ranked within each ``by`` group."""
    rows = filter_origin_states(flights, states)
    op = cancelled_predicate(False)
    roles = rows.select(
        F.explode(F.array(
            F.struct(F.col("OriginAirportID").alias("airport_id"), F.lit(True).alias("dep")),
            F.struct(F.col("DestAirportID").alias("airport_id"), F.lit(False).alias("dep")),
        )).alias("r"), *[F.col("Year").alias(b) for b in by], "DepDelay", "Cancelled",
        op.alias("op"))
    is_dep = F.col("r.dep")
    per_airport = roles.groupBy(*by, F.col("r.airport_id").alias("airport_id")).agg(
        count_if(is_dep).alias("_departing"),
        F.avg(F.when(is_dep, F.col("DepDelay"))).alias("avg_delay"),
        F.avg(F.when(is_dep, F.col("Cancelled"))).alias("cancellation_rate"),
        count_if(is_dep & F.col("op")).alias("_dep_op"),
        count_if(~is_dep & F.col("op")).alias("_arr_op"),
    )

    def position(df: DataFrame, order: list, name: str) -> DataFrame:
        if not by:
            return global_position(df, order, name)
        out = rank_within(df, by, order, name)
        return out.withColumn(name, (F.col(name) - F.lit(1)).cast("long"))

    origins = per_airport.where(F.col("_departing") > 0)
    ranked = position(origins, [asc_first("avg_delay"), asc_last("airport_id")], "delay_rank")
    ranked = position(ranked, [asc_first("cancellation_rate"), asc_last("airport_id")],
                      "cancellation_rank")
    survivors = (ranked.where((F.col("_dep_op") > 0) & (F.col("_arr_op") > 0)
                              & F.col("airport_id").isNotNull())
                 .withColumn("capacity", F.col("_dep_op") + F.col("_arr_op")))
    survivors = position(survivors, [F.col("capacity").desc(), asc_last("airport_id")],
                         "capacity_rank")
    indexed = survivors.withColumn(
        "inefficiency_index",
        inefficiency_index("delay_rank", "cancellation_rank", "capacity_rank"))
    named = lookup_description(indexed, airports, "airport_id", "airport_name", how="inner")
    return named.select(*by, "airport_id", "airport_name", "avg_delay", "cancellation_rate",
                        "capacity", "delay_rank", "cancellation_rank", "capacity_rank",
                        "inefficiency_index")


def airport_inefficiency(flights: DataFrame, airports: DataFrame,
                         states: Iterable[str] | str = DEFAULT_STATES) -> DataFrame:
    """Rank the airports of the chosen states in one pool and combine the ranks.

    1. Keep flights departing the chosen states.
    2. Rank every origin airport from 0 by mean delay and by cancellation rate.
    3. Capacity is operated departures plus operated arrivals among those
       flights; airports lacking either are dropped, the rest ranked from 0.
    4. Apply the index, then drop airports missing from the lookup; ranks keep
       their gaps.

    One scan: each flight contributes an origin row and a destination row to a
    single grouped aggregate.
    """
    return _airport_index(flights, airports, states, [])


def airport_inefficiency_by_year(flights: DataFrame, airports: DataFrame,
                                 states: Iterable[str] | str = DEFAULT_STATES) -> DataFrame:
    """The airport index of the chosen states computed separately for every year.

    The same steps as ``airport_inefficiency`` with all ranks taken within the
    year, to show whether an airport's standing holds from year to year.
    """
    return _airport_index(flights, airports, states, ["year"])


AIRPORT_INEFFICIENCY_SQL = """
WITH d AS (SELECT * FROM ontime WHERE OriginStateName IN ('California', 'Texas')),
o AS (SELECT OriginAirportID AS airport_id, avg(DepDelay) AS avg_delay,
             avg(Cancelled) AS cancellation_rate FROM d GROUP BY 1),
r1 AS (SELECT *,
  row_number() OVER (ORDER BY avg_delay ASC NULLS FIRST, airport_id ASC NULLS LAST) - 1 AS dr,
  row_number() OVER (ORDER BY cancellation_rate ASC NULLS FIRST, airport_id ASC NULLS LAST) - 1 AS cr
  FROM o),
dep AS (SELECT OriginAirportID AS airport_id, count(*) AS n FROM d WHERE Cancelled = 0 GROUP BY 1),
arr AS (SELECT DestAirportID AS airport_id, count(*) AS n FROM d WHERE Cancelled = 0 GROUP BY 1),
cap AS (SELECT dep.airport_id, dep.n + arr.n AS capacity
        FROM dep JOIN arr ON dep.airport_id = arr.airport_id),
r2 AS (SELECT *, row_number() OVER (ORDER BY capacity DESC, airport_id ASC) - 1 AS kr FROM cap),
a AS (SELECT Code, min(Description) AS d FROM l_airport_id GROUP BY Code)
SELECT r1.airport_id, a.d AS airport_name, r1.avg_delay, r1.cancellation_rate,
       CAST(r2.capacity AS BIGINT) AS capacity, CAST(dr AS BIGINT) AS delay_rank,
       CAST(cr AS BIGINT) AS cancellation_rank, CAST(kr AS BIGINT) AS capacity_rank,
       CAST(dr + cr + kr AS DOUBLE)
         + sqrt(CAST(3 * (dr * dr + cr * cr + kr * kr) - (dr + cr + kr) * (dr + cr + kr) AS DOUBLE)) / 3.0
         AS inefficiency_index
FROM r1 JOIN r2 ON r1.airport_id = r2.airport_id JOIN a ON a.Code = r1.airport_id
"""


AIRPORT_INEFFICIENCY_BY_YEAR_SQL = """
WITH d AS (SELECT * FROM ontime WHERE OriginStateName IN ('California', 'Texas')),
o AS (SELECT Year AS year, OriginAirportID AS airport_id, avg(DepDelay) AS avg_delay,
             avg(Cancelled) AS cancellation_rate FROM d GROUP BY 1, 2),
r1 AS (SELECT *,
  row_number() OVER (PARTITION BY year ORDER BY avg_delay ASC NULLS FIRST, airport_id ASC NULLS LAST) - 1 AS dr,
  row_number() OVER (PARTITION BY year ORDER BY cancellation_rate ASC NULLS FIRST,
                     airport_id ASC NULLS LAST) - 1 AS cr
  FROM o),
dep AS (SELECT Year AS year, OriginAirportID AS airport_id, count(*) AS n FROM d
        WHERE Cancelled = 0 GROUP BY 1, 2),
arr AS (SELECT Year AS year, DestAirportID AS airport_id, count(*) AS n FROM d
        WHERE Cancelled = 0 GROUP BY 1, 2),
cap AS (SELECT dep.year, dep.airport_id, dep.n + arr.n AS capacity
        FROM dep JOIN arr ON dep.airport_id = arr.airport_id AND dep.year = arr.year),
r2 AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY capacity DESC, airport_id ASC) - 1 AS kr
       FROM cap),
a AS (SELECT Code, min(Description) AS d FROM l_airport_id GROUP BY Code)
SELECT r1.year, r1.airport_id, a.d AS airport_name, r1.avg_delay, r1.cancellation_rate,
       CAST(r2.capacity AS BIGINT) AS capacity, CAST(dr AS BIGINT) AS delay_rank,
       CAST(cr AS BIGINT) AS cancellation_rank, CAST(kr AS BIGINT) AS capacity_rank,
       CAST(dr + cr + kr AS DOUBLE)
         + sqrt(CAST(3 * (dr * dr + cr * cr + kr * kr) - (dr + cr + kr) * (dr + cr + kr) AS DOUBLE)) / 3.0
         AS inefficiency_index
FROM r1 JOIN r2 ON r1.airport_id = r2.airport_id AND r1.year = r2.year
JOIN a ON a.Code = r1.airport_id
"""


def airport_pair_inefficiency(flights: DataFrame, airports: DataFrame,
                              states: Iterable[str] | str = DEFAULT_STATES) -> DataFrame:
    """Rank the directed routes between airports of the chosen states and combine the ranks.

    The steps of ``airport_inefficiency`` with a route in place of an airport: flights count
    when both ends lie in the chosen states, and capacity is the route's operated flights.
    """
    pair = ["origin_airport_id", "dest_airport_id"]
    chosen = clean_state_names(states)
    routes = flights.where(F.col("OriginStateName").isin(chosen) & F.col("DestStateName").isin(chosen)
                           ).groupBy(F.col("OriginAirportID").alias(pair[0]),
                                     F.col("DestAirportID").alias(pair[1])).agg(
        F.avg("DepDelay").alias("avg_delay"), F.avg("Cancelled").alias("cancellation_rate"),
        count_if(cancelled_predicate(False)).alias("capacity"))
    ties = [asc_last(c) for c in pair]
    ranked = global_position(routes, [asc_first("avg_delay"), *ties], "delay_rank")
    ranked = global_position(ranked, [asc_first("cancellation_rate"), *ties], "cancellation_rank")
    ranked = global_position(ranked.where(F.col("capacity") > 0), [F.col("capacity").desc(), *ties],
                             "capacity_rank")
    named = lookup_description(ranked, airports, pair[0], "origin_name", how="inner")
    named = lookup_description(named, airports, pair[1], "dest_name", how="inner")
    return named.select(
        *pair, "origin_name", "dest_name", "avg_delay", "cancellation_rate", "capacity", "delay_rank",
        "cancellation_rank", "capacity_rank",
        inefficiency_index("delay_rank", "cancellation_rank", "capacity_rank").alias("inefficiency_index"))


AIRPORT_PAIR_INEFFICIENCY_SQL = """
WITH d AS (SELECT OriginAirportID AS o, DestAirportID AS t, avg(DepDelay) AS avg_delay,
                  avg(Cancelled) AS cancellation_rate, count(CASE WHEN Cancelled = 0 THEN 1 END) AS capacity
           FROM ontime WHERE OriginStateName IN ('California', 'Texas')
            AND DestStateName IN ('California', 'Texas') GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY avg_delay NULLS FIRST, o, t) - 1 AS dr,
                row_number() OVER (ORDER BY cancellation_rate NULLS FIRST, o, t) - 1 AS cr FROM d),
k AS (SELECT *, row_number() OVER (ORDER BY capacity DESC, o, t) - 1 AS kr FROM r WHERE capacity > 0),
a AS (SELECT Code, min(Description) AS d FROM l_airport_id GROUP BY Code)
SELECT o AS origin_airport_id, t AS dest_airport_id, x.d AS origin_name, y.d AS dest_name, avg_delay,
       cancellation_rate, CAST(capacity AS BIGINT) AS capacity, CAST(dr AS BIGINT) AS delay_rank,
       CAST(cr AS BIGINT) AS cancellation_rank, CAST(kr AS BIGINT) AS capacity_rank,
       CAST(dr + cr + kr AS DOUBLE)
         + sqrt(CAST(3 * (dr * dr + cr * cr + kr * kr) - (dr + cr + kr) * (dr + cr + kr) AS DOUBLE)) / 3.0
         AS inefficiency_index
FROM k JOIN a x ON x.Code = o JOIN a y ON y.Code = t
"""
