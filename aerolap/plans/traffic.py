"""Traffic, route, carrier and time-profile analyses.

Each is one grouped aggregate over the fact table (combined map-side before the
shuffle), followed where needed by a window over the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolap.functions.expressions import count_if, penalty_score, percentage
from aerolap.operators import joins
from aerolap.operators.filters import cancelled_predicate, departure_status_predicate
from aerolap.operators.ranking import asc_last, rank_within, series_mean, top_k_per_group
from aerolap.plans.menu import carrier_counts


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Operated departures and arrivals per airport, for airports with both."""
    return joins.airport_traffic(flights)


AIRPORT_TRAFFIC_SQL = """
WITH dep AS (SELECT OriginAirportID AS airport_id, count(*) AS n FROM ontime
             WHERE Cancelled = 0 AND OriginAirportID IS NOT NULL GROUP BY 1),
arr AS (SELECT DestAirportID AS airport_id, count(*) AS n FROM ontime
        WHERE Cancelled = 0 AND DestAirportID IS NOT NULL GROUP BY 1)
SELECT dep.airport_id, CAST(dep.n AS BIGINT) AS departures, CAST(arr.n AS BIGINT) AS arrivals,
       CAST(dep.n + arr.n AS BIGINT) AS total_flights
FROM dep JOIN arr ON dep.airport_id = arr.airport_id
"""


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """Traffic, delay and cancellation figures per directed airport pair."""
    return flights.groupBy(F.col("OriginAirportID").alias("origin_airport_id"),
                           F.col("DestAirportID").alias("dest_airport_id")).agg(
        F.count(F.lit(1)).alias("flights"),
        count_if(cancelled_predicate(False)).alias("operated"),
        F.avg("Cancelled").alias("cancellation_rate"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.min("Distance").alias("distance"))


ROUTE_DELAY_STATS_SQL = """
SELECT OriginAirportID AS origin_airport_id, DestAirportID AS dest_airport_id,
       CAST(count(*) AS BIGINT) AS flights,
       CAST(count(CASE WHEN Cancelled = 0 THEN 1 END) AS BIGINT) AS operated,
       avg(Cancelled) AS cancellation_rate, avg(DepDelay) AS avg_dep_delay,
       avg(ArrDelay) AS avg_arr_delay, min(Distance) AS distance
FROM ontime GROUP BY 1, 2
"""


def operated_routes_by_year(flights: DataFrame) -> DataFrame:
    """Operated flights per year and directed airport pair."""
    return flights.where(cancelled_predicate(False)).groupBy(
        F.col("Year").alias("year"), F.col("OriginAirportID").alias("origin_airport_id"),
        F.col("DestAirportID").alias("dest_airport_id")).agg(F.count(F.lit(1)).alias("operated"))


def busiest_routes_per_year(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k directed routes with most operated flights in each year."""
    top = top_k_per_group(
        operated_routes_by_year(flights), ["year"],
        [F.col("operated").desc(), asc_last("origin_airport_id"), asc_last("dest_airport_id")],
        k, "rank")
    return top.select("year", "rank", "origin_airport_id", "dest_airport_id", "operated")


BUSIEST_ROUTES_PER_YEAR_SQL = """
WITH c AS (SELECT Year AS year, OriginAirportID AS o, DestAirportID AS d, count(*) AS n
           FROM ontime WHERE Cancelled = 0 GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, o ASC NULLS LAST,
        d ASC NULLS LAST) AS rk FROM c)
SELECT year, CAST(rk AS INTEGER) AS rank, o AS origin_airport_id, d AS dest_airport_id,
       CAST(n AS BIGINT) AS operated
FROM r WHERE rk <= 10
"""


def carrier_airport_share(flights: DataFrame) -> DataFrame:
    """Each carrier's share of operated departures per origin airport and year."""
    per = flights.where(cancelled_predicate(False)).groupBy(
        F.col("OriginAirportID").alias("airport_id"), F.col("Year").alias("year"),
        F.col("Reporting_Airline").alias("carrier")).agg(F.count(F.lit(1)).alias("departures"))
    total = F.sum("departures").over(Window.partitionBy("airport_id", "year"))
    ranked = rank_within(per, ["airport_id", "year"],
                         [F.col("departures").desc(), asc_last("carrier")], "rank")
    return ranked.select("airport_id", "year", "carrier", "departures",
                         (F.col("departures") / total).alias("share"), "rank")


CARRIER_AIRPORT_SHARE_SQL = """
WITH c AS (SELECT OriginAirportID AS airport_id, Year AS year, Reporting_Airline AS carrier,
                  count(*) AS departures FROM ontime WHERE Cancelled = 0 GROUP BY 1, 2, 3)
SELECT airport_id, year, carrier, CAST(departures AS BIGINT) AS departures,
  CAST(departures AS DOUBLE) / sum(departures) OVER (PARTITION BY airport_id, year) AS share,
  CAST(row_number() OVER (PARTITION BY airport_id, year ORDER BY departures DESC,
       carrier ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""


def _previous_year(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``value`` of the key's row for calendar year - 1, NULL when that year is absent."""
    w = Window.partitionBy(key).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_value = F.lag(value).over(w)
    return df.withColumn(name, F.when(prev_year == F.col("year") - 1, prev_value))


def airport_rank_change(flights: DataFrame) -> DataFrame:
    """Yearly departure rank of each origin airport and its move since the year before."""
    per = flights.groupBy(F.col("OriginAirportID").alias("airport_id"),
                          F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("departures"))
    ranked = rank_within(per, ["year"], [F.col("departures").desc(), asc_last("airport_id")],
                         "rank")
    ranked = _previous_year(ranked, "airport_id", "rank", "prev_rank")
    return ranked.select("airport_id", "year", "departures", "rank", "prev_rank",
                         (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


AIRPORT_RANK_CHANGE_SQL = """
WITH c AS (SELECT OriginAirportID AS airport_id, Year AS year, count(*) AS departures
           FROM ontime GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY departures DESC,
        airport_id ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT a.airport_id, a.year, CAST(a.departures AS BIGINT) AS departures, a.rank,
       p.rank AS prev_rank, CAST(p.rank - a.rank AS INTEGER) AS rank_change
FROM r a LEFT JOIN r p ON p.airport_id = a.airport_id AND p.year = a.year - 1
"""


def carrier_yearly_growth(flights: DataFrame) -> DataFrame:
    """Year-over-year change in each carrier's scheduled flights."""
    per = flights.groupBy(F.col("Reporting_Airline").alias("carrier"),
                          F.col("Year").alias("year")).agg(F.count(F.lit(1)).alias("flights"))
    per = _previous_year(per, "carrier", "flights", "prev_flights")
    growth = F.try_divide(F.lit(100.0) * (F.col("flights") - F.col("prev_flights")),
                          F.col("prev_flights"))
    return per.select("carrier", "year", "flights", "prev_flights", growth.alias("growth_pct"))


CARRIER_YEARLY_GROWTH_SQL = """
WITH c AS (SELECT Reporting_Airline AS carrier, Year AS year, count(*) AS flights
           FROM ontime GROUP BY 1, 2)
SELECT a.carrier, a.year, CAST(a.flights AS BIGINT) AS flights, CAST(p.flights AS BIGINT) AS prev_flights,
       CAST(100.0 AS DOUBLE) * (a.flights - p.flights) / p.flights AS growth_pct
FROM c a LEFT JOIN c p ON p.carrier = a.carrier AND p.year = a.year - 1
"""


def carrier_active_span(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """First and last year, active years and flights of every carrier that flew."""
    per = flights.groupBy(F.col("Reporting_Airline").alias("carrier")).agg(
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"),
        F.count_distinct("Year").alias("active_years"), F.count(F.lit(1)).alias("flights"))
    named = joins.lookup_description(per, carriers, "carrier", "carrier_name")
    return named.select("carrier", "carrier_name", "first_year", "last_year", "active_years",
                        "flights")


CARRIER_ACTIVE_SPAN_SQL = """
WITH c AS (SELECT Reporting_Airline AS carrier, min(Year) AS first_year, max(Year) AS last_year,
                  count(DISTINCT Year) AS active_years, count(*) AS flights FROM ontime GROUP BY 1),
n AS (SELECT Code, min(Description) AS d FROM l_unique_carriers GROUP BY Code)
SELECT carrier, n.d AS carrier_name, first_year, last_year, CAST(active_years AS BIGINT) AS active_years,
       CAST(flights AS BIGINT) AS flights
FROM c LEFT JOIN n ON n.Code = c.carrier
"""


def carrier_penalty_by_year(flights: DataFrame) -> DataFrame:
    """The penalty score of every carrier in every year, ranked within the year."""
    counts = carrier_counts(flights.withColumnRenamed("Reporting_Airline", "carrier")
                            .withColumnRenamed("Year", "year"), ["carrier", "year"])
    scored = counts.withColumn("score", penalty_score("flights", "delayed", "cancelled"))
    return rank_within(scored, ["year"], [F.col("score").desc_nulls_last(), asc_last("carrier")],
                       "year_rank")


CARRIER_PENALTY_BY_YEAR_SQL = """
WITH c AS (SELECT Reporting_Airline AS carrier, Year AS year, count(*) AS flights,
                  count(CASE WHEN DepDelay > 0 THEN 1 END) AS delayed,
                  count(CASE WHEN Cancelled = 1 THEN 1 END) AS cancelled FROM ontime GROUP BY 1, 2),
s AS (SELECT *, CAST((CASE WHEN delayed > 0 THEN floor(delayed / 15) + 1 ELSE 0 END)
                     + 20 * cancelled AS DOUBLE) / flights AS score FROM c)
SELECT carrier, year, CAST(flights AS BIGINT) AS flights, CAST(delayed AS BIGINT) AS delayed,
       CAST(cancelled AS BIGINT) AS cancelled, score,
       CAST(row_number() OVER (PARTITION BY year ORDER BY score DESC NULLS LAST,
            carrier ASC NULLS LAST) AS INTEGER) AS year_rank
FROM s
"""


def _status_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("flights"),
        count_if(departure_status_predicate("early")).alias("early"),
        count_if(departure_status_predicate("on_time")).alias("on_time"),
        count_if(departure_status_predicate("late")).alias("late"),
    ]


def monthly_status_by_carrier(flights: DataFrame) -> DataFrame:
    """Monthly punctuality and cancellations per carrier."""
    per = flights.groupBy(F.col("Reporting_Airline").alias("carrier"), F.col("Year").alias("year"),
                          F.col("Month").alias("month")).agg(
        *_status_aggs(), count_if(cancelled_predicate(True)).alias("cancelled"),
        F.avg("DepDelay").alias("avg_delay"))
    return per.select("carrier", "year", "month", "flights", "cancelled", "early", "on_time",
                      "late", "avg_delay", percentage("late", "flights").alias("pct_late"))


MONTHLY_STATUS_BY_CARRIER_SQL = """
SELECT Reporting_Airline AS carrier, Year AS year, Month AS month, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(CASE WHEN Cancelled = 1 THEN 1 END) AS BIGINT) AS cancelled,
  CAST(count(CASE WHEN DepDelay < 0 THEN 1 END) AS BIGINT) AS early,
  CAST(count(CASE WHEN DepDelay = 0 THEN 1 END) AS BIGINT) AS on_time,
  CAST(count(CASE WHEN DepDelay > 0 THEN 1 END) AS BIGINT) AS late,
  avg(DepDelay) AS avg_delay,
  CAST(100.0 AS DOUBLE) * count(CASE WHEN DepDelay > 0 THEN 1 END) / count(*) AS pct_late
FROM ontime GROUP BY 1, 2, 3
"""


def weekday_departure_status(flights: DataFrame) -> DataFrame:
    """Punctuality shares and cancellation rate per day of the week, all years."""
    per = flights.groupBy(F.col("DayOfWeek").alias("day_of_week")).agg(
        *_status_aggs(), F.avg("Cancelled").alias("cancellation_rate"))
    return per.select("day_of_week", "flights", "early", "on_time", "late",
                      percentage("early", "flights").alias("pct_early"),
                      percentage("on_time", "flights").alias("pct_on_time"),
                      percentage("late", "flights").alias("pct_late"), "cancellation_rate")


WEEKDAY_DEPARTURE_STATUS_SQL = """
WITH c AS (SELECT DayOfWeek AS day_of_week, count(*) AS flights,
                  count(CASE WHEN DepDelay < 0 THEN 1 END) AS early,
                  count(CASE WHEN DepDelay = 0 THEN 1 END) AS on_time,
                  count(CASE WHEN DepDelay > 0 THEN 1 END) AS late,
                  avg(Cancelled) AS cancellation_rate FROM ontime GROUP BY 1)
SELECT day_of_week, CAST(flights AS BIGINT) AS flights, CAST(early AS BIGINT) AS early,
       CAST(on_time AS BIGINT) AS on_time, CAST(late AS BIGINT) AS late,
       CAST(100.0 AS DOUBLE) * early / flights AS pct_early,
       CAST(100.0 AS DOUBLE) * on_time / flights AS pct_on_time,
       CAST(100.0 AS DOUBLE) * late / flights AS pct_late, cancellation_rate
FROM c
"""


def hourly_delay_profile(flights: DataFrame) -> DataFrame:
    """Mean delay and late share by scheduled departure hour (2400 is hour 0)."""
    hour = (F.floor(F.col("CRSDepTime") / F.lit(100)) % F.lit(24)).cast("int")
    per = flights.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("DepDelay").alias("avg_delay"),
        count_if(departure_status_predicate("late")).alias("late"))
    return per.select("hour", "flights", "avg_delay", "late",
                      percentage("late", "flights").alias("pct_late"))


HOURLY_DELAY_PROFILE_SQL = """
WITH c AS (SELECT CAST(CAST(floor(CRSDepTime / 100) AS BIGINT) % 24 AS INTEGER) AS hour,
                  count(*) AS flights, avg(DepDelay) AS avg_delay,
                  count(CASE WHEN DepDelay > 0 THEN 1 END) AS late FROM ontime GROUP BY 1)
SELECT hour, CAST(flights AS BIGINT) AS flights, avg_delay, CAST(late AS BIGINT) AS late,
       CAST(100.0 AS DOUBLE) * late / flights AS pct_late
FROM c
"""


def distance_band_delay(flights: DataFrame, band: int = 250) -> DataFrame:
    """Arrival delay and cancellation rate per distance band (whole miles)."""
    start = (F.floor(F.col("Distance") / F.lit(band)) * F.lit(band)).cast("long")
    return flights.groupBy(start.alias("band_start")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("ArrDelay").alias("avg_arr_delay"),
        F.avg("Cancelled").alias("cancellation_rate"))


DISTANCE_BAND_DELAY_SQL = """
SELECT CAST(floor(Distance / 250) * 250 AS BIGINT) AS band_start, CAST(count(*) AS BIGINT) AS flights,
       avg(ArrDelay) AS avg_arr_delay, avg(Cancelled) AS cancellation_rate
FROM ontime GROUP BY 1
"""

CAUSE_COLUMNS = {
    "carrier_min": "CarrierDelay",
    "weather_min": "WeatherDelay",
    "nas_min": "NASDelay",
    "security_min": "SecurityDelay",
    "late_aircraft_min": "LateAircraftDelay",
}


def delay_cause_minutes(flights: DataFrame) -> DataFrame:
    """Arrival delay minutes by cause per carrier and year."""
    any_cause = F.lit(False)
    for c in CAUSE_COLUMNS.values():
        any_cause = any_cause | F.col(c).isNotNull()
    rows = flights.where(any_cause)
    per = rows.groupBy(F.col("Reporting_Airline").alias("carrier"), F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("reported_flights"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in CAUSE_COLUMNS.items()])
    total = None
    for name in CAUSE_COLUMNS:
        total = F.col(name) if total is None else total + F.col(name)
    return per.withColumn("total_min", total)


DELAY_CAUSE_MINUTES_SQL = """
WITH c AS (
  SELECT Reporting_Airline AS carrier, Year AS year, count(*) AS reported_flights,
    coalesce(sum(CarrierDelay), 0.0) AS carrier_min, coalesce(sum(WeatherDelay), 0.0) AS weather_min,
    coalesce(sum(NASDelay), 0.0) AS nas_min, coalesce(sum(SecurityDelay), 0.0) AS security_min,
    coalesce(sum(LateAircraftDelay), 0.0) AS late_aircraft_min
  FROM ontime WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
    OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL GROUP BY 1, 2)
SELECT carrier, year, CAST(reported_flights AS BIGINT) AS reported_flights,
  CAST(carrier_min AS DOUBLE) AS carrier_min, CAST(weather_min AS DOUBLE) AS weather_min,
  CAST(nas_min AS DOUBLE) AS nas_min, CAST(security_min AS DOUBLE) AS security_min,
  CAST(late_aircraft_min AS DOUBLE) AS late_aircraft_min,
  CAST(carrier_min + weather_min + nas_min + security_min + late_aircraft_min AS DOUBLE) AS total_min
FROM c
"""


def diversion_rate_by_airport(flights: DataFrame) -> DataFrame:
    """Share of departures diverted, per origin airport."""
    return flights.groupBy(F.col("OriginAirportID").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("flights"),
        count_if(F.col("Diverted") == 1).alias("diverted"),
        F.avg("Diverted").alias("diversion_rate"))


DIVERSION_RATE_BY_AIRPORT_SQL = """
SELECT OriginAirportID AS airport_id, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(CASE WHEN Diverted = 1 THEN 1 END) AS BIGINT) AS diverted,
       avg(Diverted) AS diversion_rate
FROM ontime GROUP BY 1
"""


def delay_rollup(flights: DataFrame, states: DataFrame) -> DataFrame:
    """Flights and mean delay by region, year and carrier, rolled up to the grand total.

    ``level`` counts the grouping columns kept (3 down to 0), telling a rolled-up
    NULL from a NULL in the data.  Flights are first added up by state, year and
    carrier; only that small table is joined and rolled up.
    """
    rm = F.broadcast(joins.region_map(states))
    sums = flights.groupBy("OriginStateFips", F.col("Year").alias("year"),
                           F.col("Reporting_Airline").alias("carrier")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("DepDelay").alias("minutes"),
        F.count("DepDelay").alias("delays"))
    rows = sums.join(rm, sums["OriginStateFips"] == rm["_rg_fips"], "left").withColumnRenamed(
        "_rg_region", "region")
    out = rows.rollup("region", "year", "carrier").agg(
        F.grouping_id().alias("_gid"), F.sum("n").alias("flights"),
        F.try_divide(F.sum("minutes"), F.sum("delays")).alias("avg_delay"))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return out.select(level.alias("level"), "region", "year", "carrier", "flights", "avg_delay")


DELAY_ROLLUP_SQL = """
WITH t AS (
  SELECT r.region, o.Year AS year, o.Reporting_Airline AS carrier, o.DepDelay FROM ontime o
  LEFT JOIN (SELECT CAST(state_fips AS INTEGER) AS fips, min(region) AS region
             FROM us_states GROUP BY 1) r ON r.fips = o.OriginStateFips)
SELECT CAST(3 - (GROUPING(region) + GROUPING(year) + GROUPING(carrier)) AS INTEGER) AS level,
       region, year, carrier, CAST(count(*) AS BIGINT) AS flights, avg(DepDelay) AS avg_delay
FROM t GROUP BY ROLLUP (region, year, carrier)
"""


def state_delay_trend(flights: DataFrame, states: DataFrame) -> DataFrame:
    """Mean delay per contiguous state and year, with the state's mean over its years."""
    names = F.broadcast(states.where(F.col("contiguous")).select(
        F.col("state_name").alias("_sn"), F.col("state_abbr").alias("state")))
    rows = flights.join(names, flights["OriginStateName"] == names["_sn"], "inner")
    per = rows.groupBy("state", F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("DepDelay").alias("avg_delay"))
    return series_mean(per, "state", "avg_delay").select(
        "state", "year", "flights", "avg_delay", "series_mean")


STATE_DELAY_TREND_SQL = """
WITH c AS (SELECT s.state_abbr AS state, o.Year AS year, count(*) AS flights, avg(o.DepDelay) AS avg_delay
           FROM ontime o JOIN us_states s ON s.state_name = o.OriginStateName AND s.contiguous
           GROUP BY 1, 2)
SELECT state, year, CAST(flights AS BIGINT) AS flights, avg_delay,
       avg(avg_delay) OVER (PARTITION BY state) AS series_mean
FROM c
"""


def longest_delays_per_year(flights: DataFrame, k: int = 5) -> DataFrame:
    """The k flights with the longest departure delays in each year.

    The per-year limit is applied in each task before the shuffle, so a year
    holding a large share of the rows still moves only k rows per task.
    """
    rows = flights.where(F.col("DepDelay").isNotNull())
    order = [F.col("DepDelay").desc(), asc_last("FlightDate"), asc_last("Reporting_Airline"),
             asc_last("Flight_Number_Reporting_Airline"), asc_last("OriginAirportID"),
             asc_last("DestAirportID")]
    top = top_k_per_group(rows, ["Year"], order, k, "rank")
    return top.select(F.col("Year").alias("year"), "rank", F.col("DepDelay").alias("dep_delay"),
                      F.col("FlightDate").alias("flight_date"),
                      F.col("Reporting_Airline").alias("carrier"),
                      F.col("Flight_Number_Reporting_Airline").alias("flight_number"),
                      F.col("OriginAirportID").alias("origin_airport_id"),
                      F.col("DestAirportID").alias("dest_airport_id"))


LONGEST_DELAYS_PER_YEAR_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY Year ORDER BY DepDelay DESC,
             FlightDate ASC NULLS LAST, Reporting_Airline ASC NULLS LAST,
             Flight_Number_Reporting_Airline ASC NULLS LAST, OriginAirportID ASC NULLS LAST,
             DestAirportID ASC NULLS LAST) AS rk
           FROM ontime WHERE DepDelay IS NOT NULL)
SELECT Year AS year, CAST(rk AS INTEGER) AS rank, DepDelay AS dep_delay, FlightDate AS flight_date,
       Reporting_Airline AS carrier, Flight_Number_Reporting_Airline AS flight_number,
       OriginAirportID AS origin_airport_id, DestAirportID AS dest_airport_id
FROM r WHERE rk <= 5
"""


def route_punctuality_trend(flights: DataFrame) -> DataFrame:
    """Early, on-time and late departures per directed route and year, with shares.

    The route version of the yearly status shares: NULL delays count in no
    status but stay in ``flights``.
    """
    per = flights.groupBy(F.col("OriginAirportID").alias("origin_airport_id"),
                          F.col("DestAirportID").alias("dest_airport_id"),
                          F.col("Year").alias("year")).agg(*_status_aggs())
    return per.select("origin_airport_id", "dest_airport_id", "year", "flights", "early",
                      "on_time", "late", percentage("early", "flights").alias("pct_early"),
                      percentage("on_time", "flights").alias("pct_on_time"),
                      percentage("late", "flights").alias("pct_late"))


ROUTE_PUNCTUALITY_TREND_SQL = """
WITH c AS (SELECT OriginAirportID AS origin_airport_id, DestAirportID AS dest_airport_id,
                  Year AS year, count(*) AS flights,
                  count(CASE WHEN DepDelay < 0 THEN 1 END) AS early,
                  count(CASE WHEN DepDelay = 0 THEN 1 END) AS on_time,
                  count(CASE WHEN DepDelay > 0 THEN 1 END) AS late FROM ontime GROUP BY 1, 2, 3)
SELECT origin_airport_id, dest_airport_id, year, CAST(flights AS BIGINT) AS flights,
       CAST(early AS BIGINT) AS early, CAST(on_time AS BIGINT) AS on_time, CAST(late AS BIGINT) AS late,
       CAST(100.0 AS DOUBLE) * early / flights AS pct_early,
       CAST(100.0 AS DOUBLE) * on_time / flights AS pct_on_time,
       CAST(100.0 AS DOUBLE) * late / flights AS pct_late
FROM c
"""
