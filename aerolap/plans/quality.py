"""Data-quality checks of the fact table and its lookups.

These measure the dirty conditions the analyses are sensitive to: repeated
rows, NULL flags, stray codes, unknown ids, inconsistent geography and
traffic skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolap.functions.expressions import CANCELLATION_REASONS, cancellation_reason, count_if
from aerolap.operators.filters import cancelled_predicate
from aerolap.operators.joins import with_continental_flag, with_region
from aerolap.operators.keys import FLIGHT_KEY, row_copies
from aerolap.operators.metrics import capacity_bounds, delay_bounds
from aerolap.operators.ranking import asc_last

KNOWN_CODES = tuple(CANCELLATION_REASONS)


def _codes(lookup: DataFrame, name: str) -> DataFrame:
    """Distinct codes of a lookup, broadcast: their number is fixed by the code system."""
    return F.broadcast(lookup.select(F.col("Code").alias(name)).distinct())


def ontime_quality_by_year(flights: DataFrame, airports: DataFrame,
                           carriers: DataFrame) -> DataFrame:
    """Per year: rows, repeated rows, NULL flags, stray or unknown codes and ids.

    The lookups are joined map-side by broadcast, and the conditions of a row become the bits
    of one number.  Equal rows are then counted by year, conditions and hash, copies combined
    before the shuffle; every figure is a sum of those counts.  The facts are scanned once.
    """
    ap_o, ap_d, cr = _codes(airports, "_o"), _codes(airports, "_d"), _codes(carriers, "_c")
    columns = flights.columns
    tagged = (flights.join(ap_o, flights["OriginAirportID"] == ap_o["_o"], "left")
              .join(ap_d, flights["DestAirportID"] == ap_d["_d"], "left")
              .join(cr, flights["Reporting_Airline"] == cr["_c"], "left"))
    code = F.col("CancellationCode")
    cancelled = F.col("Cancelled")
    conditions = {
        "null_delay": F.col("DepDelay").isNull(),
        "null_cancelled": cancelled.isNull(),
        "cancelled_no_code": (cancelled == 1) & code.isNull(),
        "code_not_cancelled": code.isNotNull() & (cancelled.isNull() | (cancelled != 1)),
        "unknown_code": code.isNotNull() & ~code.isin(*KNOWN_CODES),
        "null_origin_state": F.col("OriginStateName").isNull(),
        "unknown_airport": F.col("_o").isNull() | F.col("_d").isNull(),
        "unknown_carrier": F.col("_c").isNull(),
    }
    found = sum((F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(conditions.values())), F.lit(0))
    rows = row_copies(tagged.select(*columns, found.alias("_found")), ["Year", "_found"])
    return rows.groupBy(F.col("Year").alias("year")).agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        *[F.sum(F.when(F.col("_found").bitwiseAND(1 << i) != 0, F.col("_copies")).otherwise(0)).alias(name)
          for i, name in enumerate(conditions)])


ONTIME_QUALITY_BY_YEAR_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM ontime GROUP BY ALL),
ap AS (SELECT DISTINCT Code FROM l_airport_id),
cr AS (SELECT DISTINCT Code FROM l_unique_carriers),
t AS (
  SELECT d.*, ao.Code AS o_hit, ad.Code AS d_hit, c.Code AS c_hit FROM d
  LEFT JOIN ap ao ON ao.Code = d.OriginAirportID
  LEFT JOIN ap ad ON ad.Code = d.DestAirportID
  LEFT JOIN cr c ON c.Code = d.Reporting_Airline)
SELECT Year AS year, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
  CAST(coalesce(sum(CASE WHEN DepDelay IS NULL THEN n END), 0) AS BIGINT) AS null_delay,
  CAST(coalesce(sum(CASE WHEN Cancelled IS NULL THEN n END), 0) AS BIGINT) AS null_cancelled,
  CAST(coalesce(sum(CASE WHEN Cancelled = 1 AND CancellationCode IS NULL THEN n END), 0) AS BIGINT)
    AS cancelled_no_code,
  CAST(coalesce(sum(CASE WHEN CancellationCode IS NOT NULL AND (Cancelled IS NULL OR Cancelled <> 1)
    THEN n END), 0) AS BIGINT) AS code_not_cancelled,
  CAST(coalesce(sum(CASE WHEN CancellationCode IS NOT NULL
    AND CancellationCode NOT IN ('A', 'B', 'C', 'D') THEN n END), 0) AS BIGINT) AS unknown_code,
  CAST(coalesce(sum(CASE WHEN OriginStateName IS NULL THEN n END), 0) AS BIGINT) AS null_origin_state,
  CAST(coalesce(sum(CASE WHEN o_hit IS NULL OR d_hit IS NULL THEN n END), 0) AS BIGINT) AS unknown_airport,
  CAST(coalesce(sum(CASE WHEN c_hit IS NULL THEN n END), 0) AS BIGINT) AS unknown_carrier
FROM t GROUP BY Year
"""


def unknown_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport ids used by flights but missing from the airport lookup."""
    roles = flights.select(
        F.explode(F.array(
            F.struct(F.col("OriginAirportID").alias("airport_id"), F.col("Origin").alias("code"),
                     F.lit(True).alias("dep")),
            F.struct(F.col("DestAirportID").alias("airport_id"), F.col("Dest").alias("code"),
                     F.lit(False).alias("dep")),
        )).alias("r"), "Year")
    per_id = roles.where(F.col("r.airport_id").isNotNull()).groupBy(
        F.col("r.airport_id").alias("airport_id")).agg(
        F.min("r.code").alias("code"),
        count_if(F.col("r.dep")).alias("departures"),
        count_if(~F.col("r.dep")).alias("arrivals"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
    )
    known = _codes(airports, "_code")
    return per_id.join(known, per_id["airport_id"] == known["_code"], "left_anti")


UNKNOWN_AIRPORT_CODES_SQL = """
WITH r AS (
  SELECT OriginAirportID AS airport_id, Origin AS code, 1 AS dep, Year FROM ontime
  UNION ALL
  SELECT DestAirportID, Dest, 0, Year FROM ontime)
SELECT airport_id, min(code) AS code, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(count(*) - sum(dep) AS BIGINT) AS arrivals, min(Year) AS first_year, max(Year) AS last_year
FROM r WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT Code FROM l_airport_id)
GROUP BY airport_id
"""


def unknown_carrier_codes(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier codes used by flights but missing from the carrier lookup (exact match)."""
    per = flights.where(F.col("Reporting_Airline").isNotNull()).groupBy(
        F.col("Reporting_Airline").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"), F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"))
    known = _codes(carriers, "_code")
    return per.join(known, per["carrier"] == known["_code"], "left_anti")


UNKNOWN_CARRIER_CODES_SQL = """
SELECT Reporting_Airline AS carrier, CAST(count(*) AS BIGINT) AS flights,
       min(Year) AS first_year, max(Year) AS last_year
FROM ontime WHERE Reporting_Airline IS NOT NULL
  AND Reporting_Airline NOT IN (SELECT Code FROM l_unique_carriers)
GROUP BY 1
"""


def airport_city_variants(flights: DataFrame) -> DataFrame:
    """Origin airports reported under two or more exact city spellings."""
    per_name = flights.where(F.col("OriginCityName").isNotNull()).groupBy(
        F.col("OriginAirportID").alias("airport_id"),
        F.col("OriginCityName").alias("city")).agg(F.count(F.lit(1)).alias("rows"))
    by_airport = Window.partitionBy("airport_id")
    main_order = by_airport.orderBy(F.col("rows").desc(), F.col("city").asc())
    out = (per_name.withColumn("variants", F.count(F.lit(1)).over(by_airport))
           .withColumn("is_main", F.row_number().over(main_order) == 1))
    return out.where(F.col("variants") >= 2).select("airport_id", "city", "rows", "variants",
                                                    "is_main")


AIRPORT_CITY_VARIANTS_SQL = """
WITH c AS (SELECT OriginAirportID AS airport_id, OriginCityName AS city, count(*) AS rows
           FROM ontime WHERE OriginCityName IS NOT NULL GROUP BY 1, 2),
v AS (SELECT *, count(*) OVER (PARTITION BY airport_id) AS variants,
             row_number() OVER (PARTITION BY airport_id ORDER BY rows DESC, city ASC) AS rn FROM c)
SELECT airport_id, city, CAST(rows AS BIGINT) AS rows, CAST(variants AS BIGINT) AS variants,
       rn = 1 AS is_main
FROM v WHERE variants >= 2
"""



def duplicate_flight_keys(flights: DataFrame) -> DataFrame:
    """Natural keys (date, carrier, flight number, origin) held by two or more rows.

    Equal rows are counted first; keys then add up those counts, without a join.
    """
    per_key = row_copies(flights, FLIGHT_KEY).groupBy(*FLIGHT_KEY).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") >= 2).select(
        F.col("FlightDate").alias("flight_date"), F.col("Reporting_Airline").alias("carrier"),
        F.col("Flight_Number_Reporting_Airline").alias("flight_number"),
        F.col("OriginAirportID").alias("origin_airport_id"), "rows", "distinct_rows",
        (F.col("distinct_rows") > 1).alias("conflicting"))


DUPLICATE_FLIGHT_KEYS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM ontime GROUP BY ALL),
k AS (SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID,
             sum(n) AS rows, count(*) AS distinct_rows FROM d GROUP BY 1, 2, 3, 4)
SELECT FlightDate AS flight_date, Reporting_Airline AS carrier,
       Flight_Number_Reporting_Airline AS flight_number, OriginAirportID AS origin_airport_id,
       CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       distinct_rows > 1 AS conflicting
FROM k WHERE rows >= 2
"""


def hub_concentration(flights: DataFrame) -> DataFrame:
    """Departure share per origin airport and the cumulative share of the busiest.

    The per-airport counts are one row per airport; the running share over them
    is an unpartitioned window on that small table.  The cumulative share is the
    running count divided by the total, so the last one is exactly 1.
    """
    per = flights.groupBy(F.col("OriginAirportID").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("departures"))
    order = [F.col("departures").desc(), asc_last("airport_id")]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("departures").over(Window.partitionBy())
    return per.select(
        "airport_id", "departures",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        (F.col("departures") / total).alias("share"),
        (F.sum("departures").over(running) / total).alias("cumulative_share"))


HUB_CONCENTRATION_SQL = """
WITH c AS (SELECT OriginAirportID AS airport_id, count(*) AS departures FROM ontime GROUP BY 1)
SELECT airport_id, CAST(departures AS BIGINT) AS departures,
  CAST(row_number() OVER (ORDER BY departures DESC, airport_id ASC NULLS LAST) AS INTEGER) AS rank,
  CAST(departures AS DOUBLE) / sum(departures) OVER () AS share,
  CAST(sum(departures) OVER (ORDER BY departures DESC, airport_id ASC NULLS LAST
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / sum(departures) OVER ()
    AS cumulative_share
FROM c
"""


def origin_state_consistency(flights: DataFrame, states: DataFrame) -> DataFrame:
    """Whether each (postal code, name, FIPS) triple of the origins matches the geography."""
    triples = flights.groupBy("OriginState", "OriginStateName", "OriginStateFips").agg(
        F.count(F.lit(1)).alias("rows"))
    geo = F.broadcast(states.select(
        F.col("state_abbr").alias("_a"), F.col("state_name").alias("_n"),
        F.col("state_fips").cast("int").alias("_f")).distinct().withColumn("_hit", F.lit(True)))
    joined = triples.join(
        geo, (triples["OriginState"] == geo["_a"]) & (triples["OriginStateName"] == geo["_n"])
        & (triples["OriginStateFips"] == geo["_f"]), "left")
    any_null = (F.col("OriginState").isNull() | F.col("OriginStateName").isNull()
                | F.col("OriginStateFips").isNull())
    status = (F.when(F.col("_hit"), F.lit("consistent"))
              .when(any_null, F.lit("incomplete")).otherwise(F.lit("conflicting")))
    return joined.select(
        F.col("OriginState").alias("state"), F.col("OriginStateName").alias("state_name"),
        F.col("OriginStateFips").alias("state_fips"), "rows", status.alias("status"))


ORIGIN_STATE_CONSISTENCY_SQL = """
WITH t AS (SELECT OriginState, OriginStateName, OriginStateFips, count(*) AS rows
           FROM ontime GROUP BY 1, 2, 3)
SELECT OriginState AS state, OriginStateName AS state_name, OriginStateFips AS state_fips,
  CAST(rows AS BIGINT) AS rows,
  CASE WHEN EXISTS (SELECT 1 FROM us_states s WHERE s.state_abbr = t.OriginState
                      AND s.state_name = t.OriginStateName AND s.state_fips = t.OriginStateFips)
         THEN 'consistent'
       WHEN OriginState IS NULL OR OriginStateName IS NULL OR OriginStateFips IS NULL
         THEN 'incomplete'
       ELSE 'conflicting' END AS status
FROM t
"""


def cancellation_codes_by_year(flights: DataFrame) -> DataFrame:
    """Cancelled flights per year split by reason code, unrecorded and unknown kept apart."""
    code = F.col("CancellationCode")
    parts = {f"code_{c.lower()}": code == c for c in KNOWN_CODES}
    parts["other_code"] = code.isNotNull() & ~code.isin(*KNOWN_CODES)
    parts["no_code"] = code.isNull()
    rows = flights.where(cancelled_predicate(True))
    return rows.groupBy(F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("cancelled"),
        *[count_if(p).alias(name) for name, p in parts.items()])


CANCELLATION_CODES_BY_YEAR_SQL = """
SELECT Year AS year, CAST(count(*) AS BIGINT) AS cancelled,
  CAST(count(CASE WHEN CancellationCode = 'A' THEN 1 END) AS BIGINT) AS code_a,
  CAST(count(CASE WHEN CancellationCode = 'B' THEN 1 END) AS BIGINT) AS code_b,
  CAST(count(CASE WHEN CancellationCode = 'C' THEN 1 END) AS BIGINT) AS code_c,
  CAST(count(CASE WHEN CancellationCode = 'D' THEN 1 END) AS BIGINT) AS code_d,
  CAST(count(CASE WHEN CancellationCode NOT IN ('A', 'B', 'C', 'D') THEN 1 END) AS BIGINT) AS other_code,
  CAST(count(CASE WHEN CancellationCode IS NULL THEN 1 END) AS BIGINT) AS no_code
FROM ontime WHERE Cancelled = 1 GROUP BY Year
"""


def flight_delay_bounds(flights: DataFrame) -> DataFrame:
    """Smallest and largest per-flight delay over the whole table."""
    return delay_bounds(flights)


FLIGHT_DELAY_BOUNDS_SQL = """
SELECT CAST(min(DepDelay) AS DOUBLE) AS min_delay, CAST(max(DepDelay) AS DOUBLE) AS max_delay,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DepDelay) AS BIGINT) AS delayed_rows
FROM ontime
"""


def state_year_capacity_bounds(flights: DataFrame) -> DataFrame:
    """Smallest and largest row count of any (origin FIPS, year) group."""
    return capacity_bounds(flights)


STATE_YEAR_CAPACITY_BOUNDS_SQL = """
SELECT CAST(min(n) AS BIGINT) AS min_flights, CAST(max(n) AS BIGINT) AS max_flights,
       CAST(count(*) AS BIGINT) AS groups
FROM (SELECT OriginStateFips, Year, count(*) AS n FROM ontime GROUP BY 1, 2)
"""

FLIGHT_REGION_COLUMNS = ["Year", "FlightDate", "Reporting_Airline", "OriginAirportID",
                         "OriginStateFips", "DepDelay", "Cancelled", "CancellationCode"]


def flight_regions(flights: DataFrame, states: DataFrame) -> DataFrame:
    """Every flight with its continental flag, census region and cancellation reason.

    Both geography joins are broadcast hash joins against the 56-row state
    table and run in the scan's stage: no shuffle of the flight rows.
    """
    rows = flights.select(*FLIGHT_REGION_COLUMNS, "OriginStateName")
    rows = with_region(with_continental_flag(rows, states), states)
    reason = F.when(cancelled_predicate(True) & F.col("CancellationCode").isNotNull(),
                    cancellation_reason("CancellationCode"))
    return rows.select(*FLIGHT_REGION_COLUMNS, "continental", "region", reason.alias("reason"))


FLIGHT_REGIONS_SQL = """
SELECT o.Year, o.FlightDate, o.Reporting_Airline, o.OriginAirportID, o.OriginStateFips, o.DepDelay,
  o.Cancelled, o.CancellationCode,
  o.OriginStateName IS NOT NULL
    AND o.OriginStateName IN (SELECT state_name FROM us_states WHERE contiguous) AS continental,
  CASE WHEN o.OriginStateFips IS NULL THEN NULL
       ELSE coalesce(r.region, CAST(o.OriginStateFips AS VARCHAR)) END AS region,
  CASE WHEN o.Cancelled = 1 AND o.CancellationCode IS NOT NULL THEN
    CASE o.CancellationCode WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather'
      WHEN 'C' THEN 'national aviation system' WHEN 'D' THEN 'security'
      ELSE o.CancellationCode END END AS reason
FROM ontime o
LEFT JOIN (SELECT CAST(state_fips AS INTEGER) AS fips, min(region) AS region
           FROM us_states GROUP BY 1) r ON r.fips = o.OriginStateFips
"""
