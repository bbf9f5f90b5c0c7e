"""The flat flight table as a warehouse: one fact table and its dimensions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolap.session import path_exists, remove_own_folder, rename_folder, stored
from aerolap.sources.lookups import resolve_lookup
from aerolap.sources.tables import write_parquet

#: Columns of ``fact_flight`` and the columns they come from.
FACT_COLUMNS = {
    "flight_date": "FlightDate", "carrier": "Reporting_Airline", "tail_number": "Tail_Number",
    "flight_number": "Flight_Number_Reporting_Airline", "origin_airport_id": "OriginAirportID",
    "dest_airport_id": "DestAirportID", "crs_dep_time": "CRSDepTime", "dep_time": "DepTime",
    "dep_delay": "DepDelay", "arr_delay": "ArrDelay", "cancelled": "Cancelled",
    "cancellation_code": "CancellationCode", "diverted": "Diverted", "distance": "Distance",
    "carrier_delay": "CarrierDelay", "weather_delay": "WeatherDelay", "nas_delay": "NASDelay",
    "security_delay": "SecurityDelay", "late_aircraft_delay": "LateAircraftDelay"}


def date_dimension(facts: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last flight."""
    days = facts.agg(F.min("flight_date").alias("first"), F.max("flight_date").alias("last")).where(
        "first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("flight_date"))
    return days.select(
        "flight_date", F.year("flight_date").alias("year"), F.quarter("flight_date").alias("quarter"),
        F.month("flight_date").alias("month"), F.dayofmonth("flight_date").alias("day"),
        (F.weekday("flight_date") + 1).alias("day_of_week"))


def carrier_dimension(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every carrier code of a flight, with its name if the lookup has one."""
    names = resolve_lookup(carriers).select(F.col("code").alias("carrier"), F.col("description").alias("name"))
    return facts.select("carrier").where("carrier IS NOT NULL").distinct().join(names, "carrier", "left")


def aircraft_dimension(facts: DataFrame) -> DataFrame:
    """Every tail number, with the first and the last date it flew."""
    return facts.where("tail_number IS NOT NULL").groupBy("tail_number").agg(
        F.min("flight_date").alias("first_flight"), F.max("flight_date").alias("last_flight"))


def airport_dimension(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Every airport of a flight, with its name and the city most flights report for it.

    Flights are counted per route and pair of city names before each route is split into its ends.
    """
    routes = facts.groupBy("origin_airport_id", "dest_airport_id", "origin_city", "dest_city").agg(
        F.count(F.lit(1)).alias("n"))
    ends = routes.select("n", F.inline(F.array(
        F.struct(F.col("origin_airport_id").alias("airport_id"), F.col("origin_city").alias("city")),
        F.struct(F.col("dest_airport_id").alias("airport_id"), F.col("dest_city").alias("city")))))
    cities = ends.where("airport_id IS NOT NULL").groupBy("airport_id", "city").agg(F.sum("n").alias("n"))
    often = F.min(F.when(F.col("city").isNotNull(), F.struct((-F.col("n")).alias("less"), "city")))
    names = resolve_lookup(airports).select(F.col("code").alias("airport_id"), F.col("description").alias("name"))
    return cities.groupBy("airport_id").agg(often["city"].alias("city")).join(
        names, "airport_id", "left").select("airport_id", "name", "city")


def build_flight_warehouse(flights: DataFrame, airports: DataFrame, carriers: DataFrame,
                           target: str) -> DataFrame:
    """Write the warehouse under ``target`` and return the rows of each table.

    ``fact_flight`` has one row per distinct flight row (all columns equal, NULL equal to NULL);
    ``dim_date``, ``dim_carrier``, ``dim_aircraft`` and ``dim_airport`` have one row per key that
    a flight uses, and dates without flights in between.  Airports and carriers get the smallest
    description of their code.

    Fails before it writes anything if ``target`` holds one of the tables.  All five are written
    to a hidden folder first and renamed when the last one is complete.
    """
    spark, target = flights.sparkSession, target.rstrip("/")
    names = ["fact_flight", "dim_date", "dim_carrier", "dim_aircraft", "dim_airport"]
    taken = [name for name in names if path_exists(spark, f"{target}/{name}")]
    if taken:
        raise FileExistsError(f"{target} already holds {', '.join(taken)}")

    facts = stored(flights.dropDuplicates().select(
        *[F.col(source).alias(name) for name, source in FACT_COLUMNS.items()],
        F.col("OriginCityName").alias("origin_city"), F.col("DestCityName").alias("dest_city")), "distinct-flights")
    tables = [facts.select(*FACT_COLUMNS), date_dimension(facts), carrier_dimension(facts, carriers),
              aircraft_dimension(facts), airport_dimension(facts, airports)]
    building = f"{target}/_building-{uuid.uuid4().hex[:12]}"
    for name, table in zip(names, tables):
        write_parquet(table, f"{building}/{name}")
    for name in names:
        rename_folder(spark, f"{building}/{name}", f"{target}/{name}")
    remove_own_folder(spark, building)
    return spark.createDataFrame([(name, spark.read.parquet(f"{target}/{name}").count()) for name in names],
                                 "table_name string, rows bigint")


# Rows of the warehouse's tables.
BUILD_FLIGHT_WAREHOUSE_SQL = """
SELECT 'fact_flight' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM ontime)
UNION ALL SELECT 'dim_date', CAST(max(FlightDate) - min(FlightDate) + 1 AS BIGINT) FROM ontime
UNION ALL SELECT 'dim_carrier', CAST(count(DISTINCT Reporting_Airline) AS BIGINT) FROM ontime
UNION ALL SELECT 'dim_aircraft', CAST(count(DISTINCT Tail_Number) AS BIGINT) FROM ontime
UNION ALL SELECT 'dim_airport', CAST(count(DISTINCT id) AS BIGINT)
          FROM (SELECT OriginAirportID AS id FROM ontime UNION ALL SELECT DestAirportID FROM ontime)
"""
