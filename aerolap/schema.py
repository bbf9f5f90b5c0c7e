"""Column layout of the flight fact table and its lookups."""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 columns of the on-time fact table, in extract order, with their types.
ONTIME_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Year", T.IntegerType()),
    ("Quarter", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("FlightDate", T.DateType()),
    ("Reporting_Airline", T.StringType()),
    ("Tail_Number", T.StringType()),
    ("Flight_Number_Reporting_Airline", T.IntegerType()),
    ("OriginAirportID", T.IntegerType()),
    ("Origin", T.StringType()),
    ("OriginCityName", T.StringType()),
    ("OriginState", T.StringType()),
    ("OriginStateFips", T.IntegerType()),
    ("OriginStateName", T.StringType()),
    ("DestAirportID", T.IntegerType()),
    ("Dest", T.StringType()),
    ("DestCityName", T.StringType()),
    ("DestState", T.StringType()),
    ("DestStateFips", T.IntegerType()),
    ("DestStateName", T.StringType()),
    ("CRSDepTime", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("DepDelay", T.DoubleType()),
    ("ArrDelay", T.DoubleType()),
    ("Cancelled", T.DoubleType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.DoubleType()),
    ("Distance", T.DoubleType()),
    ("CarrierDelay", T.DoubleType()),
    ("WeatherDelay", T.DoubleType()),
    ("NASDelay", T.DoubleType()),
    ("SecurityDelay", T.DoubleType()),
    ("LateAircraftDelay", T.DoubleType()),
]

ONTIME_COLUMN_NAMES: list[str] = [name for name, _ in ONTIME_COLUMNS]

ONTIME_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ONTIME_COLUMNS])

# Columns the analyses read, with the kind of type each must have.
REQUIRED_COLUMNS: list[tuple[str, str]] = [
    ("Year", "integer"),
    ("Reporting_Airline", "string"),
    ("Flight_Number_Reporting_Airline", "integer"),
    ("OriginAirportID", "integer"),
    ("OriginCityName", "string"),
    ("OriginState", "string"),
    ("OriginStateFips", "integer"),
    ("OriginStateName", "string"),
    ("DestAirportID", "integer"),
    ("DepDelay", "numeric"),
    ("Cancelled", "numeric"),
    ("CancellationCode", "string"),
]

# The file names of the tables inside a data folder.
ONTIME = "ontime"
AIRPORTS = "l_airport_id"
CARRIERS = "l_unique_carriers"
STATES = "us_states"
EXTRACT_LINES = "extract_lines"
FLIGHT_TIMES = "flight_times"
