"""A stored summary of the flights, kept current from the delivered rows alone.

One row per year, carrier and origin airport answers yearly, carrier and airport questions
without reading flights.  The summary is partitioned by year, and every year records the
last delivery it counts.  A refresh reads only deliveries that came since, rewrites only the
years that gained rows, and does nothing when repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.functions.expressions import count_if
from aerolap.operators.filters import cancelled_predicate, departure_status_predicate
from aerolap.session import path_exists, stored
from aerolap.sources.maintenance import DELIVERY, delivery_numbers, read_table

KEYS = ["year", "carrier", "origin_airport_id"]
FIGURES = ["flights", "cancelled", "operated", "early", "on_time", "late", "delay_minutes"]
#: The last delivery that a year's rows count.
COUNTED = "counted_delivery"


def summarise_flights(flights: DataFrame) -> DataFrame:
    """Counts by year, carrier and origin airport; repeated rows count each time."""
    return flights.groupBy(
        F.col("Year").alias("year"), F.col("Reporting_Airline").alias("carrier"),
        F.col("OriginAirportID").alias("origin_airport_id")).agg(
        F.count(F.lit(1)).alias("flights"),
        count_if(cancelled_predicate(True)).alias("cancelled"),
        count_if(cancelled_predicate(False)).alias("operated"),
        *[count_if(departure_status_predicate(s)).alias(s) for s in ("early", "on_time", "late")],
        F.coalesce(F.sum("DepDelay"), F.lit(0.0)).alias("delay_minutes"))


def _add_delivery(spark: SparkSession, table: str, summary: str, number: int) -> None:
    """Count one delivery in the years that do not count it yet."""
    current = spark.read.parquet(summary)
    counted = [r[0] for r in current.groupBy("year").agg(F.max(COUNTED).alias("_counted"))
               .where(F.col("_counted") >= number).select("year").collect()]
    # Years are folders of the table, so those that are counted already are not read again.
    is_counted = F.coalesce(F.col("Year").isin([y for y in counted if y is not None]), F.lit(None in counted))
    rows = read_table(spark, table).where((F.col(DELIVERY) == number) & ~is_counted)
    gained = stored(summarise_flights(rows).select(*KEYS, *FIGURES), "summary-gains")
    if gained.isEmpty():
        return
    of_years = gained.select(F.col("year").alias("_year")).distinct()
    before = current.join(of_years, F.col("year").eqNullSafe(F.col("_year")), "left_semi")
    merged = before.select(*KEYS, *FIGURES).unionByName(gained).groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in FIGURES]).withColumn(COUNTED, F.lit(number))
    (stored(merged, "summary-years").repartition("year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(summary))


def refresh_flight_summary(spark: SparkSession, table: str, summary: str) -> DataFrame:
    """Bring ``summary`` up to date with the table of deliveries at ``table``, and return it.

    The first call builds the summary from all rows.  Later deliveries are added one after
    the other, so a refresh that stopped midway is completed by the next one: the years it
    had reached count that delivery already and are left alone.
    """
    numbers = delivery_numbers(spark, table)
    if not path_exists(spark, summary):
        (summarise_flights(read_table(spark, table)).withColumn(COUNTED, F.lit(numbers[-1]))
         .repartition("year").write.partitionBy("year").parquet(summary))
    last = spark.read.parquet(summary).agg(F.max(COUNTED)).first()[0]
    for number in numbers:
        if last is None or number >= last:
            _add_delivery(spark, table, summary, number)
    return read_flight_summary(spark, summary)


def read_flight_summary(spark: SparkSession, summary: str) -> DataFrame:
    return spark.read.parquet(summary).select(*KEYS, *FIGURES)
