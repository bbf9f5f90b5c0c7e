"""Forecasts of an airport's scheduled departures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def airport_departures_forecast(flights: DataFrame, remembered: float = 0.7,
                                borrowed: float = 1000.0) -> DataFrame:
    """Departures of each airport in the next twelve months, and a test on the last twelve.

    Each year counts ``remembered`` times as much as the one after it.  An airport's weighted
    mean year, scaled so that all airports together keep their last year's total, is spread over
    the months by the airport's own seasons, blended with ``borrowed`` flights that follow
    everyone's seasons.  The forecast is the median of a Poisson count with that mean, which errs
    least in absolute terms, so an airport with a flight every few months is forecast at 0.
    The held-out months are forecast from the months before them in the same way.

    The facts become one row per airport and month, then one row per airport; the windows run
    over 24 rows per airport.  Rows without airport are left out, rows without date count nowhere.
    """
    month = F.year("FlightDate") * 12 + F.month("FlightDate") - 1
    monthly = flights.where(F.col("OriginAirportID").isNotNull()).groupBy(
        F.col("OriginAirportID").alias("airport_id"), month.alias("at")).agg(F.count(F.lit(1)).alias("n")
    ).withColumn("last", F.max("at").over(Window.partitionBy()))

    def total(first: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, first)), F.lit(0))

    def cell(held_out: bool, place: int) -> Column:
        """One month to forecast: what the same month of all earlier years says."""
        known = F.col("last") - 12 if held_out else F.col("last")
        same = (F.col("last") - F.col("at")) % 12 == 11 - place
        ago = F.floor((known - F.col("at")) / 12)
        return F.struct(
            F.lit(held_out).alias("held_out"), (known + place + 1).alias("at"),
            total(F.pow(F.lit(remembered), ago) * F.col("n"), same & (ago >= 0)).alias("weighted"),
            total(F.col("n"), same & (ago == 0)).alias("last_year"),
            F.when(F.lit(held_out), total(F.col("n"), same & (ago == -1))).alias("actual"),
            F.floor((known - F.min("at")) / 12).alias("years"))

    cells = monthly.groupBy("airport_id", "last").agg(
        F.array(*[cell(held_out, place) for held_out in (True, False) for place in range(12)]).alias("cells")
    ).select("airport_id", F.inline("cells"))

    airport = Window.partitionBy("airport_id", "held_out")
    everyone = Window.partitionBy("held_out")
    own = F.sum("weighted").over(airport)
    years = (1 - F.pow(F.lit(remembered), F.col("years") + 1)) / (1 - remembered)
    expected = cells.withColumn("own", own).withColumn(
        "level", F.when(F.col("own") > 0, F.col("own") / years).otherwise(0.0)).withColumn(
        "season", F.try_divide(F.sum("weighted").over(Window.partitionBy("held_out", "at")),
                               F.sum("weighted").over(everyone))).withColumn(
        "growth", F.try_divide(12 * F.sum("last_year").over(everyone), F.sum("level").over(everyone)))
    mean = (F.col("level") * F.col("growth") * (F.col("weighted") + borrowed * F.col("season"))
            / (F.col("own") + borrowed))
    median = F.greatest(F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean)), F.lit(0))
    return expected.select(
        "airport_id", F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"),
                                  F.lit(1)).alias("month"),
        "held_out", F.coalesce(median, F.lit(0)).cast("double").alias("forecast"), "actual", "last_year")
