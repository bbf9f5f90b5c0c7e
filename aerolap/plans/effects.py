"""What carriers and airports each contribute to departure delay."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_delay(pairs: pd.DataFrame) -> pd.DataFrame:
    """The least-squares numbers of all carriers and airports.

    ``pairs`` has one row per carrier and airport: flights and their summed delay.  The airports'
    numbers are eliminated, which leaves one equation per carrier.
    """
    carriers, i = np.unique(pairs["carrier"], return_inverse=True)
    airports, j = np.unique(pairs["airport"], return_inverse=True)
    flights, delay = np.zeros((2, len(carriers), len(airports)))
    flights[i, j], delay[i, j] = pairs["flights"], pairs["delay"]
    of_carrier, of_airport = flights.sum(1), flights.sum(0)

    share = flights / of_airport
    by_carrier = np.linalg.lstsq(np.diag(of_carrier) - share @ flights.T,
                                 delay.sum(1) - share @ delay.sum(0), rcond=None)[0]
    by_airport = (delay.sum(0) - by_carrier @ flights) / of_airport

    # Carriers that share an airport are in one group, named by its first carrier.
    linked, group, before = flights @ flights.T > 0, np.arange(len(carriers)), None
    while not np.array_equal(group, before):
        before, group = group, np.where(linked, group, len(carriers)).min(axis=1)
    airport_group = group[(flights > 0).argmax(axis=0)]
    size = np.bincount(airport_group, of_airport, len(carriers)).clip(1)
    shift = np.bincount(airport_group, of_airport * by_airport, len(carriers)) / size
    mean = np.bincount(airport_group, delay.sum(0), len(carriers)) / size
    return pd.concat([
        pd.DataFrame({"kind": "carrier", "code": carriers, "flights": of_carrier,
                      "avg_delay": delay.sum(1) / of_carrier, "adjusted_delay": by_carrier + shift[group]}),
        pd.DataFrame({"kind": "airport", "code": airports.astype(str), "flights": of_airport,
                      "avg_delay": delay.sum(0) / of_airport,
                      "adjusted_delay": by_airport + (mean - shift)[airport_group]})])


def carrier_airport_delay_effects(flights: DataFrame) -> DataFrame:
    """Departure delay of carriers as if all served the same airports, and the reverse.

    A flight's delay is taken as its carrier's number plus its airport's, fitted to all flights by
    least squares.  Within carriers and airports linked by flights the airports' numbers average
    0 over the flights; an airport's ``adjusted_delay`` is its number plus the mean delay there.

    Spark reduces the flights to one row per carrier and airport.  Only those rows, bounded by
    the two code lists (some hundred carriers, a few thousand airports), are solved in one task.
    Flights without delay, carrier or airport are left out.
    """
    pairs = flights.where("DepDelay IS NOT NULL AND Reporting_Airline IS NOT NULL AND OriginAirportID IS NOT NULL"
                          ).groupBy(F.col("Reporting_Airline").alias("carrier"),
                                    F.col("OriginAirportID").alias("airport")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("DepDelay").alias("delay"))
    return pairs.groupBy().applyInPandas(
        split_delay, "kind string, code string, flights long, avg_delay double, adjusted_delay double")
