"""The natural flight key and exact row copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap.session import stored

# So many hashes of repeated rows go to every task at most, about 50 bytes each.
MOST_HASHES = 4_000_000

# The natural key of a scheduled flight.
FLIGHT_KEY = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline",
              "OriginAirportID"]


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """64-bit hash of a row: equal rows have equal hashes, and NULLs count where they stand."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def row_copies(flights: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per distinct row (NULL equals NULL) its ``columns`` (default: all) and its number of copies.

    Rows are told apart by 128 bits of hashes beside ``columns``, so the other columns are
    never shuffled.  Copies combine map-side: a row delivered many times costs one partial
    row per task.
    """
    rows = flights.select(*(columns or flights.columns), row_hash(flights.columns).alias("_hash"),
                          row_hash(flights.columns, 1).alias("_hash2"))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")).drop("_hash", "_hash2")


def distinct_rows(flights: DataFrame, known: DataFrame | None = None,
                  wanted: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row (every column equal, NULL equal to NULL) that ``known`` does not hold.

    The hashes of all rows are counted first.  A row whose hash occurs once has no copy and
    stays where it is; only the others are shuffled and compared in full.  With very many
    repeated rows all are.  Both inputs are read several times and must give the same rows.

    Of each row the ``wanted`` columns (default: all) are returned.  Copies are alike in them
    too, so only they are hashed, and the other columns are read just to compare possible copies.
    """
    columns = flights.columns
    wanted = list(wanted or columns)
    hashed = flights.withColumn("_hash", row_hash(wanted))
    hashes = hashed.select("_hash", F.lit(1).alias("own"))
    if known is not None:
        held = known.select(*columns).withColumn("_hash", row_hash(wanted))
        hashes = hashes.unionAll(held.select("_hash", F.lit(0).alias("own")))
    repeated = stored(hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own"))
                      .where("n > 1 AND own = 1").select("_hash"), "repeated-hashes")
    few = repeated.count() <= MOST_HASHES
    if few:
        repeated = F.broadcast(repeated)

    def several(rows: DataFrame) -> DataFrame:
        return (rows.join(repeated, "_hash", "left_semi") if few else rows).select(*columns)

    found = several(hashed)
    if known is None:
        found = found.dropDuplicates()
    else:
        found = (found.withColumn("_held", F.lit(0)).unionAll(several(held).withColumn("_held", F.lit(1)))
                 .groupBy(*columns).agg(F.max("_held").alias("_held")).where("_held = 0"))
    found = found.select(*wanted)
    if not few:
        return found
    return hashed.join(repeated, "_hash", "left_anti").select(*wanted).unionByName(found)
