"""Structured Streaming jobs over flight rows arriving as files.

Each ``start_*`` function starts a streaming query and returns its
``StreamingQuery``; the matching ``read_*`` function reads the result table.
Progress (which files were read) and aggregation state live in the checkpoint
folder, so a query stopped at any point and started again with the same
checkpoint neither loses nor double-counts a row.  No watermark is set: rows
are never dropped as late, however late they arrive, and the state keeps one
entry per key (years, carrier-years or airport-days).

For large state use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClassName``), which
``aerolap.session.build_session`` enables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolap.functions.expressions import count_if, penalty_score
from aerolap.operators.filters import cancelled_predicate, departure_status_predicate
from aerolap.schema import ONTIME_COLUMN_NAMES, ONTIME_SCHEMA
from aerolap.session import path_exists
from aerolap.sources import extract
from aerolap.sources.maintenance import dedup_rows, new_rows_to_insert
from aerolap.streaming.upsert import read_upserted, upsert


def fact_stream(spark: SparkSession, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet fact files landing in ``source``, read with the declared fact schema."""
    reader = spark.readStream.schema(ONTIME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _start(df: DataFrame, checkpoint: str, foreach_batch, trigger: dict | None,
           name: str, output_mode: str = "update") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(foreach_batch).queryName(name))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _staging(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/upsert-staging"


# ---- running flights per year -------------------------------------------------------

FLIGHTS_PER_YEAR_SCHEMA = "year int, flights bigint"


def start_flights_per_year(spark: SparkSession, source: str, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep flights per year (cancelled and repeated rows included) in ``table``."""
    counts = fact_stream(spark, source).groupBy(F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"))
    sink = upsert(table, ["year"], _staging(checkpoint), F.lit("all"))
    return _start(counts, checkpoint, sink, trigger, "flights_per_year")


def read_flights_per_year(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, FLIGHTS_PER_YEAR_SCHEMA)


# ---- carrier penalty per year ---------------------------------------------------------

CARRIER_PENALTY_SCHEMA = ("carrier string, year int, flights bigint, delayed bigint, "
                          "cancelled bigint, score double")


def _with_score(batch: DataFrame) -> DataFrame:
    return batch.withColumn("score", penalty_score("flights", "delayed", "cancelled"))


def start_carrier_penalty(spark: SparkSession, source: str, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep each carrier's yearly counts and penalty score current in ``table``."""
    counts = fact_stream(spark, source).groupBy(
        F.col("Reporting_Airline").alias("carrier"), F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"),
        count_if(departure_status_predicate("late")).alias("delayed"),
        count_if(cancelled_predicate(True)).alias("cancelled"))
    sink = upsert(table, ["carrier", "year"], _staging(checkpoint), F.lit("all"), _with_score)
    return _start(counts, checkpoint, sink, trigger, "carrier_penalty")


def read_carrier_penalty(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, CARRIER_PENALTY_SCHEMA)


# ---- daily status per origin airport ------------------------------------------------

AIRPORT_DAILY_SCHEMA = ("airport_id int, flight_date date, flights bigint, cancelled bigint, "
                        "late bigint, delay_sum double, delay_count bigint, avg_delay double")


def _with_avg(batch: DataFrame) -> DataFrame:
    return batch.withColumn("avg_delay", F.try_divide(F.col("delay_sum"),
                                                      F.col("delay_count").cast("double")))


def start_airport_daily_status(spark: SparkSession, source: str, table: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Upsert each changed (origin airport, day) with its running figures into ``table``.

    The table holds one row per airport and day, partitioned by month.  Deliveries mostly
    hold recent days, so a batch rewrites the last months and the months of late rows.
    """
    counts = fact_stream(spark, source).groupBy(
        F.col("OriginAirportID").alias("airport_id"), F.col("FlightDate").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        count_if(cancelled_predicate(True)).alias("cancelled"),
        count_if(departure_status_predicate("late")).alias("late"),
        F.sum("DepDelay").alias("delay_sum"),
        F.count("DepDelay").alias("delay_count"))
    sink = upsert(table, ["airport_id", "flight_date"], _staging(checkpoint),
                  F.date_format("flight_date", "yyyy-MM"), _with_avg)
    return _start(counts, checkpoint, sink, trigger, "airport_daily_status")


def read_airport_daily_status(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, AIRPORT_DAILY_SCHEMA)


# ---- de-duplication ----------------------------------------------------------------------

#: So many years of a batch are written side by side; only a task that meets more sorts its rows.
OPEN_YEARS = 64


def start_dedup(spark: SparkSession, source: str, output: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Append the first copy of every distinct row to ``output``.

    What was seen before is the output itself: each batch is compared with the stored rows
    of its own flight dates, so no state grows with the stream.  A batch writes below
    ``batch_id=<n>``, and a replayed one replaces what it wrote.  Tasks keep one file open
    per year instead of sorting whole rows by year first.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession  # the stream's own session: the setting stays in it
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_YEARS)
        if path_exists(session, output):
            schema = T.StructType([*ONTIME_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
            earlier = session.read.schema(schema).parquet(output).where(F.col("batch_id") < batch_id)
            fresh = new_rows_to_insert(earlier, batch)
        else:
            fresh = dedup_rows(batch)
        fresh.write.mode("overwrite").partitionBy("Year").parquet(
            f"{output.rstrip('/')}/batch_id={batch_id}")

    return _start(fact_stream(spark, source), checkpoint, write, trigger, "dedup_ontime", "append")


def read_dedup(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ONTIME_SCHEMA).parquet(output).select(*ONTIME_COLUMN_NAMES)


# ---- continuous ingest of extract files -------------------------------------------------

#: Extract files are taken in batches of about this size.
BATCH_BYTES = 16 * 1024 ** 3


def start_extract_ingest(spark: SparkSession, source: str, table: str, quarantine: str,
                         checkpoint: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse extract files as they land in ``source``; typed rows and rejects to two tables.

    Files are read in splits, numbered and classified like the batch reader does.  A micro-batch
    takes the files that have landed, up to ``BATCH_BYTES``, so many small files cost no more than
    a few large ones; ``max_files_per_trigger`` limits their number instead.  It writes its typed rows and its rejected lines under
    ``batch_id=<n>`` with overwrite, so a replayed batch replaces its own output;
    the file source's log in the checkpoint records which files are done.
    """
    root = source.rstrip("/")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    lines = extract.text_lines(reader, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = extract.classify_lines(
            extract.flight_lines(extract.number_lines(batch, root))).persist()
        try:
            extract.typed_rows(classified).write.mode("overwrite").parquet(
                f"{table.rstrip('/')}/batch_id={batch_id}")
            extract.quarantine_rows(classified).write.mode("overwrite").parquet(
                f"{quarantine.rstrip('/')}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write).queryName("extract_ingest"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_extract_ingest(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("batch_id")


def read_extract_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.parquet(quarantine).drop("batch_id")
