"""An idempotent upsert sink for streaming aggregates, and its reader.

A streaming aggregation in ``update`` mode emits, per micro-batch, the current value of
every key that changed.  ``upsert`` keeps one row per key in a partitioned table and
rewrites only the partitions in which a batch changed something, so the table never grows
beyond the size of its result.  The state (running counts) lives in the query's
checkpoint, so a restart resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.session import path_exists, remove_own_folder

PART_COLUMN = "part"


def upsert(table: str, keys: Sequence[str], staging: str, part: Column,
           finish: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function merging each batch's changed keys into ``table`` in place.

    ``part`` names the partition of a row and must follow from its key.  For every batch
    the partitions it touches are rebuilt: their rows whose keys did not change, plus the
    changed rows.  They are first written to ``<staging>/batch_id=<n>`` and then replace
    their partitions of the table with a dynamic partition overwrite; the staged copy is
    removed afterwards.  A crash can leave the table without some of those partitions, so
    a replayed batch is taken from its staged copy where that is complete.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{staging.rstrip('/')}/batch_id={batch_id}"
        replayed = path_exists(spark, f"{staged}/_SUCCESS")
        if not replayed:
            stage(batch, staged)
        (spark.read.parquet(staged).repartition(PART_COLUMN).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(PART_COLUMN).parquet(table))
        if not replayed:
            remove_own_folder(spark, staged)

    def stage(batch: DataFrame, staged: str) -> None:
        spark = batch.sparkSession
        # The batch is used three times below; keep it instead of recomputing it.
        changed = (finish(batch) if finish else batch).withColumn(
            PART_COLUMN, part.cast("string")).persist()
        try:
            merged = changed
            if path_exists(spark, table):
                current = spark.read.schema(changed.schema).parquet(table)
                touched = [r[0] for r in changed.select(PART_COLUMN).distinct().collect()]
                renamed = changed.select(*[F.col(k).alias("_new_" + k) for k in keys])
                match = None
                for k in keys:
                    term = F.col(k).eqNullSafe(F.col("_new_" + k))
                    match = term if match is None else match & term
                kept = current.where(F.col(PART_COLUMN).isin(touched)).join(renamed, match, "left_anti")
                merged = kept.unionByName(changed)
            merged.write.mode("overwrite").parquet(staged)
        finally:
            changed.unpersist()

    return write


def read_upserted(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The current rows of an upserted table; ``schema`` names and types its columns."""
    return spark.read.schema(schema).parquet(table).drop(PART_COLUMN)
