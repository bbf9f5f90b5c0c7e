"""Sharding by a two-pass external shuffle.

The first pass scatters records by a seeded hash into buckets that fit in memory.  The
second shuffles each bucket by itself (``shuffle`` is a Fisher-Yates shuffle) and writes
it.  A uniform scatter followed by a uniform shuffle of each bucket is a uniform shuffle
of the whole table, and no task holds more than its buckets.

Shards are equal runs of the shuffled order, so their row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolap.llm.common import read_table
from aerolap.session import scratch_path

SHARDS = 8
BUCKET_BYTES = 16 * 1024 * 1024
SEED = 29


def _size(column: str = "text"):
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, target: str, shards: int = SHARDS,
                 bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> None:
    """Write ``docs`` to ``target`` as ``shards`` folders (shard=0, ...) in shuffled order.

    Files keep all columns and add ``slot``, the row's place in its shard (gapless from
    0).  The order depends on the rows, ``seed`` and ``bucket_bytes`` only.  Missing ids
    and texts are kept; an empty table writes no shard.  Columns named ``shard`` or
    ``slot`` are replaced.  Rows equal in ``doc_id`` and text share a bucket.
    """
    docs = docs.drop("shard", "slot")
    rows, volume = docs.agg(F.count(F.lit(1)), F.sum(_size())).first()
    buckets = max(1, -(-(volume or 0) // bucket_bytes))
    scattered = docs.select(
        F.struct(*docs.columns).alias("_row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key")
    ).withColumn("_bucket", F.pmod("_key", F.lit(buckets)))
    counts = scattered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    shuffled = (
        scattered.repartition("_bucket").sortWithinPartitions("_bucket", "_key", "_row.doc_id")
        .groupBy("_bucket").agg(F.collect_list("_row").alias("_rows"))
        .select("_bucket", F.posexplode(F.shuffle("_rows", seed)).alias("_at", "_row")))
    place = F.col("_offset") + F.col("_at")
    shard = F.floor(place * shards / F.lit(max(rows, 1)))
    placed = shuffled.join(offsets, F.col("_bucket") == F.col("_of")).select(
        "_row", place.alias("_place"), shard.cast("int").alias("shard"))
    first = F.ceil(F.col("shard") * F.lit(rows) / F.lit(shards))
    (placed.select("_row.*", (F.col("_place") - first).cast("long").alias("slot"), "shard")
     .write.partitionBy("shard").parquet(target))


def read_shards(spark: SparkSession, target: str, columns: T.StructType) -> DataFrame:
    """Documents with these ``columns`` from written shards, with ``shard`` and ``slot``."""
    places = [T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())]
    return spark.read.schema(T.StructType([*columns.fields, *places])).parquet(target)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every stored document, read back from the written shards."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    target = scratch_path(spark, "shards")
    write_shards(docs, target)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, target, docs.schema).select(
        "doc_id", _size().alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
