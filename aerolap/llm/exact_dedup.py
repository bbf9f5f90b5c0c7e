"""Exact de-duplication that splits off the texts repeated most.

Texts are equal when they are identical after lower-casing A-Z; a missing text counts
as empty.  Of equal texts the row with the largest ``doc_id`` stays.

A text repeated millions of times would send all its rows to one task.  So the frequent
digests are found first with Misra-Gries counters (one bounded set per task, merged by
adding), counted exactly, and their winners broadcast: rows of frequent texts are decided
where they lie.  All other digests are rare by construction and go through one ordinary
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap.llm.common import ascii_lower, read_table
from aerolap.session import stored

#: Counters per task.  At most this many digests are ever broadcast.
COUNTERS = 1024


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the normalised text in UTF-8."""
    return F.sha2(F.encode(ascii_lower(F.coalesce(text, F.lit(""))), "UTF-8"), 256)


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests (column ``digest``) that hold more than 2 / ``counters`` of the rows.

    Each task keeps at most ``counters`` counts and lowers all of them when it would
    need more (Misra-Gries), so a count falls short by at most rows / ``counters``.
    A sum above rows / ``counters`` therefore catches every digest above twice that,
    and fewer than ``counters`` digests can reach it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            kept = kept.add(batch["digest"].value_counts(), fill_value=0)
            if len(kept) > counters:
                kept = kept - kept.nlargest(counters + 1).iloc[-1]
                kept = kept[kept > 0]
        yield pd.DataFrame({"digest": [None, *kept.index], "n": [rows, *kept.astype("int64")]})

    sums = digests.select("digest").mapInPandas(count, "digest string, n long").groupBy(
        "digest").agg(F.sum("n").alias("n"))
    total = sums.where(F.col("digest").isNull()).select(F.col("n").alias("rows"))
    return (sums.where(F.col("digest").isNotNull()).join(F.broadcast(total))
            .where(F.col("n") * counters > F.col("rows")).select("digest"))


def _winners(digests: DataFrame, counters: int) -> DataFrame:
    """Exact keep_id and group size of each frequent digest: at most ``counters`` rows."""
    frequent = stored(frequent_digests(digests, counters), "frequent-digests")
    return stored(
        digests.join(F.broadcast(frequent), "digest").groupBy("digest")
        .agg(F.max("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size")), "winners")


def label_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    A missing ``doc_id`` ranks below every other.  Rows repeated with the same ``doc_id``
    and an equal text are copies too: exactly one of them is kept.  An empty table gives
    an empty result; columns other than ``doc_id`` and ``text`` are not read.
    """
    rows = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                              F.monotonically_increasing_id().alias("_row")), "digests")
    winners = _winners(rows, counters)
    # One row of each frequent text stays; where its doc_id repeats, the last row does.
    first = stored(rows.join(F.broadcast(winners), "digest")
                   .where(F.col("doc_id").eqNullSafe(F.col("_keep")))
                   .groupBy("digest", "_keep", "_size").agg(F.max("_row").alias("_keep_row")),
                   "kept-rows")
    hot = rows.join(F.broadcast(first), "digest").select(
        "doc_id", F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_keep_row")).alias("kept"), "digest")
    same = Window.partitionBy("digest")
    rest = (rows.join(F.broadcast(winners), "digest", "left_anti")
            .withColumn("_last", F.max(F.struct("doc_id", "_row")).over(same))
            .withColumn("group_size", F.count(F.lit(1)).over(same))
            .select("doc_id", F.col("_last.doc_id").alias("keep_id"), "group_size",
                    (F.col("_row") == F.col("_last._row")).alias("kept"), "digest"))
    return hot.unionByName(rest).withColumnRenamed("digest", "text_sha256")


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` without the copies; all columns stay.

    Copies of frequent texts are removed before the shuffle; what is left of them (rows
    that share the winner's ``doc_id``) and all rare texts meet by digest, one row stays.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), text_digest(F.col("text")).alias("digest"))
    winners = _winners(keyed.select("row.doc_id", "digest"), counters)
    left = keyed.join(F.broadcast(winners), "digest", "left").where(
        F.col("_size").isNull() | F.col("row.doc_id").eqNullSafe(F.col("_keep")))
    last = Window.partitionBy("digest").orderBy(F.col("row.doc_id").desc_nulls_last())
    return left.withColumn("_nth", F.row_number().over(last)).where(F.col("_nth") == 1).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copies among all stored documents, and which row of each group stays."""
    return label_copies(read_table(spark, data_dir, "documents"))
