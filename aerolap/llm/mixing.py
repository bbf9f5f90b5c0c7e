"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents.  A document's virtual finish time is
the number of words its queue has sent up to and including it, divided by the source's
target.  Sending documents in order of finish time keeps every source in step with its
target, and the mix ends where the total budget is used up.  A source smaller than its
target sends its documents again, up to ``max_repeats`` times each.

All steps are DataFrame operations.  Running sums go through hashed buckets, so a source
that holds a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap.llm.common import WORD, read_table, running_total
from aerolap.session import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BUCKET_BITS = 12
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size and target for each source of ``sizes`` (source, size).

    The budget, ``share`` of all words, is divided by weight.  No target exceeds
    ``max_repeats`` times its source; the excess goes to the other sources by weight.
    That division has one level L with target = min(limit, L * weight): with the sources
    sorted by limit / weight, those before some point are at their limit and L divides
    what is left of the budget among the rest.  One row per source passes through the
    windows.
    """
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     (F.col("_nth") % len(weights) + 1).cast("int"))
    per = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("_nth", F.row_number().over(
               Window.orderBy(F.col("source").asc_nulls_last())) - 1)
           .withColumn("_w", w)
           .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats))))
    by_need = Window.orderBy(F.col("_limit") / F.col("_w"), "_nth")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_nth").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))))
    shared = per.withColumn("_level", level)
    open_ = F.when(F.col("_level") * F.col("_w") < F.col("_limit"), F.col("_level"))
    return (shared.withColumn("_l", F.max(open_).over(everything))
            .select("source", "source_size",
                    F.least("_limit", F.coalesce(F.col("_l") * F.col("_w"), F.col("_limit")))
                    .alias("target")))


def queue_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                    max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Every document with the times it is sent: doc_id, source, size, source_size, target,
    _key (a hash of id and text), finish (array of finish times within the budget).

    Deterministic in the rows and ``seed``.  A missing text has size 0, a missing source
    is a source of its own, and documents without words are never sent.
    """
    sized = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key")), "document-sizes")
    targets = stored(source_targets(sized, weights, share, max_repeats), "source-targets")
    turn = sized.withColumn("_bucket", F.shiftright("_key", 64 - BUCKET_BITS))
    sent = running_total(turn, ["source"], "_bucket",
                         [F.col("_key"), F.col("doc_id"), F.col("size")], "size", "_sent")
    queued = sent.join(targets, sent["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sent["source"], "size", "source_size", "target", "_key",
        F.when(F.col("size") > 0, F.transform(
            F.sequence(F.lit(0), F.lit(max_repeats - 1)),
            lambda n: (n * F.col("source_size") + F.col("_sent")) / F.col("target")))
        .alias("finish"))
    queued = stored(queued, "queues")
    last = _last_finish(queued, targets, share)
    return queued.withColumn("finish", F.coalesce(
        F.filter("finish", lambda t: t <= F.lit(last)), F.array().cast("array<double>")))


def _last_finish(queued: DataFrame, targets: DataFrame, share: float) -> float:
    """Finish time of the last document that the total budget covers."""
    calls = queued.select("doc_id", "_key", "size", F.explode("finish").alias("t"))
    # t / (1 + t) keeps the order and lies between 0 and 1.
    calls = calls.withColumn("_bucket", F.floor(
        F.col("t") / (1 + F.col("t")) * F.lit(float(1 << BUCKET_BITS))))
    total = running_total(calls, [], "_bucket", [F.col("t"), F.col("_key"), F.col("doc_id")],
                          "size", "_total")
    budget = targets.agg((F.sum("source_size") * F.lit(float(share))).alias("budget"))
    found = (total.join(F.broadcast(budget)).where(F.col("_total") <= F.col("budget"))
             .agg(F.max("t")).first()[0])
    return -1.0 if found is None else found


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as mixed, in sending order; a document sent twice stands there twice.

    Columns are those of ``docs``.  Documents that are not sent are left out.
    """
    plan = queue_documents(docs, **options)
    # Rows equal in doc_id and text share a key; each of them takes one of the key's turns.
    turns = plan.groupBy(F.col("_key").alias("_turn_key")).agg(
        F.collect_list("finish").alias("_turns"))
    nth = Window.partitionBy("_mix_key").orderBy("row.source")
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.xxhash64(F.lit(options.get("seed", SEED)), "doc_id", "text").alias("_mix_key")
    ).withColumn("_nth", F.row_number().over(nth))
    sent = keyed.join(turns, F.col("_mix_key") == F.col("_turn_key"))
    return (sent.withColumn("_finish", F.explode(F.element_at("_turns", F.col("_nth"))))
            .orderBy("_finish", "_mix_key").select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each stored document the mix takes, beside its source's target."""
    plan = queue_documents(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.size("finish") * F.col("size")).cast("long").alias("taken"))
