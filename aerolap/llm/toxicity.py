"""Toxicity: class-conditional Kneser-Ney models over the characters of words.

Two five-character models, one of toxic and one of ordinary documents, share everything
below their highest order: the backoff distribution comes from continuation counts of all
documents, labelled or not.  A rare expression therefore differs between the classes only
by what they have really seen.

A few words can make a long document toxic, so log-likelihoods are compared passage by
passage (``PASSAGE`` words), per character, and the passage that speaks most for the toxic
model counts.  A logistic curve, fitted on labelled documents that the counts did not see,
turns that difference into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.llm.common import WordMemory, read_table
from aerolap.session import stored

ORDER = 5
DISCOUNT = 0.75
#: Share of a character never seen.
UNSEEN = 1 / 65536
PASSAGE = 4
#: Labelled documents that fit the logistic curve, at most about this many (drawn by a hash).
CURVE_ROWS = 50_000
THRESHOLD = 0.7
#: Labelled documents that the models learn from, at most about this many (drawn by a hash).
TRAINING_ROWS = 1 << 22
#: Distinct words that a task counts, and that it remembers, at a time.
WORDS_COUNTED = 1 << 16
WORDS_HELD = 1 << 18

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def split_words(text: str | None) -> list[str]:
    return text.lower().split() if text else []


def _spelled(word: str) -> str:
    """A word's letters and digits between marks for its start and end."""
    return "^" * (ORDER - 1) + re.sub(r"[\W_]+", "", word) + "$"


def _keys(codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of grams, given one row of code points each."""
    mixed = np.zeros(len(codes), dtype=np.uint64)
    for column, factor in zip(codes.T, _MIX):
        mixed += column * factor
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIX[0]).view(np.int64)


def _gram_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all grams of ``words``, how many each word has, and where they start."""
    spelled = [_spelled(w) for w in words]
    sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
    codes = np.frombuffer("".join(spelled).encode("utf-32-le"), dtype=np.uint32)
    counts = sizes - ORDER + 1
    first = np.cumsum(counts) - counts
    at = np.repeat(np.cumsum(sizes) - sizes - first, counts) + np.arange(counts.sum())
    return np.lib.stride_tricks.sliding_window_view(codes, ORDER)[at], counts, first


def _codes(grams: pd.Series, size: int) -> np.ndarray:
    return np.frombuffer("".join(grams).encode("utf-32-le"), dtype=np.uint32).reshape(-1, size)


@dataclass
class Labels:
    """Training labels by document: ascending ids, and whether each document is toxic."""

    ids: np.ndarray
    toxic: np.ndarray

    def of(self, ids: pa.Array) -> np.ndarray:
        """1 (toxic), 0 (ordinary) or -1 (no label) for each id."""
        if not len(self.ids):
            return np.full(len(ids), -1)
        wanted = ids.fill_null(0).to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(self.ids, wanted), len(self.ids) - 1)
        known = (self.ids[at] == wanted) & ids.is_valid().to_numpy(zero_copy_only=False)
        return np.where(known, self.toxic[at], -1)


def _strings(codes: np.ndarray) -> pa.Array:
    """One string for each row of code points, made without a Python object for each."""
    sizes = 1 + sum((codes >= least).astype(np.int32) for least in (0x80, 0x800, 0x10000))
    ends = np.append(0, np.cumsum(sizes.sum(axis=1))).astype(np.int32)
    text = codes.tobytes().decode("utf-32-le").encode()
    return pa.Array.from_buffers(pa.string(), len(codes), [None, pa.py_buffer(ends), pa.py_buffer(text)])


def _gram_counts(words: dict[int, Counter]) -> pa.RecordBatch:
    """gram, n0 and n1 of the counted words of each class."""
    codes, ordinary, toxic = [], [], []
    for label, counted in words.items():
        if counted:
            grams, sizes, _ = _gram_codes(list(counted))
            n = np.repeat(np.fromiter(counted.values(), np.int64, len(counted)), sizes)
            codes.append(grams)
            ordinary.append(n * (label == 0))
            toxic.append(n * (label == 1))
    grams = np.concatenate(codes)
    _, first, place = np.unique(_keys(grams), return_index=True, return_inverse=True)
    n0, n1 = (np.bincount(place, np.concatenate(n)).astype(np.int64) for n in (ordinary, toxic))
    return pa.RecordBatch.from_arrays(
        [_strings(grams[first]), pa.array(n0), pa.array(n1)], ["gram", "n0", "n1"])


def count_grams(docs: DataFrame, labels: Labels) -> DataFrame:
    """gram, n0 and n1 for all grams of ``docs`` (doc_id, text).

    n0 and n1 count the grams of ordinary and toxic documents; a gram seen only in
    documents without a label has zeros.  Texts stay where they are: the labels, sorted
    arrays of bounded size, travel to them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        words: dict[int, Counter] = {-1: Counter(), 0: Counter(), 1: Counter()}
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                for text, toxic in zip(part["text"].to_pylist(), known.of(part["doc_id"]).tolist()):
                    words[toxic].update(split_words(text))
                if sum(map(len, words.values())) > WORDS_COUNTED:
                    yield _gram_counts(words)
                    words = {c: Counter() for c in words}
        if any(words.values()):
            yield _gram_counts(words)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "gram string, n0 long, n1 long").groupBy("gram").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def _backoff(grams: DataFrame) -> DataFrame:
    """gram and p for every gram one character shorter: the shared Kneser-Ney distribution."""
    levels = [grams.select("gram")]
    for size in range(ORDER - 1, 0, -1):
        # How many different characters stand before each shorter gram.
        levels.append(stored(levels[-1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(
            F.count(F.lit(1)).alias("n")), f"continuations-{size}"))
    lower = None
    for size, level in enumerate(reversed(levels[1:]), 1):
        context = F.substring("gram", 1, size - 1)
        totals = level.groupBy(context.alias("_context")).agg(
            F.sum("n").alias("_n"), F.count(F.lit(1)).alias("_kinds"))
        found = level.withColumn("_context", context).join(totals, "_context")
        if lower is None:
            found = found.withColumn("_p", F.lit(UNSEEN))
        else:
            found = found.join(lower.select(F.col("gram").alias("_short"), F.col("p").alias("_p")),
                               F.substring("gram", 2, size) == F.col("_short"))
        lower = found.select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("_kinds") * F.col("_p"))
                                      / F.col("_n")).alias("p"))
    return lower


@dataclass
class RatioTable:
    """Log ratios (toxic / ordinary) of grams by their hashes, which are sorted."""

    keys: np.ndarray
    ratios: np.ndarray

    def find(self, codes: np.ndarray, missing: float) -> np.ndarray:
        """The ratio of each gram, or ``missing`` where the table does not have it."""
        if not len(self.keys):
            return np.full(len(codes), missing)
        keys = _keys(codes)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ratios[at], missing)


@dataclass
class RatioTables:
    """Ratios of grams, and of contexts for unseen grams."""

    grams: RatioTable
    contexts: RatioTable

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(sum of log ratios, characters) of each word."""
        if not words:
            return np.zeros(0), np.zeros(0)
        grams, counts, first = _gram_codes(words)
        ratio = self.grams.find(grams, np.nan)
        unseen = np.isnan(ratio)
        ratio[unseen] = self.contexts.find(grams[unseen, :-1], 0.0)
        return np.add.reduceat(ratio.astype(np.float64), first), counts.astype(np.float64)


def train_ratios(docs: DataFrame, labels: Labels) -> RatioTables:
    """The model from all ``docs`` (doc_id, text) and the ``labels`` of some."""
    grams = stored(count_grams(docs, labels), "character-grams")
    seen = grams.where(F.col("n0") + F.col("n1") > 0).withColumn(
        "_context", F.substring("gram", 1, ORDER - 1))
    contexts = stored(seen.groupBy("_context").agg(*[
        x for c in (0, 1) for x in (F.sum(f"n{c}").alias(f"t{c}"),
                                    F.count(F.when(F.col(f"n{c}") > 0, 1)).alias(f"k{c}"))
    ]).select("_context", "t0", "t1", *[
        F.when(F.col(f"t{c}") > 0, DISCOUNT * F.col(f"k{c}") / F.col(f"t{c}")).otherwise(1.0)
        .alias(f"b{c}") for c in (0, 1)]), "gram-contexts")
    shared = _backoff(grams).withColumnRenamed("gram", "_short")

    def p(c: int) -> Column:
        own = F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0.0)) / F.greatest(f"t{c}", F.lit(1))
        return own + F.col(f"b{c}") * F.col("p")

    ratios = (seen.join(contexts, "_context")
              .join(shared, F.substring("gram", 2, ORDER - 1) == F.col("_short"))
              .select("gram", F.log(p(1) / p(0)).alias("ratio")))
    return RatioTables(
        _table(ratios, ORDER),
        _table(contexts.select(F.col("_context").alias("gram"), F.log(F.col("b1") / F.col("b0"))
                               .alias("ratio")), ORDER - 1))


def _table(ratios: DataFrame, size: int) -> RatioTable:
    """``ratios`` (gram, ratio) as a table; each gram of ``size`` characters is there once."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": _keys(_codes(batch["gram"], size)), "ratio": batch["ratio"]})

    rows = ratios.mapInPandas(place, "key long, ratio float").toArrow()
    keys, found = rows["key"].to_numpy(), rows["ratio"].to_numpy()
    order = np.argsort(keys)
    return RatioTable(keys[order], found[order])


def passage_ratio(spark: SparkSession, tables: RatioTables) -> Callable[[Column], Column]:
    """A column function: the largest log ratio per character of any passage of a text.

    Texts shorter than a passage are one passage; texts without words give 0.
    """
    shared = spark.sparkContext.broadcast((tables.grams, tables.contexts))

    @F.pandas_udf("double")
    def ratio(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = RatioTables(*shared.value)
        memory = WordMemory(WORDS_HELD)
        sums = sizes = np.zeros(0)
        for batch in texts:
            out = np.zeros(len(batch))
            for at in range(0, len(batch), 256):
                if (kept := memory.trim()) is not None:
                    sums, sizes = sums[kept], sizes[kept]
                part = [split_words(t) for t in batch.iloc[at:at + 256]]
                ends = np.cumsum([len(words) for words in part])
                places, new = memory.look_up(chain.from_iterable(part), ends[-1])
                learnt = model.words(new)
                sums, sizes = np.append(sums, learnt[0]), np.append(sizes, learnt[1])
                for i, ids in enumerate(np.split(places, ends[:-1]), at):
                    if len(ids):
                        n = min(PASSAGE, len(ids))
                        s, c = (np.cumsum(np.append(0.0, x[ids])) for x in (sums, sizes))
                        out[i] = ((s[n:] - s[:-n]) / (c[n:] - c[:-n])).max()
            yield pd.Series(out)

    return ratio


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """(slope, offset) of P(y = 1 | x), by Newton steps on slightly softened labels.

    Softening keeps the slope finite when a threshold separates the classes.
    """
    ones = y.sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (len(y) - ones + 2))
    design = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(2)

    def loss(b: np.ndarray) -> float:
        z = design @ b
        return float((np.logaddexp(0, z) - target * z).sum())

    step = np.ones(2)
    while np.abs(step).max() > 1e-6:
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (target - p))
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-6:
            step = step / 2
        beta = beta + step
    return float(beta[0]), float(beta[1])


def toxicity_score(docs: DataFrame, labels: DataFrame, curve_rows: int = CURVE_ROWS,
                   training_rows: int = TRAINING_ROWS) -> Callable[[Column], Column]:
    """Learn from ``labels`` (doc_id, toxic) and return a column function: score of a text.

    ``docs`` supplies the texts of the labelled rows and the shared counts of all rows.
    A quarter of the labels, about ``curve_rows`` at most, fits the logistic curve; all
    others, about ``training_rows`` at most, go into the class counts.  Missing labels and
    ids are ignored.  Without labels of both kinds in both parts every text scores 0.
    """
    spark = docs.sparkSession
    usable = stored(labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
                    .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                    .agg(F.max("toxic").cast("int").alias("_toxic")), "labels")
    known = max(usable.count(), 1)

    def drawn(rows: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < int(
            min(1.0, rows / known) * (1 << 20))

    for_curve = drawn(min(curve_rows, -(-known // 4)), 1)
    marks = usable.select(F.col("doc_id").alias("_labelled"), "_toxic", for_curve.alias("_curve"))
    learnt = usable.where(~for_curve & drawn(training_rows, 2)).orderBy("doc_id").toArrow()
    tables = train_ratios(docs, Labels(learnt["doc_id"].to_numpy(),
                                       learnt["_toxic"].to_numpy().astype(np.int8)))
    ratio = passage_ratio(spark, tables)
    texts = docs.select("doc_id", "text")
    of_label = F.col("doc_id") == F.col("_labelled")
    held = texts.join(F.broadcast(marks.where("_curve")), of_label).select(
        ratio("text").alias("x"), F.col("_toxic").alias("y")).toPandas()
    if held["y"].nunique() < 2:
        return lambda text: F.lit(0.0)
    slope, offset = fit_logistic(held["x"].to_numpy(), held["y"].to_numpy())
    return lambda text: 1 / (1 + F.exp(-(slope * ratio(text) + offset)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every stored document; a third of the ids is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")

    def held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))

    score = toxicity_score(docs, labels.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score(F.col("text")).alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
