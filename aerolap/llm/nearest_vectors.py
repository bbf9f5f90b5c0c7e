"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are sorted into lists around centres, and a query looks into the lists whose centres
are nearest.  Within a list most candidates are given up early: vectors are stored rotated at
random, in blocks of columns, so the distance over the first columns is an estimate of the
whole distance.  Block by block, a hypothesis test drops the candidates that are farther than
the k-th best so far beyond reasonable doubt.  The rest get their exact inner product.

Distances and inner products order vectors alike once all have one length, so stored vectors
get one more dimension that fills them up to the longest, and queries are scaled to it.

Centres, and the number of lists a query looks into, are fitted on a bounded sample; every
vector is in the index.  A list with many vectors, such as one full of copies, is dealt out to
several groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap.llm.common import read_table
from aerolap.session import stored

K = 20
#: Rows that centres and the number of lists are fitted on, and queries tried on them.
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 400
MOST_LISTS = 4096
#: Share of the sample's true neighbours that the chosen number of lists must hold.
COVERAGE = 0.98
#: Vectors of one list in one group.
GROUP_ROWS = 1 << 15
COLUMNS = 16
#: How many standard errors an estimate must exceed the k-th best distance by.
DOUBT = 2.1


@dataclass
class ListModel:
    """Centres of the lists, the rotation, and how a query is matched to them."""

    rotation: np.ndarray
    centres: np.ndarray
    longest: float
    probes: int

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors filled up to the longest one, and rotated."""
        fill = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, fill]) @ self.rotation

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """Queries scaled to the longest stored vector, and rotated."""
        scale = self.longest / np.sqrt((vectors ** 2).sum(axis=1))
        return np.column_stack([vectors * scale[:, None], np.zeros(len(vectors))]) @ self.rotation

    def lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each vector, nearest first."""
        away = (self.centres ** 2).sum(axis=1) - 2 * rotated @ self.centres.T
        if n == 1:
            return away.argmin(axis=1)[:, None]
        return np.argsort(away, axis=1, kind="stable")[:, :n]


def fit_lists(sample: np.ndarray, rows: int, longest: float, k: int = K, seed: int = 0) -> ListModel:
    """Centres by k-means on ``sample``, and as many probes as ``COVERAGE`` asks for.

    ``rows`` is the number of all vectors; lists grow with its square root.
    """
    rng = np.random.default_rng(seed)
    width = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
    model = ListModel(rotation, np.zeros((0, width)), longest, 1)
    points = np.unique(model.stored(sample), axis=0)
    lists = max(1, min(MOST_LISTS, int(np.sqrt(rows)), len(points) // 8))
    model.centres = points[rng.choice(len(points), lists, replace=False)]
    for _ in range(10):
        nearest = model.lists(points, 1)[:, 0]
        order = np.argsort(nearest, kind="stable")
        held, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(points[order], first, axis=0)
        model.centres[held] = sums / np.diff(np.append(first, len(points)))[:, None]
    tried = sample[rng.choice(len(sample), min(SAMPLE_QUERIES, len(sample)), replace=False)]
    home = model.lists(model.stored(sample), 1)[:, 0]
    best = np.argsort(-(tried @ sample.T), axis=1, kind="stable")[:, :k]
    rank = np.argsort(model.lists(model.asked(tried), lists), axis=1)
    needed = np.sort(np.take_along_axis(rank, home[best], axis=1), axis=None)
    model.probes = int(needed[min(len(needed) - 1, int(COVERAGE * len(needed)))]) + 1
    return model


def scan_list(query: np.ndarray, columns: list[np.ndarray], limit: float) -> np.ndarray:
    """Rows that may be nearer to ``query`` than ``limit`` (a squared distance).

    ``columns`` holds the list's vectors in blocks of columns.
    """
    rows, partial, done, width = np.arange(len(columns[0])), np.zeros(len(columns[0])), 0, len(query)
    for block in columns:
        part = (block if len(rows) == len(block) else block[rows]) - query[done:done + block.shape[1]]
        partial = partial + np.einsum("ij,ij->i", part, part)
        done += block.shape[1]
        doubt = (1 + DOUBT / np.sqrt(done)) ** 2 if done < width else 1 + 1e-6
        near = partial * (width / done) <= limit * doubt + 1e-9
        rows, partial = rows[near], partial[near]
        if not len(rows):
            break
    return rows


def search_list(ids: np.ndarray, vectors: np.ndarray, model: ListModel, asked: np.ndarray,
                asked_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, scores) of the ``k`` best vectors for each query, equal scores by id."""
    rotated = model.stored(vectors)
    slices = [slice(at, at + 1024) for at in range(0, len(ids), 1024)]
    columns = [[np.ascontiguousarray(rotated[s, c:c + COLUMNS]) for c in range(0, rotated.shape[1], COLUMNS)]
               for s in slices]
    found = []
    for query, turned, own in zip(asked, model.asked(asked), asked_ids):
        best, scores, limit = np.empty(0, np.int64), np.empty(0), np.inf
        to_distance = 2 * model.longest / np.sqrt((query ** 2).sum())
        for s, blocks in zip(slices, columns):
            rows = scan_list(turned, blocks, limit) + s.start
            rows = rows[ids[rows] != own]
            if len(rows):
                # Summed row by row, so that equal vectors have equal scores.
                best = np.append(best, rows)
                scores = np.append(scores, (vectors[rows] * query).sum(axis=1))
                order = np.lexsort((ids[best], -scores))[:k]
                best, scores = best[order], scores[order]
                if len(best) == k:
                    limit = 2 * model.longest ** 2 - to_distance * scores[-1]
        found.append((best, scores))
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not missing or zero, and all values finite."""
    return F.coalesce(
        F.exists(vector, lambda x: x != 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def search(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank, vec_id, score (inner product).

    Both tables have vec_id and embedding, all of one length.  Rows with a query's own id are
    no candidates for it; ties go to the smaller vec_id.  Rows without an id and vectors that
    are missing, zero or not finite take no part.  A repeated query is answered once for each
    distinct vector, stored rows that repeat count each time, and without usable vectors the
    result is empty.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")

    def ready(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long"), vector.alias("embedding")).where(
            F.col("vec_id").isNotNull() & usable(F.col("embedding")))

    rows = ready(vectors)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = rows.agg(F.count(F.lit(1)), F.max(length)).first()
    result = "query_id long, ask long, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(1 << 30)) < int(min(1, SAMPLE_ROWS / count) * (1 << 30))
    sample = rows.where(drawn).select("embedding").toArrow()["embedding"].to_pylist()
    model = spark.sparkContext.broadcast(
        fit_lists(np.array(sample or [rows.first()["embedding"]]), count, longest, k))

    def placed(stored_rows: bool):
        def place(batches):
            for batch in batches:
                for at in range(0, len(batch), 1024):
                    part = batch.iloc[at:at + 1024]
                    values = np.stack(part["embedding"].to_numpy())
                    lists = (model.value.lists(model.value.stored(values), 1) if stored_rows
                             else model.value.lists(model.value.asked(values), model.value.probes))
                    yield part.assign(lists=list(lists.astype(np.int32)))
        return place

    index = stored(rows.mapInPandas(placed(True), "vec_id long, embedding array<double>, lists array<int>")
                   .select("vec_id", "embedding", F.col("lists")[0].alias("list")), "vector-lists")
    groups = stored(index.groupBy("list").agg(
        F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("groups")), "list-groups")
    dealt = index.join(groups, "list").select("list", F.pmod(
        F.xxhash64("vec_id", "embedding"), F.col("groups")).cast("int").alias("group"), "vec_id", "embedding")
    asked = stored(ready(queries).distinct().withColumn("ask", F.monotonically_increasing_id()), "vector-queries")
    sent = asked.mapInPandas(
        placed(False), "vec_id long, embedding array<double>, ask long, lists array<int>").select(
        "vec_id", "embedding", "ask", F.explode("lists").alias("list")).join(groups.toDF("list", "of"), "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("of") - 1)).alias("group"), "vec_id", "embedding", "ask")

    def values(table: pa.Table) -> np.ndarray:
        return table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def answer(held: pa.Table, questions: pa.Table) -> pa.Table:
        ids = held["vec_id"].to_numpy()
        own, ask = questions["vec_id"].to_numpy(), questions["ask"].to_numpy()
        found = search_list(ids, values(held), model.value, values(questions), own, k) if len(held) and len(own) else []
        sizes = [len(best) for best, _ in found]
        best, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0))
        return pa.table({"query_id": np.repeat(own[:len(sizes)], sizes), "ask": np.repeat(ask[:len(sizes)], sizes),
                         "vec_id": ids[best], "score": scores})

    near = dealt.groupBy("list", "group").cogroup(sent.groupBy("list", "group")).applyInArrow(answer, result)
    order = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_by_product(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """The nearest stored embeddings of every ``every``-th one, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return search(vectors.where(F.col("vec_id") % every == 0), vectors)
