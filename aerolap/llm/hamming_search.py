"""Exact top-k search over binary codes by incremental multi-index hashing.

A vector's code is the signs of its values.  Codes are cut into 16-bit segments, and each
segment has a table from value to rows.  If two codes differ in d bits, some segment
differs in at most d / segments bits.  So a search looks up each query segment with
radius 0, then 1, 2, ... and stops once the k-th smallest verified distance is one that
the finished radii cover: nothing closer, and no tie, can be missing.

Tasks index blocks of stored codes.  Queries travel to the blocks in packs; each block
returns its own k nearest rows per query, and the best k of those are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap.llm.common import read_table
from aerolap.session import stored

K = 10
#: Codes in one block's index, and queries in one pack.
BLOCK_ROWS = 1 << 20
PACK_ROWS = 1 << 12
SEGMENT_BITS = 16

_POPCOUNT = np.array([bin(v).count("1") for v in range(1 << SEGMENT_BITS)], dtype=np.uint8)
#: All segment masks by number of bits, and where each radius starts.
_MASKS = np.argsort(_POPCOUNT, kind="stable").astype(np.uint16)
_RADIUS = np.searchsorted(_POPCOUNT[_MASKS], np.arange(SEGMENT_BITS + 2))


def sign_codes(vectors: list) -> np.ndarray:
    """One row of 16-bit segments per vector; a set bit is a positive value."""
    bits = np.array([np.asarray(v, dtype=np.float64) > 0 for v in vectors])
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SEGMENT_BITS)))
    return np.packbits(bits, axis=1).view(np.uint16)


class SegmentIndex:
    """The segment tables of one block of codes."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        values = np.arange((1 << SEGMENT_BITS) + 1)
        self.starts = [np.searchsorted(codes[self.rows[:, s], s], values)
                       for s in range(codes.shape[1])]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of the k nearest codes, ties by id."""
        segments = len(query)
        found = np.empty(0, dtype=np.int64)
        seen = np.zeros(len(self.ids), dtype=bool)
        distance = np.empty(0, dtype=np.int64)
        for radius in range(SEGMENT_BITS + 1):
            masks = _MASKS[_RADIUS[radius]:_RADIUS[radius + 1]]
            for s in range(segments):
                values = (query[s] ^ masks).astype(np.int64)
                first, last = self.starts[s][values], self.starts[s][values + 1]
                n = last - first
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                rows = self.rows[at, s]
                rows = rows[~seen[rows]]
                seen[rows] = True
                found = np.concatenate([found, rows])
                distance = np.concatenate(
                    [distance, _POPCOUNT[self.codes[rows] ^ query].sum(axis=1, dtype=np.int64)])
            covered = segments * (radius + 1) - 1
            if len(found) == len(self.ids) or (
                    len(found) >= k and np.partition(distance, k - 1)[k - 1] <= covered):
                break
        best = np.lexsort((self.ids[found], distance))[:k]
        return self.ids[found[best]], distance[best]


def _packs(vectors: DataFrame, rows: int) -> DataFrame:
    """Codes and ids of ``vectors`` packed into binary rows of at most ``rows`` codes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, codes = [], []

        def flush() -> pd.DataFrame:
            return pd.DataFrame({"ids": [np.concatenate(ids).tobytes()],
                                 "codes": [np.concatenate(codes).tobytes()]})

        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                if ids and sum(map(len, ids)) + len(part) > rows:
                    yield flush()
                    ids, codes = [], []
                ids.append(part["vec_id"].to_numpy(dtype=np.int64))
                codes.append(sign_codes(list(part["embedding"])))
        if ids:
            yield flush()

    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
                           & ~F.exists("embedding", lambda x: x.isNull()))
    return usable.select("vec_id", "embedding").mapInPandas(pack, "ids binary, codes binary")


def search(queries: DataFrame, vectors: DataFrame, k: int = K, block_rows: int = BLOCK_ROWS,
           pack_rows: int = PACK_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each query: query_id, rank, vec_id, distance.

    Both tables have vec_id and embedding, all of one length.  Ties go to the smaller
    vec_id; a stored row that is the query itself counts like any other.  Rows without an
    id or a whole vector have no code and are left out.  Repeated queries are answered
    once for each distinct id and code.  An empty table gives an empty result.
    """
    blocks = _packs(vectors, block_rows).withColumn("_block", F.monotonically_increasing_id())
    blocks = stored(blocks, "code-blocks")
    # The signs stand for the code, and NaN is not positive.
    asked_once = queries.select("vec_id", F.transform(
        F.col("embedding").cast("array<double>"), lambda x: (x > 0) & ~F.isnan(x))
        .alias("embedding")).distinct()
    packs = _packs(asked_once, pack_rows).withColumnsRenamed(
        {"ids": "query_ids", "codes": "query_codes"})
    packs = stored(packs.withColumn("pack", F.monotonically_increasing_id()), "query-packs")
    # One short list of block numbers: a block stands for up to a million rows.
    numbers = [r[0] for r in blocks.select("_block").collect()]
    sent = packs.withColumn("_to", F.explode(F.array(*map(F.lit, numbers)).cast("array<long>")))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, index = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, dtype=np.int64)
                if row.block != number:
                    codes = np.frombuffer(row.codes, dtype=np.uint16).reshape(len(ids), -1)
                    number, index = row.block, SegmentIndex(ids, codes)
                asked = np.frombuffer(row.query_ids, dtype=np.int64)
                codes = np.frombuffer(row.query_codes, dtype=np.uint16).reshape(len(asked), -1)
                found = [index.nearest(code, k) for code in codes]
                sizes = [len(f[0]) for f in found]
                yield pd.DataFrame({
                    "pack": row.pack, "place": np.repeat(np.arange(len(asked)), sizes),
                    "query_id": np.repeat(asked, sizes),
                    "vec_id": np.concatenate([f[0] for f in found]),
                    "distance": np.concatenate([f[1] for f in found])})

    pairs = sent.join(blocks, F.col("_to") == F.col("_block")).select(
        F.col("_block").alias("block"), "ids", "codes", "pack", "query_ids", "query_codes")
    near = pairs.mapInPandas(
        answer, "pack long, place long, query_id long, vec_id long, distance long")
    # One id can ask with several codes; its place in a pack tells them apart.
    order = Window.partitionBy("pack", "place").orderBy("distance", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The nearest stored embeddings of every ``every``-th one, against all of them."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return search(vectors.where(F.col("vec_id") % every == 0), vectors)
