"""Helpers shared by the text operators."""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

#: A run of characters between white space (space, tab, line breaks, form feeds).
WORD = r"[^\x20\x09-\x0D]+"


#: Largest bitmap of a key filter, in bits.
MOST_BITS = 1 << 28


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def running_total(df: DataFrame, keys: list[str], bucket: str, order: list[Column],
                  value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` up to and including each row.

    Rows run by ``bucket`` and within a bucket by ``order``; ``keys`` (possibly none)
    start separate sums.  Buckets must follow the order.  Only one row per bucket
    passes through a common window, so no key has to fit in one task.
    """
    per = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_in_bucket"))
    before = per.withColumn(
        "_before",
        F.coalesce(F.sum("_in_bucket").over(
            Window.partitionBy(*keys).orderBy(bucket)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_in_bucket")
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    left = df.withColumn("_within", F.sum(value).over(within))
    match = [left[k].eqNullSafe(before[k]) for k in [*keys, bucket]]
    joined = left.join(before, match)
    return joined.select(*[left[c] for c in df.columns],
                         (F.col("_before") + F.col("_within")).alias(name))


@dataclass
class KeyFilter:
    """Which keys may belong to a set; never wrong about those that do."""

    bits: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys % np.uint64(len(self.bits) * 8)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame) -> KeyFilter:
    """A bitmap of the column ``key``: 16 bits or more per key up to ``MOST_BITS`` in all."""
    bits = 1 << 16
    while bits < min(16 * keys.count(), MOST_BITS):
        bits *= 2
    set_bytes = keys.groupBy(F.shiftright(F.col("key").bitwiseAND(F.lit(bits - 1)), 3).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1, int((key & {bits - 1}L) & 7))")).cast("int").alias("value")).toArrow()
    found = np.zeros(bits // 8, dtype=np.uint8)
    found[set_bytes["at"].to_numpy()] = set_bytes["value"].to_numpy()
    return KeyFilter(found)


def packed_counts(counts: np.ndarray) -> bytes:
    """Mostly small counts in few bytes: their lowest bytes stand together, then the next ones."""
    packer = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return packer.compress(counts.view(np.uint8).reshape(len(counts), -1).T.tobytes()) + packer.flush()


def unpacked_counts(data: bytes, kind: type) -> np.ndarray:
    """The counts of type ``kind`` that ``packed_counts`` packed."""
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


class _Numbers(dict):
    """Numbers given to keys as they appear; ``new`` lists the keys not seen before."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, word):
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordMemory:
    """Words numbered as they appear, in bounded memory.

    When more than ``held`` words are known, ``trim`` forgets those that came up in one
    call only.  What a caller keeps per word it gathers by the numbers that ``trim`` returns.
    """

    def __init__(self, held: int):
        self.held = held
        self.numbers = _Numbers()
        self.again = np.zeros(0, dtype=bool)

    def trim(self, held: int | None = None) -> np.ndarray | None:
        """The old numbers of the words that stay, in their new order; None if all stay.

        ``held`` is a limit for this call only.
        """
        held = self.held if held is None else held
        if len(self.numbers) <= held:
            return None
        # Frequent words appear early, so the first half is the better one to keep.
        kept = np.flatnonzero(self.again)[:held // 2]
        words = list(self.numbers)
        self.numbers = _Numbers()
        self.numbers.update(zip(map(words.__getitem__, kept), range(len(kept))))
        self.again = np.zeros(len(kept), dtype=bool)
        return kept

    def look_up(self, words: Iterable, count: int) -> tuple[np.ndarray, list]:
        """The numbers of ``count`` words, and the words that are new, in order."""
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, count)
        new, self.numbers.new = self.numbers.new, []
        self.again[found[found < known]] = True
        self.again = np.append(self.again, np.zeros(len(new), dtype=bool))
        return found, new


class WordIds:
    """Ids of word lists, through an encoder that sees most distinct words once.

    The ids of known words are kept in flat arrays.  ``encode`` takes a list of words and
    returns all their ids in a row and the number of ids of each word.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]],
                 held: int = 1 << 20):
        self.encode, self.words = encode, WordMemory(held)
        self.ids = np.empty(1 << 16, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _ids_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of numbered words in a row, and where each word's ids end."""
        begins = self.ends[words]
        counts = self.ends[words + 1] - begins
        after = np.cumsum(counts)
        total = after[-1] if len(after) else 0
        return self.ids[np.repeat(begins - after + counts, counts) + np.arange(total)], after

    def trim(self, held: int | None = None) -> None:
        """Forget words as ``WordMemory.trim`` does, and their ids."""
        if (kept := self.words.trim(held)) is not None:
            self.ids, after = self._ids_of(kept)
            self.ends = np.append(0, after)

    def __call__(self, texts: list[list]) -> list[np.ndarray]:
        """One array of ids per list of words."""
        self.trim()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        words, new = self.words.look_up(chain.from_iterable(texts), sizes.sum())
        if new:
            self._learn(new)
        ids, after = self._ids_of(words)
        return np.split(ids, np.append(0, after)[np.cumsum(sizes)[:-1]])

    def _learn(self, words: list) -> None:
        ids, sizes = self.encode(words)
        ends = self.ends[-1] + np.cumsum(sizes)
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.empty(max(len(self.ids), 1 << 16), np.int32)])
        self.ids[self.ends[-1]:ends[-1]] = ids
        self.ends = np.concatenate([self.ends, ends])


def in_a_row(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ``lists`` one after the other, and the length of each list."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, sizes.sum()), sizes
