"""N-gram Jaccard join with set-relation skipping.

A document is the set of its word shingles.  Two documents link when their sets' Jaccard
similarity reaches a threshold, exactly; the result names each document's component.

Index lists.  Each set lists its rarest shingles first, by one frequency sketch of the whole
table.  Similar sets must share a shingle among the first few, so only those are indexed.
Lists are cut into blocks by set size, and a block is never compared with one whose sizes,
or whose shingles' positions, leave too little to share.

Signatures.  A short bitmap of each set bounds how much two sets can share, so most pairs drop
out before any set is fetched.

Set relations.  Equal sets are one set.  Within a list, each set is first compared with one
anchor, the set that shares most entries with others.  Sets similar to the same anchor take
over its answer: they are in one component, and their pairs are skipped.  Only pairs of
different components are compared after that.  A group of near copies costs a comparison
per member, not per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap.llm.common import key_filter, packed_counts, read_table, unpacked_counts
from aerolap.operators.graphs import connected_components
from aerolap.session import stored

#: Slots of the frequency sketch, and slots per row while it is added up.
SLOTS = 1 << 24
SLICE = 1 << 14
#: Sets of one list that a task takes; longer lists are dealt to several tasks.
PART_SETS = 1 << 14
#: Bits of a set's signature.
SIGNATURE = 1 << 11
#: Distinct words, and sets, that a task remembers.
WORDS_HELD = 1 << 19
SETS_HELD = 1 << 18

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _ODD[5]
    x = (x ^ (x >> np.uint64(29))) * _ODD[6]
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Sets of 64-bit hashes of the distinct ``width``-word shingles of UTF-8 texts.

    Words are separated by ASCII white space, A-Z counts as a-z.  A shorter text is one
    shingle; a text without words is the empty set.
    """

    def __init__(self, width: int):
        self.width = width
        self.known: dict[bytes, int] = {}

    def shingles(self, text: bytes) -> np.ndarray:
        """The set, sorted."""
        words = text.translate(_LOWER).split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        if len(self.known) > WORDS_HELD:
            self.known = {}
        known = self.known
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        rows = len(words) - width + 1
        mixed = np.full(rows, width, dtype=np.uint64)
        for i in range(width):
            mixed = _mixed(mixed * _ODD[1] + hashes[i:i + rows])
        return np.unique(mixed)


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def signature(shingles: np.ndarray) -> bytes:
    """A bit for every remainder of the set's shingles by ``SIGNATURE``."""
    bits = np.zeros(SIGNATURE, dtype=bool)
    bits[shingles % np.uint64(SIGNATURE)] = True
    return np.packbits(bits).tobytes()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            yield part, [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part["text"]]


def _is_new(key: int, seen: set[int]) -> bool:
    """Whether ``key`` is not among the remembered ones, which it joins."""
    if key in seen:
        return False
    if len(seen) >= SETS_HELD:
        seen.clear()
    seen.add(key)
    return True


def _distinct_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(set id, set) of the texts; most repeats within the task are left out."""
    shingler, seen = Shingler(width), set()
    for _, texts in _texts(batches):
        for text in texts:
            found = shingler.shingles(text)
            if len(found) and _is_new(key := set_id(found), seen):
                yield key, found


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """The sets of all documents and how common their shingles are, in one pass.

    Rows with a ``key`` are documents: doc_id, key, n (set size), set (its id, null when
    empty) and sign (its signature, unless the task has just seen the set).  Rows with a
    ``slice`` are a task's part of the frequency sketch.
    """
    kind = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("set", pa.int64()),
                      ("sign", pa.binary()), ("slice", pa.int64()), ("counts", pa.binary())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(width), set()
        counts = np.zeros(SLOTS, dtype=np.uint32)
        for part, texts in _texts(batches):
            sizes, ids, signs = [], [], []
            for text in texts:
                found = shingler.shingles(text)
                sizes.append(len(found))
                ids.append(set_id(found) if len(found) else None)
                signs.append(None)
                if len(found) and _is_new(ids[-1], seen):
                    counts[found % np.uint64(SLOTS)] += 1
                    signs[-1] = signature(found)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["key"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(signs, pa.binary()), pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.binary())],
                schema=kind)
        for n, part in enumerate(counts.reshape(-1, SLICE)):
            if part.any():
                yield pa.RecordBatch.from_pylist(
                    [{"slice": n, "counts": packed_counts(part)}], schema=kind)

    return docs.select("doc_id", document_key(docs).alias("key"), "text").mapInArrow(
        describe, "doc_id long, key long, n long, set long, sign binary, slice long, counts binary")


def document_key(docs: DataFrame) -> Column:
    """Identifies a row by id and text where ids are missing or repeated."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def frequency_sketch(parts: DataFrame) -> np.ndarray:
    """How common shingles are, on a log scale, by hash: one byte for each of ``SLOTS``.

    ``parts`` are the slices that ``document_sets`` counted.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, part in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                counts = unpacked_counts(part, np.uint32).astype(np.uint64)
                total[n] = total[n] + counts if n in total else counts
        for n, counts in total.items():
            scaled = np.minimum(255, np.round(np.log2(1.0 + counts) * 8)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array([n]), pa.array([scaled.tobytes()])], ["slice", "counts"])

    totals = parts.select("slice", "counts").repartition("slice").mapInArrow(
        add, "slice long, counts binary")
    sketch = np.zeros((SLOTS // SLICE, SLICE), dtype=np.uint8)
    for row in totals.collect():
        sketch[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return sketch.reshape(-1)


def list_parts(frequencies: np.ndarray) -> np.ndarray:
    """Into how many parts a shingle's list is cut, for each value of the frequency sketch.

    Slots fill up with unrelated shingles as tables grow, so only those far above the mean
    count as long lists.
    """
    sets = np.exp2(np.arange(256) / 8) - 1
    mean = np.bincount(frequencies, minlength=256) @ sets / len(frequencies)
    return np.ceil(sets / max(PART_SETS, 8 * mean)).astype(np.int64).clip(1)


def index_entries(texts: DataFrame, frequencies: np.ndarray, width: int, percent: int) -> DataFrame:
    """shingle, part, set, n and left (entries from here on) for the first shingles of each set.

    ``part`` is 0 where a list is in one part.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequencies, list_parts(frequencies)))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (sketch, parts), held, size = shared.value, [], 0

        def flush() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["shingle", "part", "set", "n", "left"])

        for key, found in _distinct_sets(batches, width):
            n = len(found)
            first = n - -(-percent * n // 100) + 1
            rarest = found[np.argsort(sketch[found % np.uint64(SLOTS)], kind="stable")[:first]]
            cut = parts[sketch[rarest % np.uint64(SLOTS)]]
            held.append((rarest.view(np.int64), np.where(cut > 1, key % cut + 1, 0), np.full(first, key),
                         np.full(first, n), n - np.arange(first)))
            size += first
            if size > 100_000:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return texts.select("text").mapInArrow(entries, "shingle long, part long, set long, n long, left long")


def shared_lists(entries: DataFrame, percent: int) -> DataFrame:
    """The blocks of lists that hold more than one set: shingle, block, set, n, left, shared.

    Sets of similar sizes are in the same or in neighbouring size classes; a block holds
    two neighbouring classes.  All entries move once, to the task of their part of a list, where
    repeated sets and blocks of a single set drop out.  ``shared`` is how many sets that part of
    the block holds.
    """
    of_part = ["shingle", "part"]
    once = entries.repartition(*of_part).groupBy(*of_part, "set").agg(
        F.min("n").alias("n"), F.min("left").alias("left"))
    shared = once.withColumn("_sets", F.count(F.lit(1)).over(Window.partitionBy(*of_part))).where(
        "_sets > 1 OR part > 0")
    size_class = F.floor(F.log("n") / F.lit(math.log(100 / percent) * 1.001))
    blocks = shared.select(*of_part, F.explode(F.array(size_class, size_class + 1)).alias("block"), "set", "n", "left")
    return blocks.withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy(*of_part, "block"))).where(
        "shared > 1 OR part > 0").drop("part")


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    first = sets.select(F.col("set").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("set").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "left", "right").mapInArrow(
        compare, "a long, b long")


def likely_pairs(pairs: DataFrame, signs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures allow the threshold; no pair that reaches it is lost.

    Every bit that only one of two signatures has stands for a shingle that only this set has.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(len(batch), -1)
                           for c in ("left", "right"))
            n, m = (batch[c].to_numpy() for c in ("n", "m"))
            common = np.minimum(n - np.bitwise_count(left & ~right).sum(axis=1, dtype=np.int64),
                                m - np.bitwise_count(right & ~left).sum(axis=1, dtype=np.int64))
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * (n + m - common)))

    first = signs.select(F.col("set").alias("a"), "n", F.col("sign").alias("left"))
    second = signs.select(F.col("set").alias("b"), F.col("n").alias("m"), F.col("sign").alias("right"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "n", "m", "left", "right").mapInArrow(
        compare, "a long, b long")


def _sets_of(docs: DataFrame, described: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """set and shingles (binary, sorted) of all sets in ``pairs``.

    One document stands for each set.  A bitmap picks those documents where they lie, and
    only they are taken apart again; the join removes what the bitmap lets through.
    """
    wanted = stored(described.join(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set")
                    .groupBy("set").agg(F.min("key").alias("key")), "wanted-sets")
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(wanted))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def picked() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(shared.value.has(batch["key"].to_numpy().view(np.uint64))))

        for key, found in _distinct_sets(picked(), width):
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([found.tobytes()])], ["set", "shingles"])

    return docs.select(document_key(docs).alias("key"), "text").mapInArrow(
        find, "set long, shingles binary").join(wanted, "set", "left_semi").dropDuplicates(["set"])


def similar_sets(docs: DataFrame, described: DataFrame, frequencies: np.ndarray, width: int,
                 percent: int) -> DataFrame:
    """(node, root) for every set linked to another, as ``connected_components`` gives it.

    ``described`` are the documents as ``document_sets`` gives them.
    """
    lists = stored(shared_lists(index_entries(docs, frequencies, width, percent), percent), "index-lists")
    signs = stored(described.where(F.col("sign").isNotNull()).join(
        lists.select("set").distinct(), "set").dropDuplicates(["set"]).select("set", "n", "sign"), "signatures")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        likely = stored(likely_pairs(pairs, signs, percent), f"likely-{name}")
        if likely.isEmpty():
            return likely
        # Both sides of a pair read the sets from the one shuffle that makes them distinct.
        return compared(likely, _sets_of(docs, described, likely, width), percent)

    of_list = ["shingle", "block"]
    # The anchor of a list shares most entries with other sets, that of a set is the best
    # anchor of its lists.
    weight = lists.groupBy("set").agg(F.sum("shared").alias("_weight"))
    weighed = lists.join(weight, "set").select(*of_list, "set", F.struct("_weight", "set").alias("_rank"))
    best = weighed.groupBy(*of_list).agg(F.max("_rank").alias("_anchor"))
    anchors = stored(
        weighed.join(best, of_list).groupBy("set").agg(F.max("_anchor").alias("_best"))
        .select(F.col("set").alias("a"), F.col("_best.set").alias("b")).where("a <> b"),
        "anchor-pairs")
    links = stored(linked(anchors, "anchors"), "anchor-links")
    roots = connected_components(links)
    placed = lists.drop("shared").join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "root", F.coalesce("root", "set"))
    mixed = placed.groupBy(*of_list).agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where(
        "_low < _high").select(*of_list)
    open_ = stored(placed.join(mixed, of_list), "open-lists")
    x, y = open_.alias("x"), open_.alias("y")
    enough = (F.least("x.left", "y.left") * (100 + percent)
              >= percent * (F.col("x.n") + F.col("y.n")))
    rest = x.join(y, [F.col(f"x.{c}") == F.col(f"y.{c}") for c in of_list]
                  + [F.col("x.root") < F.col("y.root"), enough]).select(
        F.greatest("x.set", "y.set").alias("a"), F.least("x.set", "y.set").alias("b")).distinct()
    tried = anchors.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    more = linked(rest.join(tried, ["a", "b"], "left_anti"), "others")
    return connected_components(roots.toDF("a", "b").unionByName(more))


def link_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, and its key.

    ``component_id`` is the smallest doc_id that links reach, itself included.  Documents
    link when 100 * common shingles >= ``percent`` * all shingles of both.  Missing and
    empty texts have no shingles and no links.  Missing ids count only where a component
    has no other.  Columns other than doc_id and text are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(document_sets(docs, width), "document-sets")
    described = found.where(F.col("key").isNotNull()).drop("slice", "counts")
    frequencies = frequency_sketch(found.where(F.col("slice").isNotNull()))
    roots = similar_sets(docs, described, frequencies, width, percent)
    first = described.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("doc_id").alias("_first"))
    rooted = stored(first.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "root", F.coalesce("root", "set")), "set-roots")
    least = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    placed = rooted.join(least, "root").select("set", "component_id", "root")
    return described.join(placed, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"), "key", "root")


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    All columns stay.  Of rows that repeat the same id and text, one is kept.  Documents
    without words are all kept.
    """
    linked = stored(link_documents(docs, width, percent), "linked-documents")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    groups = linked.where(F.col("root").isNotNull()).groupBy("root").agg(
        F.min(rank).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    keys = stored(linked.join(groups, "root").groupBy("key").agg(
        F.first(F.col("key") == F.col("_first.key")).alias("_kept"), F.count(F.lit(1)).alias("_rows"))
        .where("not _kept or _rows > 1").withColumnRenamed("key", "_key"), "copied-keys")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), document_key(docs).alias("_key"))
    # Only repeated rows are grouped; all others stay where they are.
    repeated = keyed.join(keys.where("_kept"), "_key").dropDuplicates(["_key"])
    return keyed.join(keys, "_key", "left_anti").select("row.*").unionByName(repeated.select("row.*"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-equal stored documents."""
    return link_documents(read_table(spark, data_dir, "documents")).drop("key", "root")
