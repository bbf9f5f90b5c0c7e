"""Phrase collocation mining with Toivonen's sampling.

Phrases are runs of two to five words inside a piece of text between punctuation marks.  All
that occur at least ``min_count`` times in a language are found and counted exactly:

1. One pass over the texts turns words into hashes, which later passes read instead, and
   counts every word.  A sketch adds up neighbouring words; a phrase with a pair that the sketch
   shows to be rare is rare itself and never counted.
2. A sample of the documents proposes phrases, with a lowered threshold.
3. A full pass counts the proposals and their negative border: phrases that were not
   proposed although all their parts were.  Nothing else can be frequent unless a border
   phrase is.
4. While border phrases turn out frequent, the phrases they make possible are counted in a
   further pass.  Phrases have five words at most, so few passes close the search.

Proposals travel to the tasks as a bitmap.  Where unrelated phrases share a bit, a few more
phrases are counted than needed; the result stays exact.  Phrases are told apart by 64-bit
hashes of their words and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap.llm.common import KeyFilter, WordMemory, key_filter, packed_counts, read_table, unpacked_counts
from aerolap.session import stored

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
#: One document in so many proposes phrases.
SAMPLE_ONE_IN = 16
#: Words, and phrases, that a task counts before it passes the counts on.
BUFFER = 1 << 21
WORDS_HELD = 1 << 17
#: Slots of the sketch of pairs, slots per row while it is added up, and the largest count of a slot.
SLOTS = 1 << 24
SLICE = 1 << 14
FULL = (1 << 16) - 1

#: Ends a piece; no byte of UTF-8 text has this value.
_BREAK = b"\xff"
_LOWER = bytes(255 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of phrases, from the keys of their first words and of their last word."""
    mixed = first * _MIX[0] + last
    return (mixed ^ (mixed >> np.uint64(31))) * _MIX[1]


def split_pieces(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case; ``_BREAK`` stands between pieces."""
    return text.translate(_LOWER).replace(_BREAK, b" \xff ").split()


def encode_words(docs: DataFrame) -> DataFrame:
    """The texts as word keys, and how often each word occurs.

    Rows with ``words`` are documents: lang, place (a running number) and the 64-bit keys of
    their words, 0 at the end of each piece.  Rows with a ``key`` count a word: lang, key,
    word, n.  Keys differ between languages.  Rows with a ``slice`` are a task's part of the
    sketch of pairs, in ``counts``.
    """
    kind = pa.schema([("lang", pa.string()), ("place", pa.int64()), ("words", pa.binary()), ("key", pa.int64()),
                      ("word", pa.string()), ("n", pa.int64()), ("slice", pa.int64()), ("counts", pa.binary())])

    def rows_of(count: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [columns[f.name] if f.name in columns else pa.nulls(count, f.type) for f in kind], schema=kind)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, hashes, langs, held, size, place = WordMemory(WORDS_HELD), np.zeros(0, np.uint64), {}, [], 0, 0
        pairs = np.zeros(SLOTS, dtype=np.uint16)

        def counts() -> Iterator[pa.RecordBatch]:
            words = np.array(list(memory.numbers), dtype=object)
            for lang, seed in langs.items():
                numbers = [n for of, n in held if of == lang]
                if numbers:
                    seen, n = np.unique(np.concatenate(numbers), return_counts=True)
                    real = hashes[seen] != 0
                    seen, n = seen[real], n[real]
                    yield rows_of(len(seen), lang=pa.array([lang] * len(seen), pa.string()),
                                  key=pa.array(_joined(hashes[seen], seed).view(np.int64)),
                                  word=pa.array(words[seen], pa.binary()).cast(pa.string()), n=pa.array(n))

        for batch in (b.slice(at, 256) for b in batches for at in range(0, len(b), 256)):
            texts = [split_pieces(t.as_buffer().to_pybytes()) + [_BREAK] for t in batch["text"]]
            ends = np.cumsum([len(t) for t in texts])
            numbers, new = memory.look_up((w for t in texts for w in t), ends[-1])
            hashes = np.append(hashes, np.fromiter(
                (0 if w == _BREAK else xxhash.xxh3_64_intdigest(w) or 1 for w in new), np.uint64, len(new)))
            coded = []
            for lang, part in zip(batch["lang"].to_pylist(), np.split(numbers, ends[:-1])):
                seed = langs.setdefault(lang, np.uint64(xxhash.xxh3_64_intdigest(lang)))
                held.append((lang, part))
                keys = hashes[part]
                coded.append(np.where(keys == 0, keys, _joined(keys, seed)))
            rows, keys = len(coded), np.concatenate(coded)
            slots, n = np.unique(_joined(keys[:-1], keys[1:])[(keys[:-1] != 0) & (keys[1:] != 0)] % np.uint64(SLOTS),
                                 return_counts=True)
            pairs[slots] = np.minimum(pairs[slots] + n, FULL)
            yield rows_of(rows, lang=batch["lang"], place=pa.array(np.arange(place, place + rows)),
                          words=pa.array([k.tobytes() for k in coded], pa.binary()))
            size, place = size + len(numbers), place + rows
            if size > BUFFER:
                yield from counts()
                held, size = [], 0
                if (kept := memory.trim()) is not None:
                    hashes = hashes[kept]
        yield from counts()
        for n, part in enumerate(pairs.reshape(-1, SLICE)):
            if part.any():
                yield rows_of(1, slice=pa.array([n]), counts=pa.array([packed_counts(part)], pa.binary()))

    return docs.where(F.length("text") > 0).select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string")
    ).mapInArrow(encode, "lang string, place long, words binary, key long, word string, n long, "
                         "slice long, counts binary")


@dataclass
class Frequent:
    """Words that are frequent, and pairs of words that may be."""

    words: KeyFilter
    pairs: KeyFilter


def likely_pairs(sketch: DataFrame, min_count: int) -> KeyFilter:
    """The pairs that the sketch does not show to be rarer than ``min_count``."""
    least = min(min_count, FULL)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, part in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                # Full slots stay full, so sums never pass 32 bits.
                counts = unpacked_counts(part, np.uint16).astype(np.uint32)
                total[n] = np.minimum(total[n] + counts, FULL) if n in total else counts
        for n, counts in total.items():
            bits = np.packbits(counts >= least, bitorder="little")
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([bits.tobytes()])], ["slice", "bits"])

    found = np.zeros((SLOTS // SLICE, SLICE // 8), dtype=np.uint8)
    for row in sketch.select("slice", "counts").repartition("slice").mapInArrow(
            add, "slice long, bits binary").collect():
        found[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return KeyFilter(found.reshape(-1))


def possible_phrases(words: np.ndarray, frequent: Frequent, known: KeyFilter | None
                     ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and keys of all phrases whose parts are known, for two words, then three, ...

    A phrase is possible where the known phrases one word shorter stand at its first and at
    its second word.  Without ``known`` every phrase of frequent words and likely pairs is.
    """
    at = np.flatnonzero(frequent.words.has(words) & (words != 0))
    keys = words[at]
    for size in range(2, LONGEST + 1):
        follows = np.flatnonzero(at[1:] == at[:-1] + 1)
        at = at[follows]
        keys = _joined(keys[follows], words[at + (size - 1)])
        if size == 2:
            likely = frequent.pairs.has(keys)
            at, keys = at[likely], keys[likely]
        yield at, keys
        if known:
            found = known.has(keys)
            at, keys = at[found], keys[found]


def _flat_words(column: pa.Array) -> np.ndarray:
    """The word keys of all documents of a batch in a row."""
    start, stop = column.offset, column.offset + len(column)
    ends = np.frombuffer(column.buffers()[1], np.int32)[[start, stop]]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[1]].view(np.uint64)


def count_phrases(coded: DataFrame, frequent: Frequent, known: KeyFilter | None = None,
                  counted: KeyFilter | None = None) -> DataFrame:
    """key and n of every possible phrase, except those that ``counted`` made possible."""
    shared = coded.sparkSession.sparkContext.broadcast((frequent, known, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known, proposed, before = shared.value
        held, size = [], 0

        def counts() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate(held)
            held.clear()
            keys.sort()
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            n = np.diff(np.append(first, len(keys)))
            for at in range(0, len(first), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first[part]].view(np.int64)), pa.array(n[part])], ["key", "n"])

        for batch in (b.slice(at, 256) for b in batches for at in range(0, len(b), 256)):
            words = _flat_words(batch["words"])
            found = list(possible_phrases(words, words_known, proposed))
            if before:
                found = [(at, keys[~np.isin(at, old, assume_unique=True)]) for (at, keys), (old, _) in
                         zip(found, possible_phrases(words, words_known, before))]
            held += [keys for _, keys in found]
            size += sum(len(keys) for _, keys in found)
            if size > BUFFER:
                yield from counts()
                size = 0
        if size:
            yield from counts()

    return coded.select("words").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def frequent_phrases(coded: DataFrame, frequent: Frequent, min_count: int) -> DataFrame:
    """key and n of all phrases that occur ``min_count`` times."""
    lowered = max(2, min_count // (2 * SAMPLE_ONE_IN))
    sample = coded.where(F.col("place") % SAMPLE_ONE_IN == 0)
    proposed = stored(count_phrases(sample, frequent).where(F.col("n") >= lowered).select("key"), "proposed")
    found, known, counted = None, key_filter(proposed), None
    while True:
        new = stored(count_phrases(coded, frequent, known, counted).where(F.col("n") >= min_count), "phrases")
        found = new if found is None else found.unionByName(new)
        # Frequent phrases that nobody proposed: more may build on them.
        missed = stored(new.join(proposed, "key", "left_anti").select("key"), "border-failures")
        if missed.isEmpty():
            return found
        proposed = proposed.unionByName(missed)
        counted, known = known, key_filter(proposed)
        # What was possible before stays possible, so that it is not counted again later.
        known.bits |= np.tile(counted.bits, len(known.bits) // len(counted.bits))


def _part_keys(words: np.ndarray, start: int, size: int) -> np.ndarray:
    """Keys of the parts of phrases, given one row of word keys each."""
    keys = words[:, start]
    for i in range(start + 1, start + size):
        keys = _joined(keys, words[:, i])
    return keys


def phrase_parts(coded: DataFrame, phrases: DataFrame, frequent: Frequent) -> DataFrame:
    """key, size, start, part_size and part: every run of words inside each of ``phrases``."""
    def spelled(texts: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
        """key and words of those ``wanted`` phrases that occur in ``texts``."""
        shared = texts.sparkSession.sparkContext.broadcast((frequent, key_filter(known), key_filter(wanted)))

        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words_known, parts_known, asked = shared.value
            seen = np.zeros(0, dtype=np.uint64)
            for batch in (b.slice(at, 4096) for b in batches for at in range(0, len(b), 4096)):
                words = _flat_words(batch["words"])
                for size, (at, keys) in enumerate(possible_phrases(words, words_known, parts_known), 2):
                    keys, first = np.unique(keys, return_index=True)
                    new = asked.has(keys) & ~np.isin(keys, seen, assume_unique=True)
                    if new.any():
                        seen = np.concatenate([seen, keys[new]])[-BUFFER:]
                        runs = words[at[first[new]][:, None] + np.arange(size)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys[new].view(np.int64)), pa.array(list(runs.view(np.int64)))],
                            ["key", "words"])

        return stored(texts.select("words").mapInArrow(spell, "key long, words array<long>").join(
            wanted, "key", "left_semi").dropDuplicates(["key"]), name)

    # The sample spells almost all of them, each a few times; the other texts only the rest.
    known = phrases.select("key")
    often = spelled(coded.where(F.col("place") % SAMPLE_ONE_IN == 0), known, "spelled-phrases")
    rest = stored(known.join(often, "key", "left_anti"), "unspelled-phrases")
    all_spelled = often if rest.isEmpty() else often.unionByName(spelled(coded, rest, "other-phrases"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["words"].map(len)):
                words = np.stack(rows["words"].to_numpy()).view(np.uint64)
                for part in range(1, size):
                    for start in range(size - part + 1):
                        yield pd.DataFrame({"key": rows["key"], "size": size, "start": start, "part_size": part,
                                            "part": _part_keys(words, start, part).view(np.int64)})

    return all_spelled.mapInPandas(cut, "key long, size int, start int, part_size int, part long")


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP,
                      within_percent: int = 100) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is the phrase's count, ``n`` all words of the language.  A cut after any word gives
    the counts ``l`` and ``r`` of both sides and floor(1000 * a * n / (l * r)); the lowest
    counts.  Phrases inside a longer one with at least ``within_percent`` percent of their
    count are left out.  Order: score, then ``a``, then the phrase's bytes.

    Missing texts are empty, a missing language is ``und``.  Repeated rows count each time,
    ids and other columns are not read, and an empty table gives an empty result.
    """
    coded = stored(encode_words(docs.select("lang", "text")), "coded-words")
    counts = stored(coded.where(F.col("key").isNotNull()).groupBy("lang", "key").agg(
        F.first("word").alias("word"), F.sum("n").alias("n")), "word-counts")
    texts = coded.where(F.col("words").isNotNull())
    words = counts.where(F.col("n") >= min_count)
    frequent = Frequent(key_filter(words), likely_pairs(coded.where(F.col("slice").isNotNull()), min_count))
    phrases = frequent_phrases(texts, frequent, min_count)
    parts = stored(phrase_parts(texts, phrases, frequent), "phrase-parts")

    known = phrases.select(F.col("key").alias("part"), F.lit(None).cast("string").alias("lang"),
                           F.lit(None).cast("string").alias("word"), F.col("n").alias("times")).unionByName(
        words.select(F.col("key").alias("part"), "lang", "word", F.col("n").alias("times")))
    described = parts.join(known, "part").groupBy("key", "size").agg(
        F.max("lang").alias("lang"),
        F.array_sort(F.collect_list(F.struct("part_size", "start", "word", "times"))).alias("parts"))
    longer = parts.where("part_size > 1").join(phrases, "key").groupBy(F.col("part").alias("key")).agg(
        F.max("n").alias("_longer"))
    total = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    kept = (phrases.withColumnRenamed("n", "a").join(longer, "key", "left")
            .where(F.col("_longer").isNull() | (100 * F.col("_longer") < within_percent * F.col("a")))
            .join(described, "key").join(total, "lang"))

    def times(size: str, start: str) -> str:
        return f"filter(parts, p -> p.part_size = {size} and p.start = {start})[0].times"

    cuts = kept.withColumn("cuts", F.expr(
        f"transform(sequence(1, size - 1), k -> struct(k, {times('k', '0')} as l, {times('size - k', 'k')} as r))"))
    big = "cast({} as decimal(19, 0))".format
    lowest = cuts.withColumn("_low", F.expr(
        f"array_min(transform(cuts, c -> struct({big('1000 * a')} * {big('n')} div ({big('c.l')} * {big('c.r')}) "
        "as score, c.k as k, c.l as l, c.r as r)))"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.select(
        "lang", F.expr("array_join(transform(filter(parts, p -> p.part_size = 1), p -> p.word), ' ')")
        .alias("phrase"), "a", F.col("_low.l").alias("l"), F.col("_low.r").alias("r"), "n",
        F.col("_low.score").alias("score")).withColumn("rank", F.row_number().over(best).cast("long")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of all stored documents, by language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
