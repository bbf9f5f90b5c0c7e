"""Token ids in compressed files: static range asymmetric numeral systems (rANS).

Documents are tokenized, ordered by id and written as frames of whole documents.  A frame
is cut into many short blocks that share one frequency table, counted over all tokens of
the table.  Blocks are coded independently and side by side, so one numpy step codes a
token of every block at once.  Each block stores its final state, where its words start
(its checkpoint) and a CRC-32 of its ids; any block can be decoded alone, and damage shows.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap.llm.common import WordIds, in_a_row, read_table
from aerolap.session import scratch_path, stored

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Ids on their way into the file.
PACKED = "<u2"
#: Tokens in a frame before it is closed, and tokens in a block.
FRAME_TOKENS = 1 << 20
BLOCK_TOKENS = 1 << 9
#: Frequencies add up to 2^SCALE; states stay in [2^31, 2^63) and shed 32 bits at a time.
SCALE = 22
_LOW = np.uint64(1 << 31)


class WordEncoder:
    """Ids of whole UTF-8 texts, encoded word by word.

    The tokenizer lower-cases, drops white space and never joins what it separates, so the
    ids of a text are those of its lower-cased words in turn.  A mark after an ASCII letter
    or digit at a word's end is a word of its own to the tokenizer, and so it is here:
    fewer words differ.
    """

    _LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
    _LAST_MARK = re.compile(rb"[.,;:!?](?<=[a-z0-9].)(?=[ \n])")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        if max(vocabulary.values()) >= 1 << 16:
            raise ValueError("the tokenizer has more ids than 16 bits hold")
        #: Ids that end a run of letters.
        self.last = np.zeros(1 << 16, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.ids = WordIds(self._encode_words)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """One array of ids per text."""
        return self.ids([self._LAST_MARK.sub(rb" \g<0>", text.translate(self._LOWER)).split()
                         for text in texts])

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` in a row, and how many each has.

        Words of letters only are encoded as one text; each ends where an id says so.  If
        any id is missing there, every word is encoded by itself.
        """
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        row = np.array(self.tokenizer.encode(
            " ".join(t for t, p in zip(texts, plain) if p), add_special_tokens=False).ids, dtype=np.int32)
        ends = np.flatnonzero(self.last[row]) + 1
        if len(ends) != plain.sum() or len(row) != (ends[-1] if len(ends) else 0):
            plain[:], row, ends = False, row[:0], ends[:0]
        other, other_sizes = in_a_row([e.ids for e in self.tokenizer.encode_batch_fast(
            [t for t, p in zip(texts, plain) if not p], add_special_tokens=False)])
        sizes = np.empty(len(words), dtype=np.int64)
        sizes[plain], sizes[~plain] = np.diff(ends, prepend=0), other_sizes
        from_row = np.repeat(plain, sizes)
        ids = np.empty(len(from_row), dtype=np.int32)
        ids[from_row], ids[~from_row] = row, other
        return ids, sizes


@functools.lru_cache(maxsize=1)
def load_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies near ``counts`` that add up to 2^SCALE, at least 1 for each id that occurs."""
    total = counts.sum()
    freq = np.where(counts > 0, np.maximum(1, counts * float(1 << SCALE) // max(total, 1)), 0)
    freq = freq.astype(np.int64)
    while (over := int(freq.sum()) - (1 << SCALE)) > 0:
        large = np.argsort(-freq, kind="stable")[:over]
        freq[large[freq[large] > 1]] -= 1
    freq[np.argmax(freq)] -= over
    return freq.astype(np.uint64)


class RansCoder:
    """Codes frames of ids with one frequency table."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq
        self.start = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
        self.symbol: np.ndarray | None = None

    def encode(self, ids: np.ndarray) -> bytes:
        """Header (tokens, blocks), then states, word counts and checksums by block, then words."""
        blocks = -(-len(ids) // BLOCK_TOKENS)
        grid = np.full(blocks * BLOCK_TOKENS, int(np.argmax(self.freq)), dtype=np.int64)
        grid[:len(ids)] = ids
        grid = grid.reshape(blocks, BLOCK_TOKENS)
        sums = [zlib.crc32(row.astype("<u4").tobytes()) for row in grid]
        freq, start = self.freq[grid.T], self.start[grid.T]
        limit = freq << np.uint64(63 - SCALE)
        state = np.full(blocks, _LOW)
        words = np.zeros(freq.shape, dtype=np.uint32)
        sent = np.zeros(freq.shape, dtype=bool)
        for t in range(BLOCK_TOKENS - 1, -1, -1):
            full = state >= limit[t]
            words[t], sent[t] = state & np.uint64(0xFFFFFFFF), full
            state = np.where(full, state >> np.uint64(32), state)
            quotient = state // freq[t]
            state = (quotient << np.uint64(SCALE)) + (state - quotient * freq[t]) + start[t]
        return b"".join([struct.pack("<QI", len(ids), blocks), state.astype("<u8").tobytes(),
                         sent.sum(axis=0).astype("<u4").tobytes(),
                         np.array(sums, dtype="<u4").tobytes(),
                         words.T[sent.T].astype("<u4").tobytes()])

    def decode(self, frame: bytes) -> np.ndarray:
        """The ids of a frame; raises ValueError if a block does not match its checksum."""
        if self.symbol is None:
            self.symbol = np.repeat(np.arange(len(self.freq), dtype=np.uint32),
                                    self.freq.astype(np.int64))
        n, blocks = struct.unpack_from("<QI", frame)
        if not blocks:
            return np.empty(0, dtype=np.uint32)
        at = struct.calcsize("<QI")
        state = np.frombuffer(frame, "<u8", blocks, at).astype(np.uint64)
        counts = np.frombuffer(frame, "<u4", blocks, at + 8 * blocks).astype(np.int64)
        sums = np.frombuffer(frame, "<u4", blocks, at + 12 * blocks)
        words = np.append(np.frombuffer(frame, "<u4", offset=at + 16 * blocks), 0).astype(np.uint64)
        next_word = np.cumsum(counts) - counts
        mask = np.uint64((1 << SCALE) - 1)
        out = np.empty((BLOCK_TOKENS, blocks), dtype=np.uint32)
        for t in range(BLOCK_TOKENS):
            slot = state & mask
            ids = self.symbol[slot]
            state = self.freq[ids] * (state >> np.uint64(SCALE)) + slot - self.start[ids]
            low = state < _LOW
            state = np.where(low, (state << np.uint64(32)) | words[next_word], state)
            next_word += low
            out[t] = ids
        if (state != _LOW).any():
            raise ValueError("a block of token ids is damaged")
        grid = np.ascontiguousarray(out.T)
        for row, expected in zip(grid, sums):
            if zlib.crc32(row.astype("<u4").tobytes()) != expected:
                raise ValueError("a block of token ids is damaged")
        return grid.reshape(-1)[:n]


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """doc_id and ids (binary, little-endian unsigned 16-bit) of each document.

    ``end_id`` closes every document; a missing text is an empty one.  Tokenizers with more
    than 65,536 ids are refused.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        end = np.array([end_id], dtype=PACKED)
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                ids = encoder.encode(
                    [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part["text"]])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([np.append(i.astype(PACKED), end).tobytes()
                                               for i in ids], pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary")


def count_tokens(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all of ``tokens``; one number per id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                ids = b"".join(batch["ids"].slice(at, 256).to_pylist())
                counts += np.bincount(np.frombuffer(ids, PACKED), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).toArrow()
    ids = rows["id"].to_numpy()
    counts = np.zeros(int(ids.max()) + 1 if len(ids) else 1, dtype=np.int64)
    counts[ids] = rows["n"].to_numpy()
    return counts


def write_tokens(tokens: DataFrame, target: str, partitions: int | None = None) -> None:
    """Write ``tokens`` (doc_id, ids) to ``target`` in ascending order of doc_id.

    ``target``/frames holds the coded frames with the documents in each, and
    ``target``/table the shared frequency table.  Documents without an id come first,
    equal ids are ordered by their token ids.  A frame holds whole documents, so memory
    follows the longest document, and at least ``FRAME_TOKENS`` tokens otherwise.
    """
    spark = tokens.sparkSession
    freq = frequency_table(count_tokens(tokens))
    spark.createDataFrame([(json.dumps(freq.tolist()),)], "frequencies string").write.parquet(
        f"{target}/table")
    shared = spark.sparkContext.broadcast(freq)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = RansCoder(shared.value), TaskContext.get().partitionId()
        docs, ids, frame, size = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([frame], pa.int32()),
                 pa.array([docs], pa.list_(pa.int64())),
                 pa.array([[len(i) for i in ids]], pa.list_(pa.int64())),
                 pa.array([coder.encode(np.concatenate(ids))], pa.binary())],
                ["part", "frame", "doc_ids", "lengths", "data"])

        for batch in batches:
            for doc, data in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                docs.append(doc)
                ids.append(np.frombuffer(data.as_buffer(), PACKED))
                size += len(ids[-1])
                if size >= FRAME_TOKENS:
                    yield flush()
                    docs, ids, frame, size = [], [], frame + 1, 0
        if docs:
            yield flush()

    (tokens.withColumn("_tie", F.xxhash64("ids")).repartitionByRange(n, "doc_id", "_tie")
     .sortWithinPartitions("doc_id", "_tie").select("doc_id", "ids")
     .mapInArrow(code, "part int, frame int, doc_ids array<long>, lengths array<long>, data binary")
     .write.parquet(f"{target}/frames"))


def read_tokens(spark: SparkSession, target: str) -> DataFrame:
    """doc_id, start and ids (binary, little-endian unsigned 32-bit) of every document in ``target``.

    ``start`` counts the ids of all documents before it.  Frames are decoded in parallel.
    """
    table = spark.read.parquet(f"{target}/table").first()["frequencies"]
    shared = spark.sparkContext.broadcast(np.array(json.loads(table), dtype=np.uint64))
    frames = spark.read.parquet(f"{target}/frames")
    sizes = frames.select("part", "frame", F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("_n"))
    before = Window.orderBy("part", "frame").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "frame", F.coalesce(F.sum("_n").over(before), F.lit(0))
                          .alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(shared.value)
        for batch in batches:
            for at in range(len(batch)):
                docs = batch["doc_ids"][at].values
                lengths = batch["lengths"][at].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = coder.decode(batch["data"][at].as_py()).astype("<u4")
                parts = np.split(ids, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(batch["start"][at].as_py() + ends - lengths),
                     pa.array([p.tobytes() for p in parts], pa.binary())],
                    ["doc_id", "start", "ids"])

    return frames.join(starts, ["part", "frame"]).select(
        "doc_ids", "lengths", "data", "start").mapInArrow(
        decode, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every stored document's ids, read from the token file."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens = stored(tokenize(read_table(spark, data_dir, "documents"), tokenizer), "token-ids")
    target = scratch_path(spark, "token-file")
    write_tokens(tokens, target)
    return read_tokens(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
