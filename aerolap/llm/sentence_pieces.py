"""SentencePiece encoding and decoding with a max-plus parallel scan.

The ids equal those of the model's own byte-pair encoding.  That encoding is the one path
through a text's pieces in which every two neighbours fit: encoded by themselves, they would
stay as they are.  With score 0 for neighbours that fit and minus infinity for all others,
encoding is a best-path problem over (max, +), and such problems can be cut anywhere:

1. a long document is cut into chunks, spread over the cluster;
2. each chunk gives a transfer matrix, which says from which state at its start (the piece
   that reaches over the cut) which state at its end can be reached;
3. the matrices of a document are multiplied (that is associative) and the last state names
   the state at every cut;
4. each chunk then traces its own path between its two states.

Chunks end between words where they can; such a cut has one state, and its matrix is 1 x 1.
Scores are only 0 and minus infinity, so a matrix row is stored as the set of its zeros.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.llm.common import WordIds, in_a_row, read_table
from aerolap.session import stored

MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 15
#: Distinct words, and pairs of pieces, that a Python worker remembers.
WORDS_HELD = 1 << 18
PAIRS_HELD = 1 << 18
#: Distinct words that may stay in memory when a task ends, for the next one.
WORDS_KEPT = 1 << 16
SPACE = "▁"
#: No piece reaches over the end of these.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
_NEVER = 1 << 40
#: The state between two words: nothing reaches over the cut and anything may follow.
FREE = (0, -1)

State = tuple[int, int]  # characters that the last piece reaches over the cut, and the piece


class PieceModel:
    """Pieces of a SentencePiece BPE model and which of them may stand side by side.

    Characters without a piece are coded as bytes; here they are negative numbers.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.text = {i: model.id_to_piece(i) for i in ids
                     if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any("\n" in t or SPACE in t.lstrip(SPACE) for t in self.text.values()):
            raise ValueError("the model has pieces that reach over the end of a word")
        self.rank = {t: -model.get_score(i) for i, t in self.text.items()}
        self.longest = max(map(len, self.text.values()))
        #: By piece: when it is made, and the parts it is made of.
        self.made: dict[int, float] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        whole = {t: i for i, t in self.text.items()}
        self.ids: dict[str, int] = {}
        for piece, text in self.text.items():
            merged, last = self._merge(text)
            if merged == [text]:
                self.ids[text] = piece
                self.made[piece] = self.rank[text] if len(text) > 1 else -1
                if last:
                    self.parts[piece] = (whole[last[0]], whole[last[1]])
        #: By first character: the length of the longest piece.
        self.reach: dict[str, int] = {}
        for text in self.ids:
            self.reach[text[0]] = max(self.reach.get(text[0], 0), len(text))
        self.fit: dict[tuple[int, int], bool] = {}
        self.known = WordIds(lambda words: in_a_row(
            [self.spell(self.trace(w, 0, -1, len(w))) for w in words]), WORDS_HELD)

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Byte-pair encoding of a short text, and the two parts merged last."""
        parts, last = list(text), None
        while True:
            best = min(((self.rank.get(a + b, _NEVER), i)
                        for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(_NEVER, 0))
            if best[0] == _NEVER:
                return parts, last
            i = best[1]
            last = (parts[i], parts[i + 1])
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart when their joined text is encoded."""
        known = self.fit.get((a, b))
        if known is None:
            if len(self.fit) >= PAIRS_HELD:
                self.fit.clear()
            known = self.fit[a, b] = a < 0 or b < 0 or self._stay_apart(a, b)
        return known

    def _stay_apart(self, a: int, b: int) -> bool:
        text = self.text
        if not text[a].strip(SPACE) or not text[b].strip(SPACE):
            return self._merge(text[a] + text[b])[0] == [text[a], text[b]]
        # Undo the merges of both, latest first; a merge across the border must never have
        # come before the next merge of one of the two parts beside it.
        next_a = next_b = _NEVER
        while True:
            across = self.rank.get(text[a] + text[b], _NEVER)
            if across < next_a and across <= next_b and across < _NEVER:
                return False
            if self.made[a] > self.made[b]:
                next_a, a = self.made[a], self.parts[a][1]
            elif b in self.parts:
                next_b, b = self.made[b], self.parts[b][0]
            else:
                return True

    def _next(self, text: str, at: int) -> Iterator[tuple[int, int]]:
        """(end, piece) of every piece that starts at ``at``."""
        get = self.ids.get
        first = get(text[at])
        yield at + 1, -1 - ord(text[at]) if first is None else first
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            piece = get(text[at:end])
            if piece is not None:
                yield end, piece

    def trace(self, text: str, start: int, before: int, stop: int, last: int | None = None) -> list[int]:
        """Pieces of the path from ``start`` (after piece ``before``) to ``stop``.

        Tries the longest piece first.  Only one path leads to any place, so a place from
        which no piece goes on is never tried again.  ``last`` is the piece that must end
        the path, where several could.
        """
        get, fit, reach = self.ids.get, self.fit, self.reach
        path, starts, dead = [before], [], set()
        at, end = start, 0
        while at < stop:
            a = path[-1]
            end = end or min(at + reach.get(text[at], 1), stop)
            while end > at:
                b = get(text[at:end])
                if b is None and end == at + 1:
                    b = -1 - ord(text[at])
                if b is not None and end not in dead:
                    ok = a == -1 and not starts or fit.get((a, b))
                    if ok or ok is None and self.fits(a, b):
                        break
                end -= 1
            if end > at:
                path.append(b)
                starts.append(at)
                at, end = end, 0
            elif starts:
                dead.add(at)
                path.pop()
                end, at = at - 1, starts.pop()
                if end == at:
                    end = -1
            else:
                break
        if at < stop or last is not None and path[-1] != last:
            raise ValueError("no path joins these states")
        return path[1:]

    def states(self, text: str, cut: int) -> list[State]:
        """Every state that a path through ``text`` can have at ``cut``."""
        return [(end - cut, piece) for at in range(max(0, cut - self.longest), cut)
                for end, piece in self._next(text, at) if end >= cut]

    def transfer(self, text: str, start: int, stop: int, entries: list[State]) -> dict[State, set[State]]:
        """For each state at ``stop``, the states at ``start`` that lead to it."""
        reached: list[dict[int, set[State]]] = [{} for _ in range(len(text) + 1)]
        for entry in entries:
            reached[start + entry[0]].setdefault(entry[1], set()).add(entry)
        exits: dict[State, set[State]] = {}
        for at in range(start, len(text)):
            here = reached[at]
            if at >= stop:
                for piece, origins in here.items():
                    exits.setdefault((at - stop, piece), set()).update(origins)
                continue
            if here:
                for end, b in self._next(text, at):
                    origins = set().union(*(o for a, o in here.items()
                                            if (at == start and a == -1) or self.fits(a, b)))
                    if origins:
                        reached[end].setdefault(b, set()).update(origins)
        for piece, origins in reached[len(text)].items():
            exits.setdefault((len(text) - stop, piece), set()).update(origins)
        return exits

    def spell(self, pieces: list[int]) -> list[int]:
        """Model ids of pieces; characters without one become bytes."""
        if min(pieces, default=0) >= 0:
            return pieces
        return [i for p in pieces for i in
                ([p] if p >= 0 else [self.bytes[b] for b in chr(-1 - p).encode("utf-8", "replace")])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of runs of whole words (spaces already written as ``SPACE``)."""
        return self.known([_WORDS.findall(text) for text in texts])

    @functools.cached_property
    def _spelled(self) -> np.ndarray:
        """UTF-8 of every id; control pieces are silent."""
        out = np.full(max(*self.text, *self.bytes.values()) + 1, b"", dtype=object)
        for i, text in self.text.items():
            out[i] = text.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            out[i] = bytes([value])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        return b"".join(self._spelled[ids]).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def load_model(path: str) -> PieceModel:
    """One model for all tasks of a Python worker."""
    return PieceModel(path)


def marked(text: str | None) -> str:
    """``text`` as the model sees it: a space before it, and spaces as ``SPACE``."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def cut_text(text: str, size: int) -> list[tuple[int, int, bool]]:
    """(start, stop, free) of chunks: after ``size`` characters, or at the last word end before.

    ``free`` tells that the chunk stops between words.
    """
    chunks, start = [], 0
    while start < len(text):
        stop = min(start + size, len(text))
        free = stop == len(text)
        if not free:
            for at in range(stop, start, -1):
                if (text[at] == SPACE != text[at - 1]) or "\n" in (text[at], text[at - 1]):
                    stop, free = at, True
                    break
        chunks.append((start, stop, free))
        start = stop
    return chunks


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))


def _encode_short(docs: DataFrame, model: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = pieces.encode([marked(t) for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(ids)], ["doc_id", "ids"])
        # The worker may go on to other work, which needs the room.
        pieces.known.trim(WORDS_KEPT)

    return docs.mapInArrow(encode, "doc_id long, ids array<int>")


def _chunks(docs: DataFrame, model: str, size: int) -> DataFrame:
    """Chunks of long documents: row, doc_id, part, text, start, stop, open, closes.

    ``text`` reaches over a cut inside a word by one piece on each side; ``open`` and
    ``closes`` tell which ends of the chunk are between words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = load_model(model).longest
        for batch in batches:
            for row, doc, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text"))):
                text, opens = marked(text), True
                for part, (start, stop, free) in enumerate(cut_text(text, size)):
                    low = start if opens else max(0, start - 2 * margin)
                    high = stop if free else min(len(text), stop + margin)
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "doc_id": doc, "part": part, "text": text[low:high],
                        "start": start - low, "stop": stop - low, "opens": opens, "closes": free}],
                        schema=kind)
                    opens = free

    kind = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()),
                      ("text", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
                      ("opens", pa.bool_()), ("closes", pa.bool_())])
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    return stored(rows.select("row", "doc_id", "text").mapInArrow(
        cut, "row long, doc_id long, part int, text string, start int, stop int, opens boolean, "
             "closes boolean").repartition("row", "part"), "text-chunks")


def multiply(first: dict[State, set[State]], second: dict[State, set[State]]) -> dict[State, set[State]]:
    """Transfer matrix of two chunks in a row."""
    product = {exit_: set().union(*(first.get(s, set()) for s in between))
               for exit_, between in second.items()}
    return {exit_: origins for exit_, origins in product.items() if origins}


def states_at_cuts(matrices: list[dict[State, set[State]]]) -> list[State]:
    """The state before each chunk and after the last, for chunks between two free cuts."""
    reached = [{FREE: {FREE}}]
    for matrix in matrices:
        reached.append(multiply(reached[-1], matrix))
    (state,) = [s for s in reached[-1] if s[0] == 0]
    states = [state]
    for matrix, before in zip(reversed(matrices), reversed(reached[:-1])):
        (state,) = [s for s in matrix[state] if s in before]
        states.append(state)
    return states[::-1]


def _cut_states(chunks: DataFrame, model: str) -> DataFrame:
    """row, part, and the states on both sides, for chunks that are cut inside a word."""

    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_model(model)
        for batch in batches:
            for c in batch.itertuples(index=False):
                entries = [FREE] if c.opens else pieces.states(c.text, c.start)
                matrix = pieces.transfer(c.text, c.start, c.stop, entries)
                yield pd.DataFrame({"row": [c.row], "part": [c.part], "closes": [c.closes], "matrix": [
                    [[*exit_, *origin] for exit_, origins in matrix.items() for origin in origins]]})

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        found, held = [], []
        for part, closes, links in zip(parts["part"], parts["closes"], parts["matrix"]):
            matrix: dict[State, set[State]] = {}
            for over, piece, from_over, from_piece in links:
                matrix.setdefault((over, piece), set()).add((from_over, from_piece))
            held.append((part, matrix))
            if closes:
                states = states_at_cuts([m for _, m in held])
                found += [(p, *a, *b) for (p, _), a, b in zip(held, states, states[1:])]
                held = []
        out = pd.DataFrame(found, columns=["part", "from_over", "from_piece", "to_over", "to_piece"])
        return out.assign(row=parts["row"].iloc[0])

    return (chunks.where("not (opens and closes)")
            .mapInPandas(transfer, "row long, part int, closes boolean, matrix array<array<int>>")
            .groupBy("row").applyInPandas(
        solve, "row long, part int, from_over int, from_piece int, to_over int, to_piece int"))


def encode_documents(docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """doc_id and ids (array<int>) of every document, as the SentencePiece ``model`` gives them.

    Missing and empty texts have no ids.  Documents longer than ``chunk_chars`` are encoded
    in chunks by many tasks; the result does not depend on where they are cut.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    chunks = _chunks(docs.where(long), model, chunk_chars)
    states = _cut_states(chunks, model)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in (b.slice(at, 16) for b in batches for at in range(0, len(b), 16)):
            ids = []
            for c in batch.to_pylist():
                if c["from_over"] is None:
                    ids += pieces.encode([c["text"]])
                    continue
                path = pieces.trace(c["text"], c["start"] + c["from_over"], c["from_piece"],
                                    c["stop"] + c["to_over"], c["to_piece"])
                ids.append(np.array(pieces.spell(path), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["part"], _lists(ids)],
                ["row", "doc_id", "part", "ids"])

    traced = chunks.join(states, ["row", "part"], "left").select(
        "row", "doc_id", "part", "text", "start", "stop", "from_over", "from_piece", "to_over",
        "to_piece").mapInArrow(trace, "row long, doc_id long, part int, ids array<int>")
    joined = traced.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("_parts")).select(
        "doc_id", F.flatten("_parts.ids").alias("ids"))
    return _encode_short(docs.where(~long), model).unionByName(joined)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and text of ``encoded`` (doc_id, ids); no ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [pieces.decode(i.values.to_numpy()) if i.is_valid else "" for i in part["ids"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encode_and_restore(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids, and length and CRC-32 of the text decoded from the ids."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    decoded = decode_documents(encode_documents(docs, model), model)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids",
                          F.length("text").alias("n_chars"),
                          F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all stored documents, decoded again."""
    return encode_and_restore(read_table(spark, data_dir, "documents"))
