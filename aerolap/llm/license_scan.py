"""Licence scans: a generalised suffix automaton over the words of licence notices.

Notices are the passages of the standard licence texts in ``licenses``, so that any part of a
licence is found, and the sentences that name a licence or a Creative Commons variant.
The automaton accepts every run of words that stands in some notice.  Streaming a text
through it gives matching statistics: at each word, the longest run ending there that some
notice contains, and with it every place in the notices where the last few words stand.
Those places grow into matches, one list for each notice.  Matches that follow each other in
the same notice are chained into spans, and a span that covers enough of its notice labels
the document.  Short phrases that name a licence are part of the automaton too, so their
places come out of the same pass.

The notices are few and fixed, so they travel with the task, and each worker builds the
automaton once; texts are never moved.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.llm.common import read_table

#: Phrases that name a licence, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Names under which works are licensed, by label.
NAMES = (
    ("mit", "MIT License"), ("isc", "ISC License"), ("zlib", "zlib License"),
    ("boost", "Boost Software License, Version 1.0"), ("apache", "Apache License, Version 2.0"),
    ("bsd", "BSD License"), ("bsd", "BSD 2-Clause License"), ("bsd", "BSD 3-Clause License"),
    ("gpl", "GNU General Public License, version 2"), ("gpl", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License, version 2.1"),
    ("lgpl", "GNU Lesser General Public License, version 3"),
    ("agpl", "GNU Affero General Public License, version 3"),
    ("gfdl", "GNU Free Documentation License"), ("mpl", "Mozilla Public License, version 2.0"),
    ("epl", "Eclipse Public License"), ("ofl", "SIL Open Font License"),
    ("artistic", "Artistic License"),
)
CC_VARIANTS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported",
               "4.0": "International"}
#: Shorter passages of a licence text, such as headings, do not tell that it is a licence.
MIN_PASSAGE = 11
#: Words that a match needs to count in a chain, words that may lie between two matches,
#: and the share of a notice that a span must cover after those words are taken off.
MIN_MATCH = 4
MAX_GAP = 12
MIN_COVERED = 0.7

#: ASCII letters in lower case and digits; other ASCII separates words, the rest is kept.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 0x20
    for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 ``text``: letters, digits and non-ASCII characters; A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split()


def _passages(text: str) -> Iterator[str]:
    """Paragraphs and list items of a licence text."""
    for passage in re.split(r"\n\s*\n|\n(?=\s*(?:\d+\.|\*|\(?[a-z]\))\s)", text):
        if len(split_words(passage.encode())) >= MIN_PASSAGE:
            yield passage


@cache
def standard_notices() -> tuple[tuple[str, str], ...]:
    """(label, notice) of every standard licence; a notice may stand under several labels."""
    found = [(label, f"under the {name}") for label, name in NAMES]
    found += [("cc0", "CC0 1.0 Universal"),
              ("cc0", "has waived all copyright and related or neighboring rights to this work")]
    for short, name in CC_VARIANTS.items():
        for version, scope in CC_VERSIONS.items():
            found += [(f"cc-{short}", f"Licensed under CC {short} {version}"),
                      (f"cc-{short}", "This work is licensed under a Creative Commons "
                                      f"{name} {version} {scope} License"),
                      (f"cc-{short}", f"Creative Commons {name} {version} {scope} License")]
    for file in sorted(resources.files("aerolap.llm").joinpath("licenses").iterdir(),
                       key=lambda f: f.name):
        label = re.sub(r"-\d.*", "", file.name.removesuffix(".txt"))
        text = file.read_text("utf-8")
        if label != "cc-by-sa":
            found += [(label, p) for p in _passages(text)]
            continue
        # The variants share this text, apart from their names and the passages on sharing alike.
        for short, name in CC_VARIANTS.items():
            found += [(f"cc-{short}", p) for p in _passages(
                          text.replace("Attribution-ShareAlike 4.0", f"{name} 4.0"))
                      if short.endswith("sa") or not re.search("ShareAlike|BY-SA", p)]
    return tuple(found)


@dataclass(slots=True)
class _State:
    length: int = 0
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)


@dataclass(slots=True)
class _Match:
    """Words of a text that stand in a notice, and the best chain that ends with them."""

    last: int
    place: int
    length: int
    first: int = 0
    covered: int = 0


class LicenseAutomaton:
    """Suffix automaton of all notices and phrases, with words as symbols."""

    def __init__(self, notices=None, phrases=PHRASES):
        labels: dict[tuple[bytes, ...], dict[str, None]] = {}
        for label, text in standard_notices() if notices is None else notices:
            labels.setdefault(tuple(split_words(text.encode())), {})[label] = None
        #: By notice: the labels of all licences that contain it.
        self.labels = [list(names) for names in labels.values()]
        self.phrase_labels = list(phrases.values())
        texts = [*labels, *(split_words(p.encode()) for p in phrases)]
        self.lengths = [len(t) for t in texts]
        self.words = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t), 1)}
        self.states = [_State()]
        ends = []
        for n, text in enumerate(texts):
            last = 0
            for at, word in enumerate(text, 1):
                last = self._extend(last, self.words[word])
                if at >= MIN_MATCH and n < len(labels):
                    ends.append((last, n, at))
        #: By state: (notice, place) wherever the last MIN_MATCH words of its runs end.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.states]
        by_length = sorted(range(1, len(self.states)), key=lambda i: self.states[i].length)
        for i in by_length:
            link = self.states[i].link
            if self.states[link].length >= MIN_MATCH:
                self.ends[i] = self.ends[link]
        for last, n, at in ends:
            self.ends[last].append((n, at))
        first_phrase = len(labels)
        of_phrase = {}
        for p in range(first_phrase, len(texts)):
            at = 0
            for word in texts[p]:
                at = self.states[at].next[self.words[word]]
            of_phrase.setdefault(at, []).append((self.lengths[p], p - first_phrase))
        #: By state: the phrases that close its runs, as (words, phrase).
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.states]
        for i in by_length:
            self.phrases[i] = of_phrase.get(i, []) + self.phrases[self.states[i].link]

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        new = len(states)
        if known is None:
            states.append(_State(states[last].length + 1))
            while last != -1 and word not in states[last].next:
                states[last].next[word] = new
                last = states[last].link
            if last == -1:
                states[new].link = 0
                return new
            known = states[last].next[word]
            if states[known].length == states[last].length + 1:
                states[new].link = known
                return new
        split = len(states)
        states.append(_State(states[last].length + 1, states[known].link, dict(states[known].next)))
        while last != -1 and states[last].next.get(word) == known:
            states[last].next[word] = split
            last = states[last].link
        states[known].link = split
        if split == new:
            return split
        states[new].link = split
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple]]:
        """(phrase places, spans): (first word, phrase) and (label, first, last, covered).

        A span runs from word ``first`` to ``last`` and covers that share of its notice,
        less the words between its matches.
        """
        ids = np.fromiter((self.words.get(w, 0) for w in words), dtype=np.int64, count=len(words))
        known = np.flatnonzero(ids)
        places: list[tuple[int, int]] = []
        matches: dict[int, list[_Match]] = {}
        growing: dict[tuple[int, int], _Match] = {}  # by notice and shift of the text
        state = length = 0
        before = -2
        states = self.states
        for at, word in zip(known.tolist(), ids[known].tolist()):
            if at != before + 1:
                state = length = 0
            while state and word not in states[state].next:
                state = states[state].link
                length = states[state].length
            state, length, before = states[state].next.get(word, 0), length + 1, at
            for n, phrase in self.phrases[state]:
                if n <= length:
                    places.append((at - n + 1, phrase))
            if length >= MIN_MATCH:
                for notice, place in self.ends[state]:
                    match = growing.get((notice, at - place))
                    if match and match.last == at - 1:
                        match.last, match.place, match.length = at, place, match.length + 1
                    else:
                        match = growing[notice, at - place] = _Match(at, place, MIN_MATCH)
                        matches.setdefault(notice, []).append(match)
        return sorted(places), self._spans(matches)

    def _spans(self, matches: dict[int, list[_Match]]) -> list[tuple]:
        """Spans that cover enough of a notice; of overlapping ones, the best covered."""
        found = []
        for notice, parts in matches.items():
            size = self.lengths[notice]
            if sum(m.length for m in parts) < MIN_COVERED * size:
                continue
            found += [(m.covered / size, m.covered, m.first, m.last, notice)
                      for m in _chained(parts) if m.covered >= MIN_COVERED * size]
        spans = []
        taken: set[int] = set()
        for share, _, first, last, notice in sorted(
                found, key=lambda s: (-s[0], -s[1], *s[2:])):
            words = range(first, last + 1)
            # Neighbours may share a few words; a span mostly inside better ones gives way.
            if 2 * sum(w in taken for w in words) < len(words):
                taken.update(words)
                spans.append((self.labels[notice], first, last, share))
        # A passage of several licences belongs to those that the text has most of.
        words_of = Counter()
        for labels, first, last, _ in spans:
            words_of.update(dict.fromkeys(labels, last - first + 1))
        return sorted(((label, *place) for labels, *place in spans for label in labels
                       if words_of[label] == max(words_of[x] for x in labels)),
                      key=lambda s: (s[1], s[2], s[0]))


def _chained(matches: list[_Match]) -> list[_Match]:
    """``matches`` of one notice, each with the best chain that it ends.

    A match carries on the earlier one that covers most with it, less the words between
    them, or starts anew where that covers more.
    """
    matches = sorted(matches, key=lambda m: m.last)
    for i, match in enumerate(matches):
        start = match.last - match.length + 1
        match.first, match.covered = start, match.length
        for j in range(i - 1, -1, -1):
            other = matches[j]
            if start - other.last - 1 > MAX_GAP:
                break
            new = min(match.length, match.place - other.place, match.last - other.last)
            covered = other.covered + 2 * new - (match.last - other.last)
            if new > 0 and covered > match.covered:
                match.first, match.covered = other.first, covered
    return matches


@cache
def _automaton(notices: tuple[tuple[str, str], ...]) -> LicenseAutomaton:
    return LicenseAutomaton(notices)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence mentions of every document.

    Returns doc_id, n_words, places (first word and label of each phrase) and spans
    (label, first_word, last_word, covered).  Words are counted from 0.  A missing or
    empty text has no words and no mentions; other columns are not read.  A passage that
    several licences share gives one span for each that fits the text equally well.
    """
    notices = standard_notices()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(notices)
        names = automaton.phrase_labels
        for batch in batches:
            found = {"n_words": [], "places": [], "spans": []}
            for text in batch["text"]:
                words = split_words(text.as_buffer().to_pybytes()) if text.is_valid else []
                places, spans = automaton.scan(words)
                found["n_words"].append(len(words))
                found["places"].append([{"word": w, "label": names[p]} for w, p in places])
                found["spans"].append([dict(zip(("label", "first_word", "last_word", "covered"), s))
                                       for s in spans])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found["n_words"], pa.int64()),
                 pa.array(found["places"], pa.list_(pa.struct(
                     [("word", pa.int64()), ("label", pa.string())]))),
                 pa.array(found["spans"], pa.list_(pa.struct(
                     [("label", pa.string()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("covered", pa.float64())])))],
                ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, places array<struct<word: long, label: string>>, "
              "spans array<struct<label: string, first_word: long, last_word: long, "
              "covered: double>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every stored document.

    ``score`` is the largest share of a notice that a span covers, or 1 where a phrase
    names a licence.
    """
    found = scan_licenses(read_table(spark, data_dir, "documents"))

    def joined(labels):
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    named = F.size("places") > 0
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "spans.label")).alias("labels"),
        F.when(named, F.lit(1.0)).otherwise(
            F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"))
