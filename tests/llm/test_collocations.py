"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolap.llm import collocations
from aerolap.llm.common import key_filter


def plain(rows, least, top):
    """All phrases counted one by one."""
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    seen = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    seen[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, count in seen.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and often[p] >= count[p[i:j]]}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n, -s)
                for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("share", [1, 3, 10_000])
def test_phrases_match_a_plain_count(spark, monkeypatch, share):
    monkeypatch.setattr(collocations, "SAMPLE_ONE_IN", share)
    rng = np.random.default_rng(6)
    words = [*"abcdefgh", "Über", "ß", "\x00", "x y"]  # made-up words, odd characters among them
    rows = [(["en", "de", None, "und"][i % 4], "".join(
        w + rng.choice([" ", " ", "\t ", ". ", ",", "\n"], p=[.5, .3, .1, .04, .03, .03])
        for w in rng.choice(words, rng.integers(1, 60), p=np.arange(12, 0, -1) / 78))) for i in range(300)]
    rows += [("en", "The Quick brown fox jumps over. " * 9), ("en", None), ("de", ""), (None, " ,. "), ("fr", "a a a a a a a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, key int").repartition(5)
    got = collocations.mine_collocations(docs, min_count=5, top=40)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 40)


def test_rare_pairs_of_frequent_words_are_not_counted(spark):
    # Made-up words, each 80 times, in pairs that occur once; only one pair is frequent.
    text = "new york. " * 30 + ". ".join(f"w{i} w{j}" for i in range(40) for j in range(40))
    coded = collocations.encode_words(spark.createDataFrame([("en", text)], "lang string, text string")).cache()
    words = coded.where("n >= 20").select("key")
    frequent = collocations.Frequent(key_filter(words), collocations.likely_pairs(coded.where("slice is not null"), 20))
    counted = collocations.count_phrases(coded.where("words is not null"), frequent)
    assert words.count() == 42 and [r["n"] for r in counted.collect()] == [30]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_collocations(docs).count() == 0
