"""Each operator on small tables that the tests build, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict
from importlib import resources

import numpy as np
import pytest

from aerolap.llm import (exact_dedup, hamming_search, jaccard_join, license_scan, mixing,
                         sentence_pieces, sharding, token_file, toxicity, url_filter)
from aerolap.llm.common import WordIds, WordMemory, in_a_row, packed_counts, unpacked_counts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: Made up for the tests: copies, near copies, missing and odd texts, repeated ids.
BASE = " ".join(f"word{i}" for i in range(80))
ROWS = [
    (1, BASE, "a"), (2, BASE.upper(), "a"), (3, BASE + " more", "b"), (4, "", "b"), (5, None, None),
    (6, "one", "b"), (7, "ONE", "a"), (8, " \n\t", "a"), (9, "é ÀB\x1cx  y", None), (9, "é ÀB\x1cx  y", None),
    (10, "Released under the MIT License. " * 3, "a"), (None, "lost", "b"), (None, None, "b"),
    (11, "z" * 3000, "a"), (12, BASE.replace("word7 ", "other "), "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with an extra column whose name the operators use themselves."""
    rows = [(*r, 0) for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_copies_keep_the_largest_id(docs, nothing):
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[(text or "").translate(LOWER)].append(i)
    got = exact_dedup.label_copies(docs, counters=4).collect()
    assert len(got) == len(ROWS)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert {r.text_sha256 for r in got} == by_digest.keys()
    for r in got:
        ids = by_digest[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_copies(docs, counters=4)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.label_copies(nothing).count() == 0


@pytest.mark.parametrize("part_sets", [1 << 14, 2])
def test_components_match_every_pair(docs, nothing, monkeypatch, part_sets):
    monkeypatch.setattr(jaccard_join, "PART_SETS", part_sets)

    def shingles(text, width):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        n = min(width, len(words))
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()

    sets = [shingles(t, 3) for _, t, _ in ROWS]
    label = list(range(len(ROWS)))
    for a in range(len(ROWS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = {x: min((r[0] for r, y in zip(ROWS, label) if x == y and r[0] is not None), default=None)
             for x in label}
    want = Counter((r[0], len(s), least[x]) for r, s, x in zip(ROWS, sets, label))
    got = jaccard_join.link_documents(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert jaccard_join.link_documents(nothing).count() == 0


def test_near_copies_leave_one_row(spark):
    other = BASE.replace("word", "term")
    rows = [(1, BASE, "a"), (1, BASE, "a"), (1, BASE, "a"), (2, BASE + " more", "b"), (3, other, "a"),
            (3, other, "a"), (4, "just one", "b"), (5, "", "a"), (5, "", "a"), (6, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    left = jaccard_join.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter([rows[0], rows[4], *rows[6:]])


def test_mix_reaches_targets(docs, nothing):
    plan = mixing.queue_documents(docs).collect()
    assert len(plan) == len(ROWS)
    words = {i: len(re.findall(mixing.WORD, t or "")) for i, t, _ in ROWS}
    total = sum(len(re.findall(mixing.WORD, t or "")) for _, t, _ in ROWS)
    targets = {r.source: (r.source_size, r.target) for r in plan}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * size + 1e-9 for size, t in targets.values())
    assert all(len(r.finish) <= 2 for r in plan)
    assert sum(len(r.finish) * r.size for r in plan) <= 1.5 * total
    assert all(words[r.doc_id] == r.size for r in plan if r.doc_id is not None)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r.finish) for r in plan)
    assert mixing.queue_documents(nothing).count() == 0


def test_shards_are_even_and_whole(spark, docs, tmp_path):
    sharding.write_shards(docs, str(tmp_path / "shards"), shards=4, bucket_bytes=500)
    got = sharding.read_shards(spark, str(tmp_path / "shards"), docs.schema).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for i, t, _ in ROWS)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_of_no_documents(spark, nothing, tmp_path):
    sharding.write_shards(nothing, str(tmp_path / "shards"))
    assert sharding.read_shards(spark, str(tmp_path / "shards"), nothing.schema).count() == 0


def test_columns_named_like_working_columns_survive(spark, tmp_path):
    """Every stage keeps columns that bear the names it uses itself."""
    names = ["digest", "row", "_key", "_digest", "_turns", "_finish", "_nth", "_mix_key", "_place", "_bucket", "n"]
    rows = [(i, " ".join(f"{i}w{j}" for j in range(20)), "s", *(f"{c}{i}" for c in names)) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    sharding.write_shards(docs, str(tmp_path / "shards"), shards=2)
    sharded = sharding.read_shards(spark, str(tmp_path / "shards"), docs.schema).drop("slot", "shard")
    for left in (exact_dedup.drop_copies(docs), jaccard_join.drop_near_copies(docs), sharded, mixing.mix(docs)):
        assert left.columns == docs.columns
        found = set(map(tuple, left.collect()))
        assert found and found <= set(rows)


def test_lists_leave_out_sets_without_a_partner(spark):
    # Shingle 1 is in two sets of similar and one of other size, shingle 2 in sets of unlike sizes.
    entries = spark.createDataFrame([(1, 0, 5, 100, 99), (1, 0, 6, 101, 99), (1, 0, 7, 900, 880), (2, 0, 5, 100, 98),
                                     (2, 0, 7, 900, 890)], "shingle long, part long, set long, n long, left long")
    found = jaccard_join.shared_lists(entries, 90).collect()
    assert {(r["shingle"], r["set"], r["shared"]) for r in found} == {(1, 5, 2), (1, 6, 2)}


def test_packed_counts_are_small_and_whole():
    counts = np.random.default_rng(1).poisson(0.2, 1 << 14).astype(np.uint32)
    counts[7] = 1 << 31
    packed = packed_counts(counts)
    assert unpacked_counts(packed, np.uint32).tolist() == counts.tolist()
    assert len(packed) < 0.7 * len(zlib.compress(counts.tobytes(), 1))


def test_signatures_never_lose_a_pair(spark):
    rng = np.random.default_rng(9)
    base = rng.integers(0, 1 << 60, 900, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[i % 3 * 20:], rng.integers(0, 1 << 60, i * 5, dtype=np.uint64)]))
            for i in range(40)]
    signs = spark.createDataFrame([(i, len(s), bytearray(jaccard_join.signature(s))) for i, s in enumerate(sets)],
                                  "set long, n long, sign binary")
    pairs = [(a, b) for a in range(40) for b in range(a)]
    left = {tuple(r) for r in jaccard_join.likely_pairs(
        spark.createDataFrame(pairs, "a long, b long"), signs, 90).collect()}
    linked = {(a, b) for a, b in pairs if 100 * len(np.intersect1d(sets[a], sets[b]))
              >= 90 * len(np.union1d(sets[a], sets[b]))}
    assert linked and linked <= left < set(pairs)


def test_license_phrases_and_notices(docs):
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert [(p.word, p.label) for p in got[10].places] == [(3, "mit"), (8, "mit"), (13, "mit")]
    assert {s.label for s in got[10].spans} == {"mit"}
    assert got[5].n_words == 0 and not got[1].places
    automaton = license_scan.LicenseAutomaton()
    places, spans = automaton.scan(license_scan.split_words(b"x Licensed under CC BY-NC 4.0. y"))
    assert not places and spans == [("cc-by-nc", 1, 7, 1.0)]


def test_license_notice_after_a_fragment_of_itself():
    text = (b"Use is permitted with or without modification. Redistribution and use in source and "
            b"binary forms, with or without modification, are permitted provided that the "
            b"following conditions are met")
    _, spans = license_scan.LicenseAutomaton().scan(license_scan.split_words(text))
    assert spans == [("bsd", 7, 27, 1.0)]


def test_whole_license_texts_and_variants():
    automaton = license_scan.LicenseAutomaton()

    def labels(text):
        return {s[0] for s in automaton.scan(license_scan.split_words(text.encode()))[1]}

    folder = resources.files("aerolap.llm").joinpath("licenses")
    for name in ("isc", "zlib", "boost-1.0", "artistic-1.0", "cc0-1.0", "unlicense", "mit",
                 "bsd-2-clause", "bsd-3-clause", "cc-by-sa-4.0", "lgpl-2.1", "gpl-3.0"):
        text = folder.joinpath(f"{name}.txt").read_text("utf-8")
        assert labels(text) == {re.sub(r"-\d.*", "", name)}, name
    # Later paragraphs alone.
    assert labels("The above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the Software.") == {"mit"}
    assert labels("Redistributions in binary form must reproduce the above copyright notice, this "
                  "list of conditions and the following disclaimer in the documentation and/or "
                  "other materials provided with the distribution.") == {"bsd"}
    for short, name in license_scan.CC_VARIANTS.items():
        assert labels(f"This work is licensed under a Creative Commons {name} 4.0 International "
                      "License") == {f"cc-{short}"}
    assert not labels("This work is licensed under the terms of the house, version 3.")


def test_token_file_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer(token_file.TOKENIZER)
    token_file.write_tokens(token_file.tokenize(docs, path), str(tmp_path / "t"), partitions=3)
    got = sorted(token_file.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(path)
    want = Counter((i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 1]))
                   for i, t, _ in ROWS)
    found = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got]
    assert Counter(found) == want
    ids = [i for i, _ in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0, *(len(f[1]) for f in found)])[:-1].tolist()


def test_damaged_block_is_noticed():
    ids = np.random.default_rng(1).integers(0, 50, 5000)
    coder = token_file.RansCoder(token_file.frequency_table(np.bincount(ids)))
    frame = bytearray(coder.encode(ids))
    assert (coder.decode(bytes(frame)) == ids).all()
    frame[-3] ^= 1
    with pytest.raises(ValueError):
        coder.decode(bytes(frame))


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer(sentence_pieces.MODEL)
    library = SentencePieceProcessor(model_file=path)
    for size in (1 << 15, 40):
        coded = sentence_pieces.decode_documents(
            sentence_pieces.encode_documents(docs, path, chunk_chars=size), path).collect()
        assert Counter((r.doc_id, tuple(r.ids), r.text) for r in coded) == Counter(
            (i, tuple(library.encode(t or "")), t or "") for i, t, _ in ROWS)


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 64))
    vectors[200:230] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1.0] * 64), (999, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = hamming_search.search(table.where("vec_id % 50 = 0 or vec_id = 7"), table, k=5, block_rows=90)
    found = defaultdict(list)
    for r in sorted(got.collect(), key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.distance, r.vec_id))
    for q in (0, 7, 50, 250):
        away = ((vectors > 0) != (vectors[q] > 0)).sum(axis=1)
        assert found[q] == sorted(zip(away.tolist(), range(300)))[:5]
    assert hamming_search.search(table.limit(0), table).count() == 0


def test_repeated_queries_are_answered_once(spark):
    vectors = np.random.default_rng(4).normal(size=(60, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    # Id 3 asks three times with one code and once with another.
    asked = [(3, vectors[3]), (3, vectors[3]), (3, vectors[3] * 2), (3, vectors[8])]
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in asked], table.schema)
    got = hamming_search.search(queries, table, k=5, block_rows=25).collect()
    want = []
    for q in (3, 8):
        away = ((vectors > 0) != (vectors[q] > 0)).sum(axis=1)
        want += [(rank, i, d) for rank, (d, i) in
                 enumerate(sorted(zip(away.tolist(), range(60)))[:5], 1)]
    assert sorted((r["rank"], r.vec_id, r.distance) for r in got) == sorted(want)


def test_url_rules_and_model(spark):
    urls = [f"https://a{i}.example.net/{'en' if i % 2 else 'de'}/{i}?q" for i in range(40)]
    odd = ["HTTP://X.ORG/fr/1#a", "no scheme", None, "http://net", "http://bet.com/a"]
    pages = spark.createDataFrame(list(enumerate([*urls, *odd])), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == 45
    assert (got[1].rule, got[1].verdict) == ("example.net/en/", "allow")
    assert (got[0].rule, got[0].verdict) == ("net/", "block")
    assert (got[40].host, got[40].path, got[40].rule) == ("x.org", "/fr/1", "org/fr/")
    assert (got[41].host, got[41].path) == (got[42].host, got[42].path) == ("", "")
    assert got[43].rule is None and got[44].rule is None
    assert {r.verdict for r in got.values()} == {"allow", "block"}


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(3)
    common = ["".join(rng.choice(list("aeinrst"), 5)) for _ in range(200)]
    bad = ["gruxo", "gruxi", "gruxam"]  # invented insults
    texts, labels = [], []
    for i in range(400):
        words = list(rng.choice(common, 60))
        labels.append(int(i % 4 == 0))
        if labels[-1]:
            words[10] = bad[i % 3]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([*enumerate(texts), (500, None), (501, "")], "doc_id long, text string")
    known = spark.createDataFrame([(i, t) for i, t in enumerate(labels) if i < 300] + [(None, 1), (3, None)],
                                  "doc_id long, toxic int")
    score = toxicity.toxicity_score(docs, known)
    got = {r.doc_id: r.s for r in docs.select("doc_id", score(docs["text"]).alias("s")).collect()}
    right = [(got[i] >= toxicity.THRESHOLD) == bool(labels[i]) for i in range(300, 400)]
    assert np.mean(right) >= 0.95
    assert got[500] < 0.5 and got[501] < 0.5


def test_toxicity_learns_from_every_label(spark):
    rng = np.random.default_rng(5)
    common = ["".join(rng.choice(list("aeinrst"), 5)) for _ in range(200)]
    rare = ["".join(rng.choice(list("bdfghjklmopquvwxyz"), 8)) for _ in range(60)]  # invented insults
    texts, labels = [], []
    for i in range(720):
        words = list(rng.choice(common, 40))
        labels.append(int(i % 2 == 0))
        if labels[-1]:
            words[5:9] = [rare[i // 2 % 60]] * 4
        texts.append(" ".join(words))
    rows = [*enumerate(texts), *((1000 + i, f"{w} {w} {w} {w}") for i, w in enumerate(rare))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    score = toxicity.toxicity_score(docs, known, 20)
    got = docs.where("doc_id >= 1000").select(score(docs.text).alias("s")).toPandas()["s"]
    assert (got >= toxicity.THRESHOLD).all()


def test_toxicity_with_more_partitions_than_rows(spark, docs, nothing):
    known = spark.createDataFrame([(i, i % 2) for i in range(1, 13)], "doc_id long, toxic int")
    for rows, labels in ((docs.repartition(40), known), (docs, known.limit(0)), (nothing, known)):
        score = toxicity.toxicity_score(rows, labels)
        scores = [r.s for r in rows.select(score(rows["text"]).alias("s")).collect()]
        assert len(scores) == rows.count() and all(0 <= s <= 1 for s in scores)


def test_gram_strings():
    grams = ["^^^^a", "é^ß$x", "漢字かな$", "a😀bc$"]
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).reshape(-1, 5)
    assert toxicity._strings(codes).to_pylist() == grams
    assert toxicity._strings(codes[:0]).to_pylist() == []


def test_word_ids_give_room_back():
    ids = WordIds(lambda words: in_a_row([[len(w)] for w in words]), held=1000)
    words = [["a" * i for i in range(1, 60)]]
    ids(words), ids(words)
    ids.trim(20)
    assert len(ids.words.numbers) == 10 and len(ids.ids) == 10
    assert ids(words)[0].tolist() == list(range(1, 60))


def test_word_memory_keeps_repeated_words():
    memory = WordMemory(held=4)
    first, new = memory.look_up(["a", "b", "a", "c"], 4)
    assert first.tolist() == [0, 1, 0, 2] and new == ["a", "b", "c"]
    assert memory.trim() is None
    memory.look_up(["c", "d", "e", "b"], 4)
    assert memory.trim().tolist() == [1, 2]
    again, new = memory.look_up(["c", "a", "b"], 3)
    assert again.tolist() == [1, 2, 0] and new == ["a"]


def test_word_ids_survive_forgetting():
    # A made-up encoder: every word's ids are its length and its letters.
    ids = WordIds(lambda words: in_a_row([[len(w), *map(ord, w)] for w in words]), held=3)
    texts = [["ab", "c"], [], ["def", "ab"], ["c", "x", "y"], ["ab", "zz"], ["c", "ab", "q"]]
    for at in range(0, 6, 2):
        got = ids(texts[at:at + 2])
        assert [g.tolist() for g in got] == [
            [i for w in t for i in (len(w), *map(ord, w))] for t in texts[at:at + 2]]
