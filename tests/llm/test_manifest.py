"""The Merkle manifest against a plain tree per language."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from aerolap.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    by = dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row))
    return sha("".join("-" if by[f] is None else f"{len(str(by[f]).encode())}:{by[f]}" for f in manifest.FIELDS))


def climb(nodes: list[str], at: int) -> tuple[str, list[tuple[str, str]]]:
    """The root over ``nodes``, and what stands left and right of the path from ``at``."""
    path = []
    while len(nodes) > 1:
        run = nodes[at // 2 * 2:at // 2 * 2 + 2]
        path.append(("".join(run[:at % 2]), "".join(run[at % 2 + 1:])))
        nodes, at = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], path


def plain(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r for r in rows if r[2] == x), key=lambda r: r[0]) for x in langs}
    digests = {x: [leaf(r) for r in trees[x]] for x in langs}
    subroots = [climb(digests[x], 0)[0] for x in langs]
    for i, x in enumerate(langs):
        for at, row in enumerate(trees[x]):
            path = climb(digests[x], at)[1] + climb(subroots, i)[1]
            root = climb(subroots, i)[0]
            tampered = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
            node = leaf((*row[:4], row[4] + 1)) if tampered else digests[x][at]
            for left, right in path:
                node = sha(left + node + right)
            yield (row[0], digests[x][at], subroots[i], root, sha("".join(a + b for a, b in path)), node, not tampered)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, tmp_path, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    langs = ["en"] * 40 + ["de"] * 9 + [None] * 5 + ["é"] + ["zz"] * 2
    rows = [(i * 3 - 20, None if i % 11 == 3 else f"tëxt {i}" * (i % 4), x, None if i % 5 == 0 else "s", None if i % 6 == 1 else i)
            for i, x in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, manifest.document_manifest(spark, str(tmp_path)).collect()))
    assert got == sorted(plain(rows))


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (None, "en", "b")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    got = manifest.build_manifest(leaves).collect()
    assert sorted(r.place for r in got) == [0, 1, 2] and len({r.root for r in got}) == 1
    assert manifest.build_manifest(leaves.limit(0)).count() == 0


def test_only_missing_nodes_are_fetched():
    assert manifest.missing_nodes(list(range(8)), 8) == []
    assert sorted(manifest.missing_nodes([0, 1, 5], 7)) == [(0, 4), (1, 1), (1, 3)]
