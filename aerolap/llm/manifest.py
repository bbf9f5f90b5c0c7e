"""Merkle manifest of a dataset, with an inclusion proof for every document.

A document's digest is a leaf of its language's tree, in ascending order of id.  The roots of
those trees are the leaves of one more tree, whose root stands for the whole dataset: any
change to any document changes it.

Trees are built bottom up in groups of neighbouring nodes, so no task holds a
large tree.  Proofs follow the octopus method: every group of leaves works out the smallest
set of nodes that its leaves' proofs need and its own leaves cannot supply, fetches those
once, derives the shared nodes in between, and writes each leaf's proof from them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap.llm.common import read_table
from aerolap.session import stored

#: Levels that one group spans; it has up to 2 to the power of this many nodes.
LEVELS = 12
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    """SHA-256 of the parts in a row, as lower-case hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: dict[str, Column]) -> Column:
    """Digest of a document: every field with its length in bytes, or a dash if it is missing."""
    text = [F.col(f).cast("string") if f not in fields else fields[f].cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def number_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``tree`` (by lang), ``place`` in its tree and ``size`` of the tree.

    Leaves run by doc_id, missing ids first, and repeated ids by digest.  The range
    partitions are numbered side by side, then shifted by the totals before them.
    """
    order = ["lang", "doc_id", "leaf"]
    ranges = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_range", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "sorted-leaves")
    totals = ranges.groupBy(F.col("lang").alias("_lang"), F.col("_range").alias("_of")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("_lang")
    totals = totals.withColumn("size", F.sum("_n").over(tree)).withColumn(
        "_before", F.sum("_n").over(tree.orderBy("_of")) - F.col("_n")).withColumn(
        "tree", F.dense_rank().over(Window.orderBy("_lang")).cast("long"))
    return ranges.join(totals, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("_range") == F.col("_of"))
                       ).select(*leaves.columns, "tree", "size",
                                (F.col("_before") + F.col("_at") - F.col("_first")).alias("place"))


NODE = "tree long, size long, level int, place long, digest string"


def build_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, size, place, leaf), level 0 included."""
    def climb(group: pd.DataFrame) -> pd.DataFrame:
        """The nodes above a group of neighbours, up to one node or ``LEVELS`` levels."""
        group = group.sort_values("place")
        tree, size, level, first = (int(group[c].iloc[0]) for c in ("tree", "size", "level", "place"))
        nodes, width, found = list(group["digest"]), -(-size >> level), []
        for _ in range(LEVELS):
            if width == 1:
                break
            nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
            level, first, width = level + 1, first >> 1, (width + 1) >> 1
            found += [(tree, size, level, first + i, node) for i, node in enumerate(nodes)]
        return pd.DataFrame(found, columns=["tree", "size", "level", "place", "digest"])

    # All trees together have as many levels as the largest.
    largest = leaves.agg(F.max("size")).first()[0] or 0
    top = leaves.select("tree", "size", F.lit(0).alias("level"), "place", F.col("leaf").alias("digest"))
    nodes, level = top, 0
    while -(-largest >> level) > 1:
        above = stored(top.where(F.col("level") == level).groupBy(
            "tree", F.shiftright("place", LEVELS)).applyInPandas(climb, NODE), "tree-nodes")
        nodes, top, level = nodes.unionByName(above), above, level + LEVELS
    return nodes


def missing_nodes(places: list[int], size: int) -> list[tuple[int, int]]:
    """(level, place) of the nodes that proofs of ``places`` need and those leaves cannot supply."""
    known, level, missing = set(places), 0, []
    while size > 1:
        missing += [(level, p ^ 1) for p in known if p ^ 1 < size and p ^ 1 not in known]
        known, level, size = {p >> 1 for p in known}, level + 1, (size + 1) >> 1
    return missing


def expand_proofs(leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> list[list[str]]:
    """The proof of every leaf: one sibling per level, empty where the node has none."""
    levels, known, level = [], dict(leaves), 0
    while size > 1:
        known.update({p: d for (at, p), d in fetched.items() if at == level})
        levels.append(known)
        known = {p: digest(known[2 * p], known.get(2 * p + 1, "")) for p in {p >> 1 for p in known}}
        level, size = level + 1, (size + 1) >> 1
    return [[nodes.get(p >> at ^ 1, "") for at, nodes in enumerate(levels)] for p in leaves]


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` (tree, size, place, leaf, ...) with ``proof``, the siblings up to the tree's root.

    ``leaves`` may be any part of the leaves that ``nodes`` were built on.
    """
    def need(group: pd.DataFrame) -> pd.DataFrame:
        size, tree = int(group["size"].iloc[0]), group["tree"].iloc[0]
        missing = missing_nodes(group["place"].tolist(), size)
        return pd.DataFrame({"tree": tree, "group": group["place"].iloc[0] >> LEVELS,
                             "level": [m[0] for m in missing], "place": [m[1] for m in missing]})

    def expand(group: pa.Table, fetched: pa.Table) -> pa.Table:
        places, digests = group["place"].to_pylist(), group["leaf"].to_pylist()
        nodes_at = zip(*(fetched[c].to_pylist() for c in ("level", "place", "digest")))
        proofs = expand_proofs(dict(zip(places, digests)), group["size"][0].as_py(),
                               {(level, place): node for level, place, node in nodes_at})
        return group.append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    group = F.shiftright("place", LEVELS)
    wanted = leaves.select("tree", "size", "place").groupBy("tree", group).applyInPandas(
        need, "tree long, group long, level int, place long")
    fetched = wanted.join(nodes.drop("size"), ["tree", "level", "place"])
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema.fields)
    return leaves.groupBy("tree", group.alias("group")).cogroup(fetched.groupBy("tree", "group")).applyInArrow(
        expand, f"{kind}, proof array<string>")


def fold(start: Column, place: Column, proof: Column) -> Column:
    """The root that follows from a leaf, its place and its proof."""
    steps = F.transform(proof, lambda sibling, level: F.struct(
        sibling.alias("sibling"), (F.call_function("shiftright", place, level) % 2 == 1).alias("left")))
    return F.aggregate(steps, start, lambda node, step: F.sha2(
        F.when(step["left"], F.concat(step["sibling"], node)).otherwise(F.concat(node, step["sibling"])), 256))


def _roots(nodes: DataFrame) -> DataFrame:
    return nodes.where("place = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("root"))


def build_manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, lang, leaf, ...) with their proofs.

    ``place`` and ``proof`` lead from the leaf to ``subroot``, the root of its language;
    ``root_place`` and ``root_proof`` lead from there to ``root``.  A missing language comes
    first, repeated rows are leaves of their own, and an empty table gives an empty result.
    """
    numbered = stored(number_leaves(stored(leaves, "leaves")), "numbered-leaves")
    nodes = build_nodes(numbered)
    subroots = stored(_roots(nodes).select(
        F.lit(0).cast("long").alias("tree"), F.count(F.lit(1)).over(Window.partitionBy()).alias("size"),
        (F.col("tree") - 1).alias("place"), F.col("root").alias("leaf")), "subroots")
    top = build_nodes(subroots)
    proved = prove(subroots, top).join(_roots(top), "tree").select(
        (F.col("place") + 1).alias("tree"), F.col("leaf").alias("subroot"), F.col("place").alias("root_place"),
        F.col("proof").alias("root_proof"), "root")
    return prove(numbered, nodes).join(proved, "tree").select(
        *leaves.columns, "place", "proof", "subroot", "root_place", "root_proof", "root")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and checked proofs of all stored documents.

    Every seventh document or so is checked with one more character in ``n_chars``, to show
    that its proof then fails.
    """
    docs = read_table(spark, data_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    manifest = build_manifest(docs.select(
        "doc_id", "lang", leaf_digest({}).alias("leaf"),
        F.when(tampered, leaf_digest({"n_chars": F.col("n_chars") + 1})).alias("altered")))
    subroot = fold(F.coalesce("altered", "leaf"), F.col("place"), F.col("proof"))
    siblings = F.concat(F.array_join("proof", ""), F.array_join("root_proof", ""))
    return manifest.withColumn("_subroot", subroot).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("_subroot"), F.col("root_place"), F.col("root_proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
