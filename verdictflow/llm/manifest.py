"""A Merkle tree over a dataset, and what its root becomes when a row changes.

Every row is a leaf, the leaves of a language form a tree and the trees' roots another.
Nodes are joined in pairs, the last one alone if need be. A tree is built in storeys:
aligned blocks of nodes are folded to one node each, in parallel, until one is left.

The tree is persistent. A changed row makes a new version of it that shares all nodes
but the leaf's ancestors, of which it has copies: those within the leaf's block, then
those of each storey above, for which a block needs no more than the nodes beside its
way up. Versions are therefore made where the leaves are, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.common import numbered, stored
from verdictflow.session import ship_package

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10  # of a block, which then has up to 1,024 nodes
NODES = "tree string, place long, size long, digest string"
PATHS = "tree string, place long, above array<string>, root string"
VERSIONS = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, "
            "copied array<string>")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def folded(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block level by level, from `nodes` up."""
    out = [nodes]
    for _ in range(levels):
        out.append([digest("".join(out[-1][i:i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def beside(levels: list[list[str]], place: int) -> list[str]:
    """The nodes beside the way up from the node at `place`; '' where it goes up alone."""
    return [level[p] if (p := (place >> k) ^ 1) < len(level) else "" for k, level in enumerate(levels[:-1])]


def ancestors(node: str, siblings: list[str], place: int) -> Iterator[str]:
    """New copies of all nodes above `node`, given those beside its way."""
    for k, other in enumerate(siblings):
        node = digest(other + node if place >> k & 1 else node + other)
        yield node


def _block_levels(nodes: pa.Table, levels: int) -> int:
    size = nodes["size"][0].as_py()
    return levels if size > 1 << levels else (size - 1).bit_length()


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The next storey: one node for each block of `nodes`."""
    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, place, size = (block[c][0].as_py() for c in ("tree", "place", "size"))
        root = folded(block["digest"].to_pylist(), _block_levels(block, levels))[-1][0]
        return pa.table({"tree": [tree], "place": [place >> levels], "size": [-(-size >> levels)], "digest": [root]})

    return stored(nodes.select("tree", "place", "size", "digest").groupBy("tree", F.shiftright("place", levels)).applyInArrow(top, NODES), "blocks")


def _paths(nodes: DataFrame, levels: int) -> DataFrame:
    """For each node those beside its way up, and the root of its tree."""
    if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("above"), F.col("digest").alias("root"))

    def path(block: pa.Table, upper: pa.Table) -> pa.Table:
        block, (over,) = block.sort_by("place"), upper.to_pylist()
        rows = folded(block["digest"].to_pylist(), _block_levels(block, levels))
        above = [beside(rows, i) + over["above"] for i in range(len(block))]
        return pa.table([block["tree"], block["place"], pa.array(above, pa.list_(pa.string())), pa.array([over["root"]] * len(block))],
                        ["tree", "place", "above", "root"])

    upper = _paths(_tops(nodes, levels), levels)
    return stored(nodes.groupBy("tree", F.shiftright("place", levels)).cogroup(upper.groupBy("tree", "place")).applyInArrow(path, PATHS), "paths")


def leaf(value) -> Column:
    """The digest of a row, of which `value` gives each column."""
    text = [value(c).cast("string") for c in COLUMNS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def versions(documents: DataFrame, revised: str | None = None, levels: int = LEVELS) -> DataFrame:
    """Each row's leaf, its place in the tree and the tree that its revision makes.

    `revised` names a column with another version of the row, as a struct of the same
    columns; null where there is none. Rows: doc_id, leaf, subroot (of its language), root,
    proof_sha256 (a digest of the nodes beside its way up), folded_root (worked out from
    the revised leaf, else from its own), verified (whether that is the root) and copied:
    the revised leaf and the new copies of its ancestors, which are all that the revision's tree
    does not share; null without a revision.

    Any column may be null, a null language comes first, and so do rows with a null
    doc_id within theirs. Rows that repeat a doc_id are leaves of their own, in the order
    of their digests. Other columns do not count. An empty table gives no row.
    """
    ship_package(documents.sparkSession)
    other = leaf(lambda c: F.col(f"`{revised}`.{c}")) if revised else F.lit(None)
    rows = documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long"), leaf(F.col).alias("digest"),
        (F.when(F.col(f"`{revised}`").isNotNull(), other) if revised else other.cast("string")).alias("revised"))
    leaves = numbered(rows, "tree", ["doc_id", "digest"])
    upper = _paths(_tops(leaves, levels), levels)
    roots = numbered(upper.where("place = 0").select("tree", F.lit("").alias("all"), F.col("root").alias("digest")), "all", ["tree"])
    over = _paths(roots.select(F.col("all").alias("tree"), "place", "size", "digest"), levels)
    trees = (roots.select("tree", F.col("place").alias("rank")).join(over.select(F.col("place").alias("rank"), F.col("above").alias("over"), F.col("root").alias("top")), "rank"))

    def versions_of(block: pa.Table, upper: pa.Table) -> pa.Table:
        block, (way,) = block.sort_by("place"), upper.to_pylist()
        rows, out = folded(block["digest"].to_pylist(), _block_levels(block, levels)), []
        for i, row in enumerate(block.select(["doc_id", "digest", "revised", "place"]).to_pylist()):
            siblings = beside(rows, i) + way["above"]
            copies = [row["revised"] or row["digest"]]
            copies += ancestors(copies[0], siblings, row["place"])
            copies += ancestors(copies[-1], way["over"], way["rank"])
            out.append((row["doc_id"], row["digest"], way["root"], way["top"], digest("".join(siblings + way["over"])), copies[-1],
                        copies[-1] == way["top"], copies if row["revised"] else None))
        types = [pa.int64(), *[pa.string()] * 5, pa.bool_(), pa.list_(pa.string())]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], [f.split(" ")[0] for f in VERSIONS.split(", ")])

    way = upper.join(trees, "tree")
    return leaves.groupBy("tree", F.shiftright("place", levels)).cogroup(way.groupBy("tree", "place")).applyInArrow(versions_of, VERSIONS)
