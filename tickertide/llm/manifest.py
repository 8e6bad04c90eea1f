"""A manifest that proves which documents a dataset holds: a tree of digests over all of them.

Every document is a leaf. Within a group (such as a source) each ``fan_out`` neighbouring nodes are
hashed into one, level by level, until one is left; the groups' last nodes make a tree in the same
way, whose root stands for the whole dataset. A document together with its proof, the nodes beside
its path, gives the root again, and any change to it gives another.

The tree is cut into superblocks of several levels. On the way up each superblock is reduced to its
top node, and the top nodes form the next tier, so that a tier has thousands of times fewer rows than
the one below. On the way down, a superblock's nodes meet the outer nodes beside its top node's path,
and one task finishes the proofs of all its nodes and folds them to the root.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickertide.llm.tables import written


def leaf_digest(columns: Iterable[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or - if it is NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hashed(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str], fan_out: int, most: int, alone: bool) -> list[list[str]]:
    """The nodes and ``most`` levels above them; fewer if they are all there is and one is left."""
    levels = [nodes]
    while len(levels) <= most and not (alone and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([_hashed(below[k : k + fan_out]) for k in range(0, len(below), fan_out)])
    return levels


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds ``place``, a row's place in its group from 0 on, and ``size``, the group's rows.

    Rows are dealt to ranges, so that a group of any size is numbered by many tasks; only the ranges'
    counts are summed up over a group.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = written(dealt.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ordered")
    parts = dealt.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    parts = parts.select(F.col(group).alias("own"), F.col("part").alias("range"), "first", before.alias("before"), F.sum("n").over(whole).alias("size"))
    joined = dealt.join(parts, F.col(group).eqNullSafe(F.col("own")) & (F.col("part") == F.col("range")))
    return joined.withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("own", "range", "first", "before", "at", "part")


def _tops(fan_out: int, levels: int):
    """Each superblock's top node, as a row of the next tier."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree, size = int(block["tree"].iloc[0]), int(block["size"].iloc[0])
        top = _levels(block["node"].tolist(), fan_out, levels, size == len(block))[-1][0]
        above = -(-size // fan_out**levels)
        return pd.DataFrame({"tree": [tree], "place": [int(block["place"].iloc[0]) // fan_out**levels], "size": [above], "node": [top]})

    return run


def _proofs(fan_out: int, levels: int):
    """Joins a superblock's nodes with the outer nodes beside its top node's path, and folds them.

    A proof lists, for each level up to the root, the text of the nodes to the left and to the right.
    """

    def run(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree = _levels(block["node"].tolist(), fan_out, levels, int(block["size"].iloc[0]) == len(block))
        outer_proof, subroot = list(outer["proof"].iloc[0]), outer["subroot"].iloc[0]
        proofs, roots = [], []
        for at, node in enumerate(block["seen"]):
            proof = []
            for level in tree[:-1]:
                first = at - at % fan_out
                proof += ["".join(level[first:at]), "".join(level[at + 1 : first + fan_out])]
                at //= fan_out
            proof += outer_proof
            for left, right in zip(proof[::2], proof[1::2]):
                node = _hashed((left, node, right))
            proofs.append(proof)
            roots.append(node)
        found = {"subroot": [subroot] * len(block), "proof": proofs, "folded": roots}
        return pd.DataFrame({**{c: block[c].to_numpy() for c in ("id", "tree", "place", "node")}, **found})

    return run


_TIER = "tree long, place long, size long, node string"
_PROVED = "id long, tree long, place long, node string, subroot string, proof array<string>, folded string"


def _climb(nodes: DataFrame, fan_out: int, levels: int) -> list[DataFrame]:
    """The tiers above ``nodes`` (tree, place, size, node); in the last, each tree has one node."""
    tiers = []
    block = F.floor(F.col("place") / fan_out**levels)
    while not tiers or (tiers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        below = tiers[-1] if tiers else nodes.select("tree", "place", "size", "node")
        tiers.append(written(below.groupBy("tree", block.alias("block")).applyInPandas(_tops(fan_out, levels), _TIER), "tier"))
    return tiers


def _descend(tiers: list[DataFrame], outer: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """The proofs of the first tier's nodes, from those of the last one's (tree, place, proof, subroot)."""
    block = F.floor(F.col("place") / fan_out**levels)
    for nodes in reversed(tiers[:-1]):
        if "seen" not in nodes.columns:
            nodes = nodes.withColumns({"id": F.lit(0).cast("long"), "seen": F.col("node")})
        left = nodes.groupBy("tree", block.alias("block"))
        right = outer.select("tree", "place", "proof", "subroot").groupBy("tree", F.col("place").alias("block"))
        outer = left.cogroup(right).applyInPandas(_proofs(fan_out, levels), _PROVED)
    return outer


def dataset_manifest(
    docs: DataFrame, columns: Sequence[str], received: dict[str, str] | None = None, group: str = "source", fan_out: int = 3, levels: int = 8
) -> DataFrame:
    """Digest, proof and verdict of each of the documents (doc_id, ``group`` and ``columns``).

    ``columns`` make a document's leaf. ``received`` maps some of them to columns that hold their
    values as somebody got them, which are then checked against the manifest. Leaves are ordered by
    ``group`` (NULL first, then by UTF-8 bytes) and doc_id (NULL first); rows with the same doc_id
    follow the order of their leaves.

    Returns for each input row doc_id, leaf, subroot (its group's node), root, proof (for each level,
    the digests to the left and to the right of the path, as text), folded_root (what the received
    values and the proof give) and verified (whether that is the root). Other columns are ignored.
    A superblock has fan_out ** levels nodes.
    """
    as_received = [F.col((received or {}).get(c, c)) for c in columns]
    leaves = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col(group).cast("string").alias("own_group"),
        leaf_digest(map(F.col, columns)).alias("node"), leaf_digest(as_received).alias("seen"),
    )
    leaves = numbered(leaves, "own_group", ["id", "node"])
    groups = leaves.filter("place = 0").select(F.col("own_group").alias("named"), F.lit(0).cast("long").alias("whole"))
    groups = written(numbered(groups, "whole", ["named"]).select("named", F.col("place").alias("tree"), F.col("size").alias("groups")), "groups")
    same = F.col("own_group").eqNullSafe(F.col("named"))
    leaves = written(leaves.join(groups, same).select("id", "tree", "place", "size", "node", "seen"), "leaves")

    within = [leaves, *_climb(leaves, fan_out, levels)]
    subroots = within[-1].join(groups.select("tree", "groups"), "tree")
    subroots = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("groups").alias("size"), "node")
    across = [subroots, *_climb(subroots, fan_out, levels)]
    top = across[-1].select("tree", "place", "node", F.expr("CAST(array() AS array<string>)").alias("proof"), F.lit(None).cast("string").alias("subroot"))
    root = top.first()
    outer = _descend(across, top, fan_out, levels)
    outer = written(outer.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot")), "outer")
    proved = _descend(within, outer, fan_out, levels)
    root = F.lit(root.node if root else None).cast("string")
    return proved.select(
        F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", root.alias("root"), "proof",
        F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"),
    )
