"""A signed-for table: Merkle trees over its rows, and proofs that a row belongs to them.

The rows of a group (for documents: a source) are the leaves of one tree, in
the order of their ids; every ``ARITY`` consecutive nodes have a parent.  The
roots of the groups are the leaves of one more tree, whose root stands for the
whole table.  Digests are SHA-256 in lower-case hex, taken over the text of
the digests below them.

A row's proof holds, level by level, the siblings that lead from its leaf to
the root.  Proofs are made for a leaf partition at a time, a run of
consecutive leaves.  The partition works out which nodes its leaves need and
cannot derive from each other, asks for each of these once, derives the
interior nodes that its leaves share, and writes out the proof of every leaf
from what it then has.

Defined cases: null is a value and a group of its own, before all others;
rows with equal ids are ordered by their digests; a table without rows has no
proofs.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.sources.workspace import saved

#: Children of a node, and the levels above the leaves that one leaf partition spans.
ARITY, PARTITION_LEVELS = 16, 3
PARTITION_LEAVES = ARITY**PARTITION_LEVELS
#: The number of the tree over the roots of the others.
TOP = -1

_NODE = "tree long, size long, level int, index long, digest string"


def digest_of(*columns: str) -> Column:
    """The digest of a row: of each value its bytes, led by their number, or ``-`` for null."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def place_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``index`` and ``size`` in the tree of their ``group``, and that tree's number among ``trees``.

    Only counts for each stretch of the sorted rows are put in order as a
    whole, so a group may hold any share of the rows.
    """
    keys = ["group", *order]
    rows = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    rows = saved(rows.withColumn("stretch", F.shiftright("row", 33)), "sorted-leaves")
    spans = rows.groupBy("group", "stretch").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "*", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        F.sum("rows").over(group).alias("size"), F.min("stretch").over(group).alias("begins"),
    )
    begun = spans.where("stretch = begins")
    past = Window.orderBy("begins").rowsBetween(Window.unboundedPreceding, -1)  # a row for each stretch
    counts = begun.groupBy("begins").agg(F.count("*").alias("trees")).select(
        "begins", F.coalesce(F.sum("trees").over(past), F.lit(0)).alias("trees_before"), F.sum("trees").over(Window.partitionBy()).alias("trees")
    )
    number = F.row_number().over(Window.partitionBy("begins").orderBy("group")) - 1
    numbered = begun.join(counts, "begins").select(F.col("group").alias("named"), (F.col("trees_before") + number).alias("tree"), "trees")
    spans = spans.join(numbered, F.col("group").eqNullSafe(F.col("named"))).select(
        F.col("group").alias("named"), F.col("stretch").alias("at"), "first", "before", "size", "tree", "trees"
    )
    placed = rows.join(spans, (F.col("stretch") == F.col("at")) & F.col("group").eqNullSafe(F.col("named")))
    return placed.withColumn("index", F.col("before") + F.col("row") - F.col("first")).drop(
        "row", "stretch", "named", "at", "first", "before"
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _partition(column: str = "index") -> Column:
    return F.floor(F.col(column) / PARTITION_LEAVES).alias("part")


def build_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes above ``leaves``, which are nodes themselves; ``size`` counts the nodes of a tree's level."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        tree, size, level, index = (rows.column(c)[0].as_py() for c in ("tree", "size", "level", "index"))
        digests, made = rows.column("digest").to_pylist(), []
        for _ in range(PARTITION_LEVELS):
            if size == 1:
                break
            digests = [_sha256("".join(digests[i : i + ARITY])) for i in range(0, len(digests), ARITY)]
            size, level, index = -(-size // ARITY), level + 1, index // ARITY
            made += [(tree, size, level, index + i, d) for i, d in enumerate(digests)]
        columns = list(zip(*made, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["tree", "size", "level", "index", "digest"])

    below, every = leaves.select("tree", "size", "level", "index", "digest"), []
    while not every or not below.isEmpty():  # each turn has one node for thousands of the last
        every.append(saved(below.groupBy("tree", _partition()).applyInArrow(build, _NODE), "tree-nodes"))
        newest = every[-1].groupBy("tree").agg(F.max("level").alias("level"))
        below = every[-1].where("size > 1").join(newest, ["tree", "level"]).select(*below.columns)
    nodes = every[0]
    for more in every[1:]:
        nodes = nodes.unionByName(more)
    return nodes


def build_trees(placed: DataFrame) -> DataFrame:
    """All nodes of all trees over ``placed`` leaves with a ``digest``, the leaves among them."""
    leaves = placed.select("tree", "size", F.lit(0).alias("level"), "index", "digest")
    nodes = leaves.unionByName(build_nodes(leaves))
    trees = placed.select("tree", "trees").distinct()
    roots = saved(
        nodes.where("size = 1").join(trees, "tree").select(
            F.lit(TOP).cast("long").alias("tree"), F.col("trees").alias("size"), F.lit(0).alias("level"), F.col("tree").alias("index"), "digest"
        ),
        "tree-roots",
    )
    return nodes.unionByName(roots).unionByName(build_nodes(roots))


def missing_nodes(known: np.ndarray, size: int) -> list[tuple[int, np.ndarray]]:
    """The fewest nodes, as (level, indexes), that with the leaves ``known`` give the root of a tree of ``size`` leaves."""
    found, level = [], 0
    while size > 1:
        runs = np.unique(known // ARITY)
        members = (runs[:, None] * ARITY + np.arange(ARITY)).ravel()
        found.append((level, np.setdiff1d(members[members < size], known, assume_unique=True)))
        known, size, level = runs, -(-size // ARITY), level + 1
    return found


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves``, any part of the placed ones, with ``subroot``, ``root`` and ``proof``.

    A proof is a list of steps from the leaf up: the node's ``place`` among
    the children of its parent, and the digests of the other children as one
    text in ``siblings``.  A level with one node has no step.
    """

    def plan(rows: pa.Table) -> pa.Table:
        tree, size, trees, index = (rows.column(c)[0].as_py() for c in ("tree", "size", "trees", "index"))
        known = np.unique(rows.column("index").to_numpy())
        asked = [(tree, *x) for x in missing_nodes(known, size)] + [(TOP, *x) for x in missing_nodes(np.array([tree]), trees)]
        counts = [len(x) for _, _, x in asked]
        repeated = lambda values: np.repeat(np.array(values, np.int64), counts)
        columns = [
            np.full(sum(counts), tree), np.full(sum(counts), index // PARTITION_LEAVES),
            repeated([a for a, _, _ in asked]), repeated([b for _, b, _ in asked]).astype(np.int32),
            np.concatenate([np.empty(0, np.int64), *[x for _, _, x in asked]]),
        ]
        return pa.table([pa.array(c) for c in columns], names=["tree", "part", "of", "level", "index"])

    wanted = leaves.select("tree", "size", "trees", "index").groupBy("tree", _partition()).applyInArrow(
        plan, "tree long, part long, of long, level int, index long"
    )
    wanted = saved(wanted, "missing-nodes")
    levels = [r.level for r in wanted.select("level").distinct().collect()]  # leaves are rarely among them
    held = nodes.where(F.col("level").isin(levels)).select(F.col("tree").alias("of"), "level", "index", "digest")
    fetched = saved(
        wanted.join(held, ["of", "level", "index"]).select("tree", "part", "of", "level", "index", "digest"), "fetched-nodes"
    )

    def climb(known: dict[int, str], size: int, found: dict[int, dict[int, str]]) -> tuple[list[dict[int, str]], str]:
        """For each level the siblings of each known node; and the root."""
        level, siblings = 0, []
        while size > 1:
            every, above, others = known | found.get(level, {}), {}, {}
            for run in {i // ARITY for i in known}:
                members = range(run * ARITY, min(run * ARITY + ARITY, size))
                text = "".join([every[i] for i in members])
                above[run] = _sha256(text)
                width = len(text) // len(members)
                others |= {i: text[: at * width] + text[at * width + width :] for at, i in enumerate(members) if i in known}
            siblings.append(others)
            known, size, level = above, -(-size // ARITY), level + 1
        return siblings, next(iter(known.values()))

    kept = leaves.columns
    step = pa.struct([("place", pa.int32()), ("siblings", pa.string())])

    def expand(rows: pa.Table, found: pa.Table) -> pa.Table:
        tree, size, trees = (rows.column(c)[0].as_py() for c in ("tree", "size", "trees"))
        held: dict[int, dict[int, dict[int, str]]] = {}
        for of, level, index, digest in zip(*(found.column(c).to_pylist() for c in ("of", "level", "index", "digest")), strict=True):
            held.setdefault(of, {}).setdefault(level, {})[index] = digest
        indexes = rows.column("index").to_pylist()
        own, subroot = climb(dict(zip(indexes, rows.column("digest").to_pylist(), strict=True)), size, held.get(tree, {}))
        top, root = climb({tree: subroot}, trees, held.get(TOP, {}))
        places, siblings = [], []
        for first, levels in ((indexes, own), ([tree] * len(indexes), top)):
            for level, others in enumerate(levels):
                at = [i // ARITY**level for i in first]
                places.append([i % ARITY for i in at])
                siblings.append([others[i] for i in at])
        steps = len(places)
        flat = lambda lists: [x for row in zip(*lists, strict=True) for x in row]
        values = pa.StructArray.from_arrays([pa.array(flat(places), pa.int32()), pa.array(flat(siblings), pa.string())], fields=list(step))
        offsets = pa.array(list(accumulate([steps] * len(indexes), initial=0)), pa.int32())
        same = lambda text: pa.array([text] * len(indexes))
        columns = [rows.column(c) for c in kept] + [same(subroot), same(root), pa.ListArray.from_arrays(offsets, values)]
        return pa.table(columns, names=[*kept, "subroot", "root", "proof"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema.fields)
    return (
        leaves.groupBy("tree", _partition()).cogroup(fetched.groupBy("tree", "part"))
        .applyInArrow(expand, f"{fields}, subroot string, root string, proof array<struct<place: int, siblings: string>>")
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to."""
    digits = 64

    def up(digest: Column, step: Column) -> Column:
        before = step["place"] * digits
        siblings = step["siblings"]
        return F.sha2(F.concat(F.substring(siblings, F.lit(1), before), digest, F.substring(siblings, before + 1, F.length(siblings))), 256)

    return F.aggregate(proof, leaf, up)


def prove_rows(rows: DataFrame, id_col: str, group_col: str, columns: tuple[str, ...], present: tuple[str, ...] | None = None) -> DataFrame:
    """(id, leaf, present_leaf, subroot, root, proof) for each row, whose ``columns`` are signed for.

    ``present`` names the columns that hold the same values as they are now,
    if these may have changed; ``present_leaf`` is the digest of those.
    """
    leaves = rows.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), digest_of(*columns).alias("digest"),
        digest_of(*(present or columns)).alias("present_leaf"),
    )
    placed = saved(place_leaves(saved(leaves, "leaves"), ["id", "digest", "present_leaf"]).drop("group"), "placed-leaves")
    return prove(placed, build_trees(placed)).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "present_leaf", "subroot", "root", "proof"
    )


def verify_rows(rows: DataFrame, id_col: str, group_col: str, columns: tuple[str, ...], present: tuple[str, ...]) -> DataFrame:
    """Which rows are still what the manifest of ``columns`` signs for, judged by each row's proof alone."""
    proven = prove_rows(rows, id_col, group_col, columns, present)
    siblings = F.array_join(F.transform("proof", lambda step: step["siblings"]), "")
    found = proven.withColumn("folded_root", folded(F.col("present_leaf"), F.col("proof")))
    return found.select(
        id_col, "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
