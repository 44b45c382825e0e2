"""Row proofs against trees that are built whole in plain Python, on rows made up for the test."""

import hashlib

from tripkit.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root and, for each leaf, the siblings level by level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for proof, i in zip(proofs, at):
            proof += [d for j, d in enumerate(runs[i // 16]) if j != i % 16]
        at, nodes = [i // 16 for i in at], [sha("".join(r)) for r in runs]
    return nodes[0], proofs


def rows_of(spark, rows):
    return spark.createDataFrame(rows, "id long, source string, text string, now string, row string")


def made_rows():
    rows = [(i, "big", f"text {i}", f"text {i}") for i in range(4500)] + [(1, "one", "é", "é"), (1, "two", "", ""), (0, "two", None, None)]
    rows += [(i, None, "x", "y") for i in range(17)] + [(3, "a", "same", "same")] * 2 + [(3, "a", "other", "Other"), (None, "a", "b", "b")]
    return [(*r, "clash") for r in rows]


def test_proofs_equal_those_of_whole_trees(spark):
    rows = made_rows()
    found = manifest.verify_rows(rows_of(spark, rows), "id", "source", ("id", "text"), ("id", "now")).collect()
    groups = {}
    for i, source, text, now, _ in rows:
        groups.setdefault(source, []).append(((i is not None, i), plain_leaf(i, text), plain_leaf(i, now)))
    order = sorted(groups, key=lambda s: (s is not None, s))
    trees = {}
    for source in order:
        groups[source].sort()
        trees[source] = plain_tree([leaf for _, leaf, _ in groups[source]])
    root, top = plain_tree([trees[s][0] for s in order])
    expected = [
        (i, leaf, trees[s][0], root, sha("".join(own + top[n])), leaf == now)
        for n, s in enumerate(order) for ((_, i), leaf, now), own in zip(groups[s], trees[s][1])
    ]
    key = lambda r: tuple(map(str, r))
    got = [(r.id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found]
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert all((r.folded_root == root) == r.verified for r in found)


def test_a_part_of_the_rows_gets_the_same_proofs(spark):
    leaves = rows_of(spark, made_rows()).selectExpr("id", "source AS group", "sha2(concat(id, source, text), 256) AS digest").where("digest is not null")
    placed = manifest.saved(manifest.place_leaves(leaves, ["id", "digest"]).drop("group"), "test-leaves")
    nodes = manifest.build_trees(placed)
    proofs = lambda rows: {(r["tree"], r["index"]): (r.root, r.proof) for r in manifest.prove(rows, nodes).collect()}
    every, some = proofs(placed), proofs(placed.where("id % 700 = 3"))
    assert 0 < len(some) < 20 and some == {k: every[k] for k in some}


def test_a_table_without_rows(spark):
    assert manifest.verify_rows(rows_of(spark, []), "id", "source", ("id", "text"), ("id", "now")).collect() == []
