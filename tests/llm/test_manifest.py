"""Manifests against a tree built row by row, over small tables made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from flowstats.llm.manifest import folded, manifest, row_digest, siblings_digest


def _digest(*values):
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return sha256("".join(texts).encode()).hexdigest()


def _tree(nodes):
    """The root of ``nodes`` and every node's siblings, from the bottom up."""
    proofs, where = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at: at + 16]
            for i in range(len(run)):
                for leaf in where[at + i]:
                    proofs[leaf] += run[:i] + run[i + 1:]
            above.append(sha256("".join(run).encode()).hexdigest())
            held.append(sum(where[at: at + 16], []))
        nodes, where = above, held
    return nodes[0], proofs


def test_manifest_equals_a_tree_built_row_by_row(spark):
    sizes = {None: 17, "": 1, "b": 300, "ä": 16, "a": 33, **{f"s{i:02}": 2 for i in range(20)}}
    rows = [(1000 * g + i, source, None if i % 7 == 3 else "Tëxt " * (i % 5), "x")
            for g, (source, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string").repartition(5)
    docs = docs.withColumn("received", row_digest("doc_id", "source", F.upper("text")))
    got = {r.doc_id: r for r in manifest(
        docs, ["doc_id", "source", "text"], "source", "doc_id", keep=["received", "tree"]).select(
        "*", siblings_digest().alias("proof"), folded("leaf").alias("same"), folded("received").alias("other")).collect()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: [r for r in rows if r[1] == s] for s in order}
    built = {s: _tree([_digest(*r[:3]) for r in sorted(trees[s])]) for s in order}
    root, above = _tree([built[s][0] for s in order])
    for s, up in zip(order, above):
        for row, proof in zip(sorted(trees[s]), built[s][1]):
            r = got.pop(row[0])
            assert (r.leaf, r.subroot, r.root, r.tree) == (_digest(*row[:3]), built[s][0], root, "x")
            assert r.proof == sha256("".join(proof + up).encode()).hexdigest()
            assert r.same == root and (r.other == root) == (not row[2])
    assert not got


def test_manifest_of_one_row_repeated_rows_and_none(spark):
    schema = "doc_id long, source string"
    (one,) = manifest(spark.createDataFrame([(1, None)], schema), ["doc_id"], "source", "doc_id").collect()
    assert one.leaf == one.subroot == one.root and one.path == []
    twice = manifest(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], schema), ["doc_id"], "source", "doc_id")
    assert twice.filter(folded("leaf") == F.col("root")).count() == 3
    assert manifest(spark.createDataFrame([], schema), ["doc_id"], "source", "doc_id").count() == 0
