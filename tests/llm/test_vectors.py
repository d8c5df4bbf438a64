"""Embedding operators against brute force over small tables made up for the tests."""

import numpy as np
import pytest

from flowstats.llm.close_vectors import close_vectors
from flowstats.llm.hard_negatives import hard_negatives

ODD = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]


def _unit(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _expected(ids, units, least):
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    component = np.arange(len(ids))
    while True:
        reach = np.array([min([component[i], *component[linked[i]]]) for i in range(len(ids))])
        if (reach == component).all():
            return {i: (int(n), ids[c]) for i, n, c in zip(ids, linked.sum(axis=1), component)}
        component = reach


@pytest.mark.parametrize("kind", ["float", "double"])
def test_close_vectors_equal_brute_force(spark, kind):
    random = np.random.default_rng(3)
    centres = _unit(random.standard_normal((30, 16)))
    # One tight group, and groups whose members stand up to about 40 degrees apart.
    rows = np.concatenate([
        centres, centres[:1] + 0.02 * random.standard_normal((150, 16)),
        *[centres[i] + spread * random.standard_normal((12, 16)) for i, spread in ((1, .04), (2, .06), (3, .08))],
        random.standard_normal((200, 16)), 7 * centres[5:6], centres[6:7]])
    rows = rows.astype(np.float32 if kind == "float" else np.float64)
    data = [(i, [float(x) for x in row], i) for i, row in enumerate(rows)]
    data += [(1000 + i, row, i) for i, row in enumerate(ODD)] + [(None, [1.0, 2.0], 0), (2000, [2.0, 4.0], 0)]
    table = spark.createDataFrame(data, f"vec_id long, embedding array<{kind}>, node int")
    got = {r.vec_id: r for r in close_vectors(table).collect()}
    assert len(got) == len(data)
    expected = _expected(list(range(len(rows))), _unit(rows.astype(np.float64)), 0.9)
    links = sum(n for n, _ in expected.values())
    assert sum(got[i].n_links for i in expected) >= 0.99 * links
    assert all(got[i].n_links <= n for i, (n, _) in expected.items())
    assert np.mean([got[i].component_id == c for i, (_, c) in expected.items()]) > 0.99
    assert all(got[i].n_links >= 150 for i in range(30, 180)) and {got[i].component_id for i in range(30, 180)} == {0}
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i and 1000 <= i < 2000)
    assert (got[None].n_links, got[None].component_id, got[2000].kept) == (1, 2000, True)


def test_close_vectors_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert close_vectors(table).collect() == []


def _mined(rows, anchors):
    """rows: id -> (label, whole-number vector)."""
    out = []
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, of) for i, (of, v) in rows.items()
                        if i != a and len(v) == len(vector))
        for score, p, of in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("flowstats.llm.hard_negatives.TILE", 64)
    monkeypatch.setattr("flowstats.llm.hard_negatives.ANCHORS", 8)
    random = np.random.default_rng(5)
    vectors = _unit(random.standard_normal((20, 4)))[random.integers(0, 20, 300)]  # many ties
    data = [(i, int(random.integers(0, 3)), [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    data += [(300, 1, [3e9, 0.0, 1.0, 2.0], "x"), (301, 1, [1.0, 0.5], "x"), (310, 2, [1.0, 0.25], "x"), (320, 1, [1.0, 0.5], "x")]
    odd = [(400 + i, 1, v, "x") for i, v in enumerate(ODD) if v not in ([], [0.0] * 16)]
    odd += [(None, 1, [1.0] * 4, "x"), (410, None, [1.0] * 4, "x"), data[0]]
    table = spark.createDataFrame(data + odd, "vec_id long, label int, embedding array<double>, anchor string")
    got = hard_negatives(table, table.vec_id % 10 == 0).collect()
    rows = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v, _ in data}
    top = 2 ** 63 - 1
    expected = [tuple(min(top, x) for x in r) for r in _mined(rows, [i for i in rows if i % 10 == 0])]
    assert sorted(map(tuple, got)) == expected and len(expected) > 100


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(table, table.vec_id % 10 == 0).collect() == []


def test_copies_of_anchors_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, i % 2, [1.0, float(i)]) for i in range(20)],
                                  "vec_id long, label int, embedding array<float>")
    plan = hard_negatives(table, table.vec_id % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [block" in plan
