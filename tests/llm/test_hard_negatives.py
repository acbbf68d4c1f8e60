"""Hard negatives against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from metricgate.llm import hard_negatives
from metricgate.llm.hard_negatives import cover_tree, mine_hard_negatives

NAN = float("nan")


def made_up_vectors(seed: int) -> list[tuple]:
    """Invented rows in clusters, with copies, ties, zeros, unusable vectors and missing labels."""
    draw = np.random.default_rng(seed)
    centres = draw.integers(-40, 40, (6, 5))
    rows = [(int(i), [float(x) for x in centres[i % 6] + draw.integers(-3, 4, 5)], int(i * 7 % 4)) for i in draw.permutation(700)]
    rows += [(1000 + i, [9.0, 9.0, 9.0, 9.0, 9.0], i % 2) for i in range(150)]
    return rows + [(2000, None, 1), (2001, [1.0, None, 1.0, 1.0, 1.0], 1), (2002, [NAN] * 5, 1), (2003, [float("inf")] * 5, 1),
                   (2004, [1.0] * 5, None), (None, [1.0] * 5, 1), (2005, [0.0] * 5, 1), (2006, [50.0, 50.0], 2), (2010, [3.0] * 5, 77)]


def by_all_products(rows: list[tuple], positives: int, negatives: int) -> set[tuple]:
    rows = [(i, v + [0.0] * (5 - len(v)), l) for i, v, l in rows
            if None not in (i, v, l) and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-float(np.dot(vector, v)), i, l) for i, v, l in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return out


@pytest.mark.parametrize("sizes", [(2048, 4, 1024), (100, 2, 16)])
def test_equal_to_all_inner_products(spark, monkeypatch, sizes):
    for name, size in zip(["TREE_ROWS", "SPAN_TREES", "BLOCK_ANCHORS"], sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = made_up_vectors(sizes[0])
    table = spark.createDataFrame([(*r, "mine") for r in rows + rows[:40]], "vec_id long, embedding array<double>, label int, score string")
    got = mine_hard_negatives(table, table["vec_id"] % 10 == 0, positives=3, negatives=4).collect()
    assert {tuple(r) for r in got} == by_all_products(rows, 3, 4) and len({tuple(r) for r in got}) == len(got) > 0


def test_nodes_cover_their_leaves():
    vectors = np.array([v for i, v, l in made_up_vectors(3) if v and i is not None and i < 2000], float)
    squares = (vectors ** 2).sum(1)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    centres, radii, parents, nodes, leaves = cover_tree(vectors)
    assert sorted(np.concatenate(leaves)) == list(range(len(vectors))) and len(leaves) > 5
    for node, rows in zip(nodes, leaves):
        while True:
            assert np.linalg.norm(points[rows] - points[centres[node]], axis=1).max() <= radii[node] + 1e-9
            if node == parents[node]:
                break
            node = parents[node]


def test_tables_without_rows_or_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 0)], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(table.limit(0), table["vec_id"] == 1).count() == 0
    assert mine_hard_negatives(table, table["vec_id"] == 2).count() == 0
    assert mine_hard_negatives(table, table["vec_id"] == 1).count() == 0


def test_anchors_are_not_broadcast_for_every_span(spark, capsys):
    table = spark.createDataFrame(made_up_vectors(1), "vec_id long, embedding array<double>, label int")
    found = mine_hard_negatives(table, table["vec_id"] % 10 == 0)
    found.explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
