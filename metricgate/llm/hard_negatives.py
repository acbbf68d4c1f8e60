"""Hard negatives: for an anchor and one of its positives, the closest rows of other labels that are not too close.

Closeness is the inner product. One more component gives all candidates of a
tree the same length, and then the largest inner product belongs to the nearest
candidate. So candidates are kept in cover trees: a node covers its points
within a radius, its children lie apart from each other and cover them within
smaller ones. Centre, radius and the anchor's length bound the inner product
with everything below a node from above and below.

A search takes an anchor's leaves in the order of their bounds, leaves out those
that lie outside the window of wanted scores or below what was found, and
computes the others exactly. Anchors go through the trees in blocks: a task
takes a block through a few trees and returns each anchor's best rows among
them. Copies of one vector are spread over all trees, and a tree keeps no more of
them than a result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricgate.session import work_dir
from metricgate.sources.tables import store_table

# Candidates in a tree, trees that a task searches in a row, and anchors that it takes with it.
TREE_ROWS = 2048
SPAN_TREES = 4
BLOCK_ANCHORS = 1024
# Nodes with fewer points are leaves, and children with fewer are kept together.
LEAF_ROWS = 64
LEAST_CHILD = 8
# Each level covers its points within this share of the radius above it.
_SHRINK = 0.7
# Bounds are widened by this share, against rounding.
_SLACK = 1e-9

TREE_SCHEMA = ("span int, ids array<long>, labels array<long>, vectors array<double>, "
               "centres array<int>, radii array<double>, parents array<int>, leaf_nodes array<int>, leaf_ends array<int>")


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """(centres, radii, parents, leaf nodes, rows of each leaf) of a cover tree over at least one vector.

    Parents come before their children; the root is its own parent.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])

    def distances(rows: np.ndarray, centre: int) -> np.ndarray:
        apart = points[rows] - points[centre]
        return np.sqrt(np.einsum("ij,ij->i", apart, apart))

    every = np.arange(len(points))
    nodes, leaves = [(0, float(distances(every, 0).max()), 0)], []
    waiting = [(0, every)]
    while waiting:
        node, rows = waiting.pop()
        centre, radius, _ = nodes[node]
        if len(rows) <= LEAF_ROWS or not radius:
            leaves.append((node, rows))
            continue
        # Centres lie further apart than the new radius; each takes the rows around it that are left.
        left, few, around = rows, [], centre
        while len(left):
            away = distances(left, around)
            near = away <= radius * _SHRINK
            if near.sum() < LEAST_CHILD:
                few.append(left[near])
            else:
                nodes.append((around, float(away[near].max()), node))
                waiting.append((len(nodes) - 1, left[near]))
            left = left[~near]
            around = int(left[0]) if len(left) else around
        if few:
            leaves.append((node, np.concatenate(few)))
    centres, radii, parents = map(np.array, zip(*nodes))
    return centres, radii, parents, np.array([node for node, _ in leaves]), [rows for _, rows in leaves]


def _build_trees(copies: int):
    """A function that makes the rows of one tree into its single stored row."""
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Of a repeated id, the row with the smallest label and vector stands for all.
        rows = rows.assign(order=rows["vector"].map(tuple)).sort_values(["vec_id", "label", "order"])
        rows = rows.drop_duplicates("vec_id")
        rows = rows[rows.groupby(["order", "label"]).cumcount() < copies]
        width = max(map(len, rows["order"]))
        vectors = np.array([v + (0.0,) * (width - len(v)) for v in rows["order"]]).reshape(len(rows), width)
        centres, radii, parents, leaf_nodes, leaves = cover_tree(vectors)
        # Rows are stored leaf by leaf, so that a leaf is one stretch of them.
        order = np.concatenate(leaves)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return pd.DataFrame({
            "span": [key[0] // SPAN_TREES], "ids": [rows["vec_id"].to_numpy()[order]],
            "labels": [rows["label"].to_numpy()[order]], "vectors": [vectors[order].ravel()],
            "centres": [place[centres]], "radii": [radii], "parents": [parents], "leaf_nodes": [leaf_nodes],
            "leaf_ends": [np.cumsum([len(leaf) for leaf in leaves])]})
    return build


@dataclass
class Queries:
    """Searches to run side by side: a vector each, whose rows to find, and the window of scores to find them in."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    # A row's score times 100 must lie between these.
    low: np.ndarray
    high: np.ndarray


class Best:
    """The best ``most`` rows of each query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, most: int):
        self.most, self.least = most, np.full(queries, -np.inf)
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        query, score, row = (np.concatenate(pair) for pair in (
            (self.query, query), (self.score, score), (self.id, row)))
        order = np.lexsort((row, -score, query))
        query, score, row = query[order], score[order], row[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.most - 1
        self.least[query[full]] = score[full]
        kept = rank < self.most
        self.query, self.score, self.id = query[kept], score[kept], row[kept]


def search_tree(tree: dict[str, np.ndarray], queries: Queries, best: Best) -> None:
    """Add to ``best`` what one tree holds for the queries."""
    ids, labels, width = tree["ids"], tree["labels"], max(1, queries.vectors.shape[1])
    vectors = tree["vectors"].reshape(len(ids), -1)
    if vectors.shape[1] != width:
        # A shorter vector counts as followed by zeros.
        common = min(vectors.shape[1], width)
        vectors = np.pad(vectors[:, :common], ((0, 0), (0, width - common)))
    reach = np.sqrt(np.einsum("ij,ij->i", queries.vectors, queries.vectors))[:, None] * tree["radii"]
    middle = queries.vectors @ vectors[tree["centres"]].T
    reach += _SLACK * (np.abs(middle) + reach)
    highest, lowest = middle + reach, middle - reach
    for node, parent in enumerate(tree["parents"]):
        np.minimum(highest[:, node], highest[:, parent], out=highest[:, node])
        np.maximum(lowest[:, node], lowest[:, parent], out=lowest[:, node])
    highest, lowest = highest[:, tree["leaf_nodes"]], lowest[:, tree["leaf_nodes"]]
    outside = (100 * highest < queries.low[:, None]) | (100 * lowest > queries.high[:, None])
    promise = np.where(outside, -np.inf, np.minimum(highest, queries.high[:, None] / 100 * (1 + _SLACK) + _SLACK))
    order = np.argsort(-promise, axis=1, kind="stable")
    starts = np.append(0, tree["leaf_ends"])
    for turn in range(order.shape[1]):
        leaf = order[:, turn]
        promised = promise[np.arange(len(leaf)), leaf]
        asked = np.flatnonzero((promised >= best.least) & (promised > -np.inf))
        if not len(asked):
            break
        found = []
        for number in np.unique(leaf[asked]):
            some, rows = asked[leaf[asked] == number], slice(starts[number], starts[number + 1])
            score = queries.vectors[some] @ vectors[rows].T
            wanted = ((labels[rows] == queries.labels[some, None]) == queries.same_label) & (
                ids[rows] != queries.ids[some, None]) & (score >= best.least[some, None]) & (
                100 * score >= queries.low[some, None]) & (100 * score <= queries.high[some, None])
            query, row = np.nonzero(wanted)
            found.append((some[query], score[query, row], ids[rows][row]))
        best.add(*map(np.concatenate, zip(*found)))


def _search(positives: int | None, negatives: int, low: float, high: float):
    """A function that takes blocks of anchors through the trees beside them.

    With ``positives`` it finds that many rows of the anchor's label, else the negatives of each positive known.
    """
    def prepare(anchors: list[dict]) -> tuple[Queries, np.ndarray]:
        scores = [[None] if positives else [p["score"] for p in a["positives"]] for a in anchors]
        of = np.repeat(np.arange(len(anchors)), [len(s) for s in scores])
        width = max(len(a["vector"]) for a in anchors)
        vectors = np.array([a["vector"] + [0.0] * (width - len(a["vector"])) for a in anchors]).reshape(len(anchors), width)
        score = np.array([s for each in scores for s in each], float)
        bounds = (np.full(len(of), -np.inf), np.full(len(of), np.inf)) if positives else (low * score, high * score)
        return Queries(np.array([a["vec_id"] for a in anchors])[of], np.array([a["label"] for a in anchors])[of],
                       vectors[of], bool(positives), *bounds), of

    def result(anchors: list[dict], of: np.ndarray, best: Best) -> pa.RecordBatch:
        first = np.searchsorted(of, of)
        chosen = [None if positives else anchors[a]["positives"][q - first[q]] for q, a in
                  ((int(q), int(of[q])) for q in best.query)]
        return pa.record_batch({
            "anchor_id": pa.array([anchors[of[q]]["vec_id"] for q in best.query], pa.int64()),
            "positive_id": pa.array([c and c["id"] for c in chosen], pa.int64()),
            "positive_score": pa.array([c and c["score"] for c in chosen], pa.float64()),
            "id": pa.array(best.id), "score": pa.array(best.score)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if (row["block"].as_py(), row["span"].as_py()) != block:
                    if block is not None:
                        yield result(anchors, of, best)
                    block, anchors = (row["block"].as_py(), row["span"].as_py()), row["anchors"].as_py()
                    queries, of = prepare(anchors)
                    best = Best(len(of), positives or negatives)
                if len(of):
                    search_tree({name: row[name].values.to_numpy(zero_copy_only=False) for name in
                                 ("ids", "labels", "vectors", "centres", "radii", "parents", "leaf_nodes", "leaf_ends")},
                                queries, best)
        if block is not None:
            yield result(anchors, of, best)
    return run


_FOUND = "anchor_id long, positive_id long, positive_score double, id long, score double"


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: float = 30, high: float = 90) -> DataFrame:
    """The hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks the anchors among its rows. A
    score is the inner product with the anchor. An anchor's positives are the ``positives`` best other rows
    of its label. Its negatives for one of them are the ``negatives`` best rows of other labels that score
    between ``low`` and ``high`` percent of it. Of equal scores the smaller ``vec_id`` comes first. Where fewer rows
    qualify, all are returned; an anchor without positives gives none.

    Rows take no part if their id, label or vector is null or a component is null, NaN or infinite. Rows that
    repeat an id count once. A shorter vector counts as followed by zeros. Other columns are ignored.
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), numbers.alias("vector"), is_anchor.alias("anchor"))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    trees, blocks = -(-size["rows"] // TREE_ROWS) or 1, -(-size["anchors"] // BLOCK_ANCHORS) or 1
    spans = -(-trees // SPAN_TREES)
    forest = store_table(
        rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int").alias("tree"))
        .groupBy("tree").applyInPandas(_build_trees(max(positives + 1, negatives)), TREE_SCHEMA),
        work_dir(spark, "cover_trees"))

    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.label", "row.vector")

    def through_trees(anchors: DataFrame, wanted: int | None) -> DataFrame:
        """Each block of anchors beside every span of trees, a few trees to a task."""
        packed = anchors.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")).agg(
            F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
        dealt = packed.select("*", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))).alias("span"))
        # The anchors are there once for every span: a broadcast of them would grow with the square of the table.
        return dealt.hint("merge").join(forest.repartition(spans, "span"), "span").mapInArrow(
            _search(wanted, negatives, low, high), _FOUND)

    def ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = ranked(through_trees(anchors, positives), ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    known = store_table(anchors.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), work_dir(spark, "anchors"))
    return ranked(through_trees(known, None), ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
