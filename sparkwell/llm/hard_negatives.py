"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Candidates are dealt into blocks, and each block gets a cover tree.  One more
component brings all its vectors to the same length, so that a node's covering
radius times an anchor's length bounds how far any inner product below the
node can lie from that of its centre.  Every level's centres are centres of
the next level too, and lie farther apart than its covering radii.  The search
goes down the best node first, skips nodes whose bounds lie outside what an
anchor still looks for, and computes the exact scores of the leaves reached.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwell.llm.parcels import pack, unpack

POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these per cents of the positive's score.
SCORE_PERCENT = (50, 95)
#: Components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 256
BLOCK_VECTORS = 8192
ANCHORS_AT_ONCE = 2048
LEAF_VECTORS = 256
CHILDREN = 8
MOST_LEVELS = 16
#: Whole numbers up to here are exact as doubles.
EXACT = 2.0**53


def _vectors(rows: pa.Table, dims: int) -> np.ndarray:
    """Scaled vectors, one a row; missing components are zero."""
    lengths = np.diff(rows["values"].combine_chunks().offsets.to_numpy()) if len(rows) else np.array([], int)
    found = np.zeros((len(rows), dims))
    found[np.arange(dims) < lengths[:, None]] = np.floor(SCALE * rows["values"].combine_chunks().flatten().to_numpy().astype(float))
    return found


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which every node's points are neighbours, and the nodes, root first.

    A node is (centre, radius, start, end, first child, end of children); leaves have no children.  Centres are
    places in the new order.
    """
    order = np.arange(len(points))
    nodes = [[0, 0.0, 0, len(points), 0, 0]]
    waiting = [(0, 0, np.linalg.norm(points - points[0], axis=1))]
    while waiting:
        name, level, away = waiting.pop()
        centre, _, start, end, _, _ = nodes[name]
        nodes[name][1] = away.max()
        if end - start <= LEAF_VECTORS or level == MOST_LEVELS or not away.max():
            continue
        own = points[order[start:end]]
        owner, centres = np.zeros(len(own), int), [int(np.flatnonzero(order[start:end] == centre)[0])]
        while len(centres) < CHILDREN and away.max():
            centres.append(int(away.argmax()))
            distance = np.linalg.norm(own - own[centres[-1]], axis=1)
            nearer = distance < away
            owner[nearer] = len(centres) - 1
            away = np.where(nearer, distance, away)
        centre_names = order[start:end][centres]
        moved = np.argsort(owner, kind="stable")
        order[start:end], away = order[start:end][moved], away[moved]
        ends = np.cumsum(np.bincount(owner, minlength=len(centres)))
        nodes[name][4:] = [len(nodes), len(nodes) + len(centres)]
        for child, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
            waiting.append((len(nodes), level + 1, away[a:b]))
            nodes.append([int(centre_names[child]), 0.0, start + int(a), start + int(b), 0, 0])
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    found = np.array(nodes, float)
    found[:, 0] = place[found[:, 0].astype(int)]
    return order, found


def _plant(block: pa.Table, dims: int) -> pa.Table:
    """A block's vectors and their cover tree as one row."""
    vectors = _vectors(block, dims)
    lengths = (vectors**2).sum(1)
    if lengths.max() >= EXACT:
        raise ValueError("embeddings are too long for exact scores; scale them down")
    order, nodes = cover_tree(np.column_stack([vectors, np.sqrt(lengths.max() - lengths)]))
    columns = {"ids": block["vec_id"].to_numpy()[order], "labels": block["label"].to_numpy()[order], "vectors": vectors[order], "nodes": nodes}
    packed = {name: [pack(np.ascontiguousarray(values))] for name, values in columns.items()}
    return pa.table({"block": block["block"].slice(0, 1)} | packed)


class Wanted:
    """What anchors look for: the ``keep`` best scores of each of their ranges, among their own label or all others."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int, same_label: bool):
        self.anchors, self.labels, self.same_label = ids, labels, same_label
        self.floor, self.low, self.high = low.copy(), low, high
        self.scores = np.full((*low.shape, keep), -np.inf)
        self.ids = np.zeros((*low.shape, keep), np.int64)

    def reached(self, rows: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which anchors may still gain from scores between ``least`` and ``most``."""
        return ((most[:, None] >= self.floor[rows]) & (least[:, None] <= self.high[rows])).any(1)

    def take(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        fits = (self.labels[rows][:, None] == labels) == self.same_label
        fits &= self.anchors[rows][:, None] != ids
        for part in range(self.low.shape[1]):
            good = fits & (scores >= self.floor[rows, part][:, None]) & (scores <= self.high[rows, part][:, None])
            row, column = np.nonzero(good)
            if len(row):
                self._merge(part, rows[row], ids[column], scores[row, column])

    def _merge(self, part: int, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        keep, touched = self.scores.shape[2], np.unique(rows)
        rows = np.concatenate([np.repeat(touched, keep), rows])
        ids = np.concatenate([self.ids[touched, part].ravel(), ids])
        scores = np.concatenate([self.scores[touched, part].ravel(), scores])
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = place < keep
        self.scores[rows[best], part, place[best]] = scores[best]
        self.ids[rows[best], part, place[best]] = ids[best]
        self.floor[touched, part] = np.maximum(self.low[touched, part], self.scores[touched, part, -1])


def search(tree: dict[str, np.ndarray], anchors: np.ndarray, wanted: Wanted) -> None:
    """Fill ``wanted`` from a tree, best node first for all anchors that may gain from it."""
    nodes, vectors = tree["nodes"], tree["vectors"]
    lengths = np.sqrt((anchors**2).sum(1))
    waiting = [(-np.inf, 0, np.arange(len(anchors)), np.full(len(anchors), -np.inf), np.full(len(anchors), np.inf))]
    while waiting:
        _, name, rows, least, most = heapq.heappop(waiting)
        useful = wanted.reached(rows, least, most)
        rows = rows[useful]
        _, _, start, end, child, last_child = nodes[name].astype(int)
        if not len(rows):
            continue
        if child == last_child:
            for at in range(start, end, LEAF_VECTORS):
                part = slice(at, min(end, at + LEAF_VECTORS))
                wanted.take(rows, tree["ids"][part], tree["labels"][part], anchors[rows] @ vectors[part].T)
            continue
        children = nodes[child:last_child]
        middle = anchors[rows] @ vectors[children[:, 0].astype(int)].T
        # One more than the bound, as roots are rounded.
        reach = lengths[rows][:, None] * children[:, 1] * (1 + 1e-9) + 1
        for place in range(len(children)):
            low, high = middle[:, place] - reach[:, place], middle[:, place] + reach[:, place]
            heapq.heappush(waiting, (-high.max(), child + place, rows, low, high))


def _read_tree(row: pa.Table, dims: int) -> dict[str, np.ndarray]:
    kinds = {"ids": np.int64, "labels": np.int64, "vectors": float, "nodes": float}
    tree = {name: unpack(row[name][0], kind) for name, kind in kinds.items()}
    return tree | {"vectors": tree["vectors"].reshape(len(tree["ids"]), dims), "nodes": tree["nodes"].reshape(-1, 6)}


FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])


def _search_block(tree: pa.Table, anchors: pa.Table, dims: int, keep: int, percents: tuple[int, int] | None) -> pa.Table:
    """The block's best vectors for every anchor, or for every positive if ``percents`` are given."""
    ids, vectors = anchors["vec_id"].to_numpy(), _vectors(anchors, dims)
    if percents is None:
        positives = [[{"vec_id": None, "score": None}]] * len(anchors)
        low, high = np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf)
    else:
        positives = anchors["positives"].to_pylist()
        most = max(map(len, positives))
        # An empty range for anchors with fewer positives.
        low, high = np.full((len(ids), most), np.inf), np.full((len(ids), most), -np.inf)
        for row, found in enumerate(positives):
            for part, positive in enumerate(found):
                low[row, part] = -(-percents[0] * positive["score"] // 100)
                high[row, part] = percents[1] * positive["score"] // 100
    wanted = Wanted(ids, anchors["label"].to_numpy(), low, high, keep, percents is None)
    search(_read_tree(tree, dims), vectors, wanted)
    columns: dict[str, list] = {name: [] for name in FOUND.names}
    for row, part, place in zip(*np.nonzero(np.isfinite(wanted.scores))):
        positive = positives[row][part]
        values = (ids[row], positive["vec_id"], positive["score"], wanted.ids[row, part, place], int(wanted.scores[row, part, place]))
        for name, value in zip(FOUND.names, values):
            columns[name].append(value)
    return pa.table(columns, FOUND)


def _best(found: DataFrame, keys: list[str], keep: int) -> DataFrame:
    best_first = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    score_percent: tuple[int, int] = SCORE_PERCENT, block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its ``positives`` best vectors of the same label.

    ``vectors`` has vec_id, label and embedding.  Scores are inner products of the vectors after every component
    is scaled and rounded down; higher ones come first, ties by smaller ``vec_id``.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.  Rows without id, label or vector, or with
    a component that is missing or not finite, take no part.  An id on several rows counts once, with its
    smallest label and vector.  Vectors shorter than others end in zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    once = usable.groupBy("vec_id").agg(
        F.min(F.struct(F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("values"))).alias("row")
    ).select(F.col("vec_id").cast("bigint").alias("vec_id"), "row.label", "row.values", is_anchor.alias("is_anchor"))
    size = once.agg(F.count("*"), F.max(F.size("values")), F.count_if("is_anchor")).first()
    dims = size[1] or 0
    blocks, groups = max(1, -(-size[0] // block_vectors)), max(1, -(-size[2] // ANCHORS_AT_ONCE))

    dealt = once.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).drop("is_anchor")
    trees = dealt.groupBy("block").applyInArrow(
        lambda block: _plant(block, dims), "block int, ids binary, labels binary, vectors binary, nodes binary"
    ).checkpoint()
    every_group = trees.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).groupBy("block", "group")
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")
    anchors = once.where("is_anchor").drop("is_anchor").withColumn("group", group)

    def found(asking: DataFrame, keep: int, percents: tuple[int, int] | None) -> DataFrame:
        everywhere = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("block", "group")

        def search_block(tree: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(tree) or not len(rows):
                return pa.table({name: [] for name in FOUND.names}, FOUND)
            return _search_block(tree, rows, dims, keep, percents)

        return every_group.cogroup(everywhere).applyInArrow(search_block, ", ".join(f"{name} bigint" for name in FOUND.names))

    nearest = _best(found(anchors, positives, None), ["anchor_id"], positives)
    listed = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    mined = found(anchors.join(listed, "vec_id"), negatives, score_percent)
    return _best(mined, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
