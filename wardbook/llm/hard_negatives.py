"""Hard-negative mining: rows of another label almost as close as a true match.

Candidates lie in blocks.  Each block gets one more dimension that makes all
norms equal, so that a large inner product means a small angle, and becomes a cover
tree: a node's centre and the angle that covers all rows below it bound their inner
products with any anchor.  A best-first descent takes the most promising node, skips
those whose bounds lie outside what an anchor still looks for, and scores the rows
of the leaves exactly.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.tables import stored
from wardbook.llm.vectors import matrix

POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these shares of the positive's, in percent.
LOW_PERCENT, HIGH_PERCENT = 50, 95
#: Rows of one task's tree, and anchors that search it together.
BLOCK_ROWS = 65_536
ANCHORS_AT_ONCE = 8_192
LEAF_ROWS = 128
CHILDREN = 24
MOST_LEVELS = 40
#: Bounds are widened by this angle, far more than any rounding error.
SLACK = 1e-4


@dataclass
class Node:
    """Rows ``first`` to ``last`` of a tree lie within ``angle`` of ``centre``."""

    first: int
    last: int
    centre: np.ndarray
    angle: float
    children: list[Node]


class CoverTree:
    """Rows in an order in which every node's rows are neighbours."""

    def __init__(self, x: np.ndarray, exact: type):
        norms = (x.astype(float) ** 2).sum(axis=1)
        self.norm = math.sqrt(norms.max(initial=0)) or 1.0
        lifted = np.column_stack([x, np.sqrt(np.maximum(self.norm**2 - norms, 0))]) / self.norm
        self.order = np.arange(len(x))
        self.root = self._node(lifted, 0, lifted[0])
        self.x = x[self.order].astype(exact)

    def _node(self, points: np.ndarray, first: int, centre: np.ndarray, depth: int = 0) -> Node:
        """Split the rows from ``first`` on, one for each of ``points``, until a level's angle is half the last."""
        away = points @ centre
        node = Node(first, first + len(points), centre, math.acos(max(-1.0, min(1.0, away.min()))) + SLACK, [])
        if len(points) <= LEAF_ROWS or node.angle <= 2 * SLACK or depth == MOST_LEVELS:
            return node
        centres, nearest, closeness = [centre], np.zeros(len(points), np.int64), away
        while len(centres) < CHILDREN and closeness.min() < math.cos(node.angle / 2):
            centres.append(points[closeness.argmin()])
            new = points @ centres[-1]
            nearest[new > closeness] = len(centres) - 1
            closeness = np.maximum(closeness, new)
        order = np.argsort(nearest, kind="stable")
        rows = slice(first, first + len(points))
        self.order[rows] = self.order[rows][order]
        counts = np.bincount(nearest, minlength=len(centres))
        if counts.max() == len(points):
            return node
        at = 0
        for c, n in zip(centres, counts):
            if n:
                node.children.append(self._node(points[order[at : at + n]], first + at, c, depth + 1))
                at += n
        return node


def search(
    tree: CoverTree, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray,
    low: np.ndarray, high: np.ndarray, most: int, same_label: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and window the ``most`` highest scores within it, and their rows' ids.

    ``low`` and ``high`` have a row per anchor and a column per window.  Scores come in
    falling order, ties by id; places without a row have the score -inf.
    """
    ids, labels = ids[tree.order], labels[tree.order]
    scores = np.full((*low.shape, most), -np.inf)
    rows = np.zeros(scores.shape, np.int64)
    reach = np.linalg.norm(anchors.astype(float), axis=1) * tree.norm
    exact = anchors.astype(tree.x.dtype)

    def wanted(which: np.ndarray, least: np.ndarray, highest: np.ndarray) -> np.ndarray:
        """Whether rows with scores from ``least`` to ``highest`` can still be of use to these anchors."""
        floor = np.maximum(low[which], scores[which, :, -1])
        return ((highest[:, None] >= floor) & (least[:, None] <= high[which])).any(axis=1)

    def bounds(node: Node, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.maximum(reach[which], 1e-300)
        angle = np.arccos(np.clip(anchors[which] @ node.centre[:-1] * tree.norm / size, -1, 1))
        return size * np.cos(np.minimum(angle + node.angle, np.pi)), size * np.cos(np.maximum(angle - node.angle, 0))

    everyone = np.arange(len(anchors))
    queue = [(0.0, 0, tree.root, everyone, *bounds(tree.root, everyone))]
    made = 1
    while queue:
        _, _, node, which, least, highest = heapq.heappop(queue)
        which = which[wanted(which, least, highest)]
        if not len(which):
            continue
        for child in node.children:
            least, highest = bounds(child, which)
            keep = wanted(which, least, highest)
            if keep.any():
                heapq.heappush(queue, (-float(highest[keep].max()), made, child, which[keep], least[keep], highest[keep]))
                made += 1
        if node.children:
            continue
        part = slice(node.first, node.last)
        found = exact[which] @ tree.x[part].T
        fits = (labels[part] == anchor_labels[which, None]) == same_label
        fits &= ids[part] != anchor_ids[which, None]
        for w in range(low.shape[1]):
            value = np.where(fits & (found >= low[which, w, None]) & (found <= high[which, w, None]), found, -np.inf).astype(float)
            better = value.max(axis=1) >= np.maximum(scores[which, w, -1], np.finfo(float).min)
            to = which[better]
            if not len(to):
                continue
            value = np.concatenate([scores[to, w], value[better]], axis=1)
            of = np.concatenate([rows[to, w], np.broadcast_to(ids[part], (len(to), node.last - node.first))], axis=1)
            first = np.lexsort((of, -value))[:, :most]
            scores[to, w], rows[to, w] = np.take_along_axis(value, first, 1), np.take_along_axis(of, first, 1)
    return scores, rows


def _first_of_each_id(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["x"])
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*x.T[::-1], labels, ids))
        order = order[np.concatenate([[True], ids[order][1:] != ids[order][:-1]])]
    return ids[order], labels[order], x[order]


FOUND = "anchor_id bigint, place int, row_id bigint, score bigint"


def _searched(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, most: int, same_label: bool) -> DataFrame:
    """The best ``most`` rows per anchor and window of each block: columns of FOUND.

    ``anchors`` has vec_id, label, x and ``windows``, a list of lowest and highest scores.
    """

    def find(key, queries: pa.Table, block: pa.Table) -> pa.Table:
        names = [c.split()[0] for c in FOUND.split(", ")]
        if not queries.num_rows or not block.num_rows:
            return pa.table({n: pa.array([], pa.int32() if n == "place" else pa.int64()) for n in names})
        ids, labels, x = _first_of_each_id(block)
        anchors = matrix(queries["x"])
        largest = math.prod(math.sqrt(float((v.astype(float) ** 2).sum(axis=1).max())) for v in (x, anchors))
        tree = CoverTree(x, np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64)
        windows = queries["windows"].combine_chunks()
        width = windows.value_lengths().to_numpy()
        shape = (len(anchors), int(width.max()))
        place = np.arange(shape[1]) < width[:, None]
        # An anchor with fewer windows gets empty ones.
        low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
        low[place], high[place] = (windows.flatten().field(f).to_numpy() for f in ("low", "high"))
        own = queries["vec_id"].to_numpy()
        scores, found = search(tree, ids, labels, anchors, own, queries["label"].to_numpy(), low, high, most, same_label)
        anchor, window, rank = np.nonzero(scores > -np.inf)
        columns = own[anchor], window.astype(np.int32), found[anchor, window, rank], scores[anchor, window, rank].astype(np.int64)
        return pa.table(dict(zip(names, columns)))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    group = F.pmod(F.xxhash64("vec_id", F.lit("group")), F.lit(groups)).cast("int")
    queries = anchors.select(every(blocks).alias("block"), group.alias("group"), "vec_id", "label", "x", "windows")
    dealt = rows.select(block.alias("block"), every(groups).alias("group"), "vec_id", "label", "x")
    return queries.groupBy("block", "group").cogroup(dealt.groupBy("block", "group")).applyInArrow(find, FOUND)


def mine(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT,
) -> DataFrame:
    """Hard negatives for the closest rows of each anchor's label.

    ``rows`` has vec_id, label and whole numbers ``x``; ``anchors`` has the vec_ids to
    search for.  A score is an inner product.  An anchor's positives are the
    ``positives`` highest-scoring other rows of its label.  For each, the result has
    the first ``negatives`` rows of other labels that score between the two shares of
    the positive's score: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Ties go to the smaller id.

    Rows with a null in vec_id, label or x, and those whose vector has another length
    than most, take no part.  Of rows that share an id, the one with the least
    label and vector counts.
    """
    whole = rows.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), F.col("x").cast("array<bigint>").alias("x")
    ).where("vec_id IS NOT NULL AND label IS NOT NULL AND size(x) > 0")
    whole = stored(whole, "vectors")
    sizes = whole.groupBy(F.size("x").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    n, d = (sizes.n, sizes.d) if sizes else (0, 0)
    whole = whole.where(F.size("x") == d)
    chosen = stored(
        whole.join(anchors.select(F.col("vec_id").cast("bigint").alias("vec_id")).distinct(), "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "x")).alias("r"))
        .select("vec_id", "r.*"),
        "anchors",
    )
    # Every core gets a block; the number of blocks changes only who does the work.
    blocks = max(math.ceil(n / BLOCK_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n / LEAF_ROWS)), 1)
    groups = max(math.ceil(chosen.count() / ANCHORS_AT_ONCE), 1)

    window = F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"))
    close = _searched(whole, chosen.withColumn("windows", F.array(window)), blocks, groups, positives, same_label=True)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")
    close = (
        close.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= positives)
        .groupBy("anchor_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("p"))
    )
    close = stored(close, "positives")
    score = lambda p, percent: p.positive_score * percent / 100.0
    windows = F.transform("p", lambda p: F.struct(score(p, low_percent).alias("low"), score(p, high_percent).alias("high")))
    looking = chosen.join(close.select(F.col("anchor_id").alias("vec_id"), windows.alias("windows")), "vec_id")
    found = _searched(whole, looking, blocks, groups, negatives, same_label=False)

    first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id")
    return (
        found.withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= negatives)
        .join(close, "anchor_id")
        .withColumn("positive", F.element_at("p", F.col("place") + 1))
        .select(
            "anchor_id",
            "positive.positive_id",
            "rank",
            F.col("row_id").alias("negative_id"),
            "positive.positive_score",
            F.col("score").alias("negative_score"),
        )
    )
