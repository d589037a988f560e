"""Hard negatives for contrastive training, mined with a tree of split points.

For an anchor and each of its positives (the most similar rows of its own label),
hard negatives are the rows of other labels that are similar too, but clearly less
so than the positive: their score lies in a window below the positive's score.

The index is a tree in which every node has several split points.  A row belongs
to the subtree of the nearest one, and each split point keeps the range of its
distances to the rows of every sibling subtree.  The scores that a search still
needs form a ring around the anchor; a subtree whose distance range from any split
point cannot meet that ring is left out.  Rows of the remaining leaves are compared
exactly, so results do not depend on the index.

Scores are inner products.  One more component makes all indexed vectors equally
long, so that scores and distances have the same order.

The tree's shape comes from a sample of at most ``SAMPLE_ROWS`` rows, which also
gives each search a first bound; the distance ranges cover every row.  Leaves are
dealt out in blocks of about ``BLOCK_ROWS`` rows.  Each block is held in memory once,
while the anchors that need it stream past, so neither large leaves nor many
anchors collect in one task.

Rows with a null key, label or vector, with null or non-finite components or with
another dimension than most take no part.  A repeated key counts once, with its
smallest vector.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import stored

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 4_096
SPLIT_POINTS = 8
LEAST_LEAF = 16  # sampled rows in a leaf
ANCHORS_AT_ONCE = 256
LARGEST_SCORE = 2.0 ** 62


class Node(NamedTuple):
    """A node of the tree; ``children`` are node numbers, or leaf numbers minus one and negated."""

    points: np.ndarray
    children: list[int]


class Ranges(NamedTuple):
    """Least and greatest distance from each node's split points to the rows of each of its subtrees."""

    nearest: np.ndarray
    farthest: np.ndarray

    def widen(self, node: int, child: int, far: np.ndarray) -> None:
        points = far.shape[1]
        for side, edge in ((self.nearest, np.minimum), (self.farthest, np.maximum)):
            side[node, :points, child] = edge(side[node, :points, child], edge.reduce(far, axis=0))


class Tree:
    """Split points over vectors that one more component makes equally long."""

    def __init__(self, sample: np.ndarray, longest: float, leaf_rows: int):
        self.longest = longest
        self.nodes: list[Node] = []
        self.leaves = 0
        self.root = self._grow(self.raised(sample), leaf_rows, np.random.default_rng(11))
        self.ranges = self.no_ranges()

    def no_ranges(self) -> Ranges:
        shape = (len(self.nodes), SPLIT_POINTS, SPLIT_POINTS)
        return Ranges(np.full(shape, np.inf), np.full(shape, -np.inf))

    def raised(self, vectors: np.ndarray) -> np.ndarray:
        added = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, added])

    def _grow(self, rows: np.ndarray, leaf_rows: int, random: np.random.Generator) -> int:
        if len(rows) > leaf_rows:
            points = self._split_points(rows, random)
            side = distances(rows, points).argmin(axis=1)
            if len(points) > 1:
                number = len(self.nodes)
                self.nodes.append(Node(points, []))
                self.nodes[number].children.extend(
                    self._grow(rows[side == i], leaf_rows, random) for i in range(len(points)))
                return number
        self.leaves += 1
        return -self.leaves

    @staticmethod
    def _split_points(rows: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Rows far apart from each other; fewer than wanted if there are fewer different ones."""
        tried = rows[random.permutation(len(rows))[:SPLIT_POINTS * 50]]
        chosen, apart = [tried[0]], distances(tried, tried[:1])[:, 0]
        while len(chosen) < SPLIT_POINTS and apart.max() > 1e-6 * np.linalg.norm(tried[0]):
            chosen.append(tried[apart.argmax()])
            apart = np.minimum(apart, distances(tried, chosen[-1][None])[:, 0])
        return np.array(chosen)

    def leaf_of(self, vectors: np.ndarray, ranges: Ranges | None = None) -> np.ndarray:
        """Leaf of each row; ``ranges``, if given, are widened to take the rows in."""
        leaf = np.zeros(len(vectors), dtype=np.int64)
        waiting = [(self.root, np.arange(len(vectors)))]
        raised = self.raised(vectors)
        while waiting:
            number, rows = waiting.pop()
            if number < 0:
                leaf[rows] = -number - 1
                continue
            far = distances(raised[rows], self.nodes[number].points)
            side = far.argmin(axis=1)
            for i, child in enumerate(self.nodes[number].children):
                if (side == i).any():
                    waiting.append((child, rows[side == i]))
                    if ranges:
                        ranges.widen(number, i, far[side == i])
        return leaf

    def needed(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which leaves (columns) can hold a row that scores between ``least`` and ``most`` with each anchor."""
        lengths = (anchors ** 2).sum(axis=1) + self.longest ** 2
        slack = 1e-6 * (np.sqrt(lengths) + 1)
        outer = np.sqrt(np.maximum(lengths - 2 * least, 0)) + slack
        inner = np.sqrt(np.maximum(lengths - 2 * most, 0)) - slack
        flat = np.column_stack([anchors, np.zeros(len(anchors))])
        result = np.zeros((len(anchors), self.leaves), dtype=bool)
        waiting = [(self.root, np.flatnonzero(least <= most))]
        while waiting:
            number, rows = waiting.pop()
            if number < 0:
                result[rows, -number - 1] = True
            elif len(rows):
                node = self.nodes[number]
                far = distances(flat[rows], node.points)
                low = np.maximum(far - outer[rows, None], inner[rows, None] - far)
                high = far + outer[rows, None]
                for i, child in enumerate(node.children):
                    points = far.shape[1]
                    meets = ((self.ranges.nearest[number, :points, i] <= high)
                             & (self.ranges.farthest[number, :points, i] >= low))
                    waiting.append((child, rows[meets.all(axis=1)]))
        return result


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def best_in_windows(scores: np.ndarray, allowed: np.ndarray, least: np.ndarray, most: np.ndarray,
                    k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k highest allowed scores of each row between its limits: (rows, columns, scores), best first.

    Equal scores come in the order of the columns.
    """
    left = np.where(allowed & (scores >= least[:, None]) & (scores <= most[:, None]), scores, -np.inf)
    rows = np.arange(len(left))
    for _ in range(min(k, left.shape[1])):
        at = left.argmax(axis=1)
        value = left[rows, at]
        found = value > -np.inf
        if not found.any():
            return
        yield rows[found], at[found], value[found]
        left[rows, at] = -np.inf


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


class Index(NamedTuple):
    """Rows in blocks of leaves, with what the tasks need to search them."""

    rows: DataFrame  # id, label, vector, is_anchor, leaf, block
    shared: object  # broadcast: tree, blocks of each leaf, sampled ids, labels and vectors


def build_index(rows: DataFrame) -> Index | None:
    """Index of (id, label, vector, is_anchor) rows, or None if there are none."""
    spark = rows.sparkSession
    totals = rows.agg(F.count("*").alias("rows"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x))).alias("longest")).first()
    if not totals["rows"]:
        return None
    share = min(1.0, SAMPLE_ROWS / totals["rows"])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * share)).orderBy("id").limit(
        2 * SAMPLE_ROWS).select("id", "label", "vector").toPandas()
    if sample.empty:
        sample = rows.orderBy("id").limit(1).select("id", "label", "vector").toPandas()
    vectors = matrix(sample["vector"])
    tree = spark.sparkContext.broadcast(
        Tree(vectors, totals["longest"], max(LEAST_LEAF, int(BLOCK_ROWS / 2 * len(sample) / totals["rows"]))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.value.leaf_of(matrix(batch["vector"])))

    placed = stored(rows.mapInPandas(place, "id long, label long, vector array<double>, is_anchor boolean, leaf long"),
                    "placed-vectors")

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tree.value.no_ranges()
        for batch in batches:
            if len(batch):
                tree.value.leaf_of(matrix(batch["vector"]), own)
        at = np.nonzero(own.nearest < np.inf)
        yield pd.DataFrame({**dict(zip(("node", "point", "child"), at)), "nearest": own.nearest[at],
                            "farthest": own.farthest[at]})

    found = placed.select("vector").mapInPandas(
        ranges, "node long, point long, child long, nearest double, farthest double").groupBy(
        "node", "point", "child").agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest")).toPandas()
    full = tree.value
    at = tuple(found[c].to_numpy() for c in ("node", "point", "child"))
    full.ranges.nearest[at], full.ranges.farthest[at] = found["nearest"], found["farthest"]
    blocks = np.ones(full.leaves, dtype=np.int64)
    for row in placed.groupBy("leaf").count().collect():
        blocks[row["leaf"]] = -(-row["count"] // BLOCK_ROWS)
    first = np.concatenate([[0], blocks.cumsum()])
    starts, sizes = (F.array(*map(F.lit, values.tolist())) for values in (first[:-1], blocks))
    leaf = (F.col("leaf") + 1).cast("int")
    block = F.element_at(starts, leaf) + F.pmod(F.xxhash64("id"), F.element_at(sizes, leaf))
    return Index(placed.withColumn("block", block), spark.sparkContext.broadcast(
        (full, first, sample["id"].to_numpy(), sample["label"].to_numpy(), vectors)))


def search(index: Index, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k best rows for each window of each anchor: (anchor_id, window, row_id, score, rank).

    ``anchors`` has id, label, vector, and arrays ``least`` and ``most`` with the score
    limits of each window.  Only rows of the same or of another label count, never
    the anchor itself.
    """
    shared = index.shared
    columns = ["block", "is_query", "id", "label", "vector", "least", "most"]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each block that an anchor needs, with its windows narrowed by the sample."""
        tree, first, ids, labels, vectors = shared.value
        for batch in batches:
            for start in range(0, len(batch), ANCHORS_AT_ONCE):
                part = batch.iloc[start:start + ANCHORS_AT_ONCE]
                own = matrix(part["vector"])
                scores = own @ vectors.T
                allowed = (part["label"].to_numpy()[:, None] == labels) == same_label
                allowed &= part["id"].to_numpy()[:, None] != ids
                windows = max(map(len, part["least"]))
                # Anchors with fewer windows than others get empty ones.
                least = np.array([[*w, *[np.inf] * (windows - len(w))] for w in part["least"]])
                most = np.array([[*w, *[-np.inf] * (windows - len(w))] for w in part["most"]])
                for w in range(windows):
                    for place, (rows, _, value) in enumerate(best_in_windows(scores, allowed, least[:, w], most[:, w], k)):
                        if place == k - 1:
                            least[rows, w] = value
                needed = tree.needed(own, least.min(axis=1), most.max(axis=1))
                rows, leaves = np.nonzero(needed)
                counts = first[leaves + 1] - first[leaves]
                blocks = np.repeat(first[leaves] - np.concatenate([[0], counts.cumsum()[:-1]]), counts) + np.arange(counts.sum())
                sent = part.iloc[np.repeat(rows, counts)]
                yield sent.assign(block=blocks, is_query=True, least=list(least[np.repeat(rows, counts)]),
                                  most=list(most[np.repeat(rows, counts)]))[columns]

    schema = ("block long, is_query boolean, id long, label long, vector array<double>, least array<double>, "
              "most array<double>")
    sent = anchors.select("id", "label", "vector", "least", "most").mapInPandas(route, schema)
    none = F.lit(None).cast("array<double>")
    held = index.rows.select("block", F.lit(False).alias("is_query"), "id", "label", "vector", none.alias("least"),
                             none.alias("most"))

    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> Iterator[pd.DataFrame]:
        vectors, ids, labels = matrix(rows["vector"]), rows["id"].to_numpy(), rows["label"].to_numpy()
        for start in range(0, len(queries), ANCHORS_AT_ONCE):
            part = queries.iloc[start:start + ANCHORS_AT_ONCE]
            anchor_ids = part["id"].to_numpy()
            scores = matrix(part["vector"]) @ vectors.T
            allowed = ((part["label"].to_numpy()[:, None] == labels) == same_label) & (anchor_ids[:, None] != ids)
            windows = [[np.array([w[i] if i < len(w) else fill for w in part[side]]) for side, fill in
                        (("least", np.inf), ("most", -np.inf))] for i in range(max(map(len, part["least"])))]
            for number, (least, most) in enumerate(windows):
                for at, column, value in best_in_windows(scores, allowed, least, most, k):
                    yield pd.DataFrame({"anchor_id": anchor_ids[at], "window": number, "row_id": ids[column],
                                        "score": np.clip(value, -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)})

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Holds one block at a time; its anchors follow it."""
        block, waiting, rows = None, [], None
        for batch in batches:
            for number, part in batch.groupby("block", sort=False):
                if number != block:
                    block, waiting, rows = number, [], None
                is_query = part["is_query"].to_numpy()
                if not is_query.all():
                    waiting.append(part[~is_query])
                if is_query.any() and waiting:
                    if rows is None:
                        rows = pd.concat(waiting).sort_values("id")  # equal scores go to the smaller key
                    yield from compare(rows, part[is_query])

    found = held.unionByName(sent).repartition("block").sortWithinPartitions("block", "is_query").mapInPandas(
        stream, "anchor_id long, window int, row_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         window: tuple[int, int] = (50, 95), key: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label") -> DataFrame:
    """Hard negatives of every anchor and positive.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Vectors of whole numbers have exact scores up to 2**53.
    Positives are an anchor's best ``positives`` other rows of its label; a
    negative's score lies between the two percentages of ``window`` of the
    positive's.  Equal scores go to the smaller key.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    valid = vectors.where(F.col(key).isNotNull() & F.col(label_col).isNotNull() & finite)
    sizes = valid.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    spark = vectors.sparkSession
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    if not sizes or not sizes[0]["size"]:
        return spark.createDataFrame([], schema)
    picked = valid.where(F.size(vector) == sizes[0]["size"]).select(
        F.col(key).cast("long").alias("id"), F.struct(vector.cast("array<double>").alias("vector"),
                                                      F.col(label_col).cast("long").alias("label"),
                                                      is_anchor.alias("is_anchor")).alias("row"))
    rows = stored(picked.groupBy("id").agg(F.min("row").alias("row")).select(
        "id", "row.label", "row.vector", "row.is_anchor"), "labelled-vectors")
    index = build_index(rows)
    if index is None:
        return spark.createDataFrame([], schema)
    anchors = index.rows.where("is_anchor").select("id", "label", "vector")
    unlimited = anchors.select("*", F.array(F.lit(float("-inf"))).alias("least"), F.array(F.lit(float("inf"))).alias("most"))
    near = stored(search(index, unlimited, True, positives).select(
        "anchor_id", "rank", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = window
    score = F.col("positive_score")
    # Below zero the upper limit is under the lower one, so such positives have no negatives.
    windows = near.where(score >= 0).groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "positive_id", "positive_score", F.ceil(score.cast("double") * low / 100).cast("double").alias("least"),
        F.floor(score.cast("double") * high / 100).cast("double").alias("most")))).alias("windows"))
    limited = anchors.join(windows, anchors["id"] == windows["anchor_id"]).select(
        "id", "label", "vector", F.col("windows.least").alias("least"), F.col("windows.most").alias("most"))
    found = search(index, limited, False, negatives)
    chosen = F.element_at("windows", F.col("window") + 1)
    return found.join(windows, "anchor_id").select(
        "anchor_id", chosen["positive_id"].alias("positive_id"), "rank", F.col("row_id").alias("negative_id"),
        chosen["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"))
