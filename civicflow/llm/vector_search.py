"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns vectors into binary codes whose
Hamming distance follows their angle.  A code is split into substrings and every
substring is indexed.  Two codes within a radius agree well in at least one
substring (the pigeonhole principle), so probing the buckets near each of a
query's substrings retrieves every code within the radius; those vectors are
compared in full.  The radius is the one that holds the wanted share of true
neighbours on the sample.  Queries that find too few neighbours are repeated with
a wider one.

Vectors of different lengths are searched by largest inner product: one more
component makes all lengths equal without changing any product.

Every vector is indexed.  The query set is sent out in blocks of at most
``QUERY_BLOCK`` vectors, and each task returns its best k per query.

Vectors that are null, zero, or hold null or non-finite components take no part,
nor do rows without an id or with another dimension than most.  An id that is
repeated counts once, with its smallest vector.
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
SAMPLE_QUERIES = 400
RECALL = 0.97  # share of true neighbours, on the sample, that lie within the radius
QUERY_BLOCK = 10_000
SHARD_ROWS = 50_000
SUBSTRING_BITS = 8
MAX_BITS = 64

_VALUES = np.arange(256, dtype=np.uint8)
_APART = np.bitwise_count(_VALUES[:, None] ^ _VALUES)  # bits that differ between two substrings


def equal_lengths(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one component more, in the same order by product with any query."""
    added = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, added]) / longest


class Coder(NamedTuple):
    """Maps vectors to binary codes."""

    mean: np.ndarray
    rotation: np.ndarray
    longest: float

    def codes(self, vectors: np.ndarray, is_query: bool = False) -> np.ndarray:
        """One row of substrings per vector."""
        if is_query:
            even = np.column_stack([vectors / np.linalg.norm(vectors, axis=1)[:, None], np.zeros(len(vectors))])
        else:
            even = equal_lengths(vectors, self.longest)
        return np.packbits((even - self.mean) @ self.rotation > 0, axis=1)


def learn_coder(vectors: np.ndarray, longest: float, rounds: int = 20) -> Coder:
    """Principal directions, rotated so that taking signs loses as little as possible."""
    even = equal_lengths(vectors, longest)
    mean = even.mean(axis=0)
    _, _, directions = np.linalg.svd((even - mean).T @ (even - mean))
    bits = min(MAX_BITS, -(-vectors.shape[1] // SUBSTRING_BITS) * SUBSTRING_BITS)
    basis = np.zeros((even.shape[1], bits))
    used = min(bits, len(directions))
    basis[:, :used] = directions[:used].T
    flat = (even - mean) @ basis
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((bits, bits)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return Coder(mean, basis @ turn, longest)


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, equal ones by smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def learn_radius(coder: Coder, vectors: np.ndarray, k: int) -> int:
    """Smallest radius that holds ``RECALL`` of the true neighbours among sampled vectors."""
    queries = vectors[:SAMPLE_QUERIES]
    codes, query_codes = coder.codes(vectors), coder.codes(queries, is_query=True)
    distances = []
    for i, query in enumerate(queries):
        scores = vectors @ query
        scores[i] = -np.inf
        near = np.argsort(-scores)[:min(k, len(vectors) - 1)]
        distances.append(np.bitwise_count(codes[near] ^ query_codes[i]).sum(axis=1))
    found = np.concatenate(distances) if distances else np.zeros(0)
    return int(np.quantile(found, RECALL, method="higher")) if len(found) else codes.shape[1] * 8


class CodeIndex:
    """Rows of one shard under the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable").T
        self.sizes = [np.bincount(column, minlength=256) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        reach, more = divmod(radius, len(code))
        hit = np.zeros(len(self.codes), dtype=bool)
        for i, value in enumerate(code):
            # If no substring is this near, the differences add up to more than the radius.
            allowed = reach if i <= more else reach - 1
            hit[self.rows[i][np.repeat(_APART[value] <= allowed, self.sizes[i])]] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def usable(vector: Column) -> Column:
    """Whether a vector can take part."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(index: DataFrame, coder: Coder, queries: pd.DataFrame, radius: int, k: int) -> DataFrame:
    """The k best rows of each shard for every query."""
    sent = index.sparkSession.sparkContext.broadcast((
        queries["id"].to_numpy(), np.stack(queries["vector"].to_numpy()).astype(np.float64)))

    def shard_results(ids: np.ndarray, vectors: np.ndarray) -> Iterator[pd.DataFrame]:
        query_ids, query_vectors = sent.value
        codes = CodeIndex(coder.codes(vectors))
        for query_id, query, code in zip(query_ids, query_vectors, coder.codes(query_vectors, is_query=True)):
            rows = codes.within(code, radius)
            rows = rows[ids[rows] != query_id]
            scores = vectors[rows] @ query
            best = best_first(ids[rows], scores, k)
            if len(best):
                yield pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": scores[best]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0

        def flush() -> Iterator[pd.DataFrame]:
            rows = pd.concat(waiting)
            found = list(shard_results(rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)))
            if found:
                yield pd.concat(found)

        for batch in batches:
            if len(batch):
                waiting.append(batch)
                held += len(batch)
            if held >= SHARD_ROWS:
                yield from flush()
                waiting, held = [], 0
        if held:
            yield from flush()

    return index.mapInPandas(search, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k nearest other vectors of every row for which ``is_query`` (a condition on ``key``) holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product; equal
    scores rank by smaller id.
    """
    valid = vectors.where(F.col(key).isNotNull() & usable(F.col(vector_col)))
    sizes = valid.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    width = sizes[0]["size"] if sizes else 0
    index = stored(valid.where(F.size(vector_col) == width).groupBy(key).agg(F.min(vector_col).alias("vector"))
                   .select(F.col(key).cast("long").alias("id"), "vector", is_query.alias("is_query")), "vectors")
    totals = index.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))).alias("longest")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if totals["rows"] < 2 or not totals["queries"]:
        return index.sparkSession.createDataFrame([], schema)

    def part(column: Column, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n))

    sample = index.where(part(F.col("id"), 1_000_000) < int(1e6 * min(1.0, SAMPLE_ROWS / totals["rows"])))
    picked = sample.select("vector").limit(2 * SAMPLE_ROWS).toPandas()["vector"]
    picked = np.stack(picked.to_numpy()).astype(np.float64)
    coder = learn_coder(picked, totals["longest"])
    first_radius = learn_radius(coder, picked, k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = None
    blocks = -(-totals["queries"] // QUERY_BLOCK)
    for block in range(blocks):
        queries = index.where("is_query").where(part(F.col("id"), blocks) == block).select("id", "vector").toPandas()
        radius = first_radius
        while len(queries):
            ranked = stored(_search(index, coder, queries, radius, k).withColumn("rank", F.row_number().over(order))
                            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), "neighbours")
            wanted = min(k, totals["rows"] - 1)
            complete = {r["query_id"] for r in ranked.where(F.col("rank") == wanted).select("query_id").collect()}
            everything = radius >= coder.rotation.shape[1]
            short = queries[[q not in complete for q in queries["id"]]]
            if everything or short.empty:
                short = queries.iloc[:0]
            else:
                again = ranked.sparkSession.createDataFrame(pd.DataFrame({"query_id": short["id"]}), "query_id long")
                ranked = ranked.join(F.broadcast(again), "query_id", "left_anti")
            results = ranked if results is None else results.union(ranked)
            queries, radius = short, min(2 * radius + 1, coder.rotation.shape[1])
    return results
