"""Text quality classifier: logistic regression over hashed word n-grams.

A text becomes the counts of its single tokens and token pairs, hashed into a
fixed number of slots and scaled to unit length.  The weights are learned with
follow-the-regularised-leader updates, which keep unused slots at exactly zero.
Partitions of the labelled sample learn side by side and their weights are
averaged, so training is spread over the cluster and only one bounded weight
vector reaches the Spark driver.  Scoring is a sparse dot product per text.

A null text counts as empty; an empty text is scored by the intercept alone.
Labelled rows with a null label or key are ignored, repeated labels count once,
and contradictory labels of one key are dropped.  Without usable labels every
score is 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.hashing import TokenHashes

HASH_BITS = 18
#: At most about this many labelled texts are used to fit; enough for 2^18 weights.
MAX_TRAINING_ROWS = 20_000
#: Each learner sees about this many texts before the weights are averaged.
ROWS_PER_SHARD = 4_000
EPOCHS = 3

# Runs of word characters, or runs of other characters, without white space.
TOKEN = re.compile(r"\w+|[^\w\s]+")
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Any token that follows itself makes this one pair, so stuttering texts share a feature.
SAME_AGAIN = np.uint64(0xD6E8FEB86659FD93)


def features(text: str | None, hashes: TokenHashes, bits: int = HASH_BITS) -> tuple[np.ndarray, float]:
    """Slots of the text's tokens and token pairs, with repeats, and the value each occurrence has.

    Slot 0 is the intercept and not among them.
    """
    tokens = TOKEN.findall((text or "").lower())
    single = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens)) * PAIR_FACTOR
    pairs = (single[:-1] ^ (single[1:] >> np.uint64(7))) * PAIR_FACTOR
    pairs[single[:-1] == single[1:]] = SAME_AGAIN
    slots = np.concatenate([single, pairs]) >> np.uint64(64 - bits)
    return np.maximum(slots, 1).astype(np.int64), 1.0 / max(len(slots), 1) ** 0.5


class FollowTheRegularisedLeader:
    """Per-coordinate online logistic regression with L1 and L2 penalties."""

    def __init__(self, size: int, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(size)
        self.n = np.zeros(size)

    def weights(self, slots: np.ndarray) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update from a text given as distinct slots with their values."""
        w = self.weights(slots)
        error = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label
        gradient = error * values
        n = self.n[slots]
        grown = n + gradient ** 2
        self.z[slots] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[slots] = grown


class QualityModel(NamedTuple):
    weights: np.ndarray  # float32, one per slot; the first is the intercept
    bits: int


def with_scores(docs: DataFrame, model: QualityModel, text_col: str = "text",
                score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for every text, in column ``score_col``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # 2^bits floats

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        (weights, bits), hashes = sent.value, TokenHashes()
        for texts in batches:
            logits = np.empty(len(texts))
            for i, text in enumerate(texts):
                slots, value = features(text, hashes, bits)
                logits[i] = weights[0] + weights[slots].sum(dtype=np.float64) * value
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -35, 35))))

    return docs.withColumn(score_col, score(F.col(text_col)))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
          bits: int = HASH_BITS, epochs: int = EPOCHS, shards: int = 1) -> QualityModel:
    """Fit on all rows of ``labelled`` (texts with 0/1 labels); the caller bounds their number."""
    size = 1 << bits

    def fit(batches):
        learner, hashes = FollowTheRegularisedLeader(size), TokenHashes()
        rows = []
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                slots, value = features(text, hashes, bits)
                distinct, counts = np.unique(slots, return_counts=True)
                rows.append((np.append(distinct, 0), np.append(counts * value, 1.0), int(label)))
        order = np.random.default_rng(3)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                learner.learn(*rows[i])
        if rows:
            w = learner.weights(np.arange(size))
            used = np.flatnonzero(w)
            yield pd.DataFrame({"slot": used, "weight": w[used]})
            yield pd.DataFrame({"slot": [-1], "weight": [1.0]})

    rows = (labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
            .where(F.col("label").isNotNull())
            .repartition(shards).mapInPandas(fit, "slot long, weight double")
            .groupBy("slot").agg(F.sum("weight").alias("weight"))
            .toPandas())  # at most one row per slot
    weights = np.zeros(size, np.float32)
    trained = rows.loc[rows["slot"] == -1, "weight"].sum()
    used = rows[rows["slot"] >= 0]
    if trained:
        weights[used["slot"].to_numpy()] = used["weight"].to_numpy() / trained
    return QualityModel(weights, bits)


def fit(docs: DataFrame, labels: DataFrame, label_col: str, key: str = "doc_id", text_col: str = "text",
        max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Train on the texts of about ``max_rows`` labelled keys, chosen by hash; on all if there are fewer."""
    agreed = (labels.where(F.col(key).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(key).agg(F.min(label_col).alias("label"), F.max(label_col).alias("__most"))
              .where(F.col("label") == F.col("__most")).drop("__most"))
    total = agreed.count()
    share, parts = min(1.0, max_rows / max(total, 1)), 1_000_000
    chosen = agreed.where(F.pmod(F.xxhash64(F.lit("training"), key), F.lit(parts)) < int(share * parts))
    texts = docs.select(F.col(key), F.col(text_col).alias("text"))
    # The sample holds two numbers per row and at most about max_rows rows.
    labelled = texts.join(F.broadcast(chosen), key).select("text", "label")
    return train(labelled, shards=max(1, round(share * total / ROWS_PER_SHARD)))
