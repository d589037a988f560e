"""Packs documents into fixed-length token sequences along a space-filling curve.

Each text becomes a vector of hashed character sequences, projected to a few dimensions.  The cell
it falls in has a place on a Hilbert curve, which passes neighbouring cells one
after another, so sorting by that place brings related documents together.  The
documents of each stretch of the curve are then laid end to end and cut every
``length`` tokens: a sequence holds neighbours, and no token is lost or padded
inside a stretch.  What remains at a stretch's end is cut into sequences of
power-of-two lengths, which need no padding either.

Null texts count as empty and give the closing token alone.  Equal texts lie
side by side; rows with equal keys are separate documents, ordered by their
column values.  An empty table gives an empty table.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.bpe import codes_for, read_definition

SEQUENCE_LENGTH = 4096
DIMENSIONS = 4
CELL_BITS = 12
VECTOR_BITS = 12
#: Rows handed back at once; bounds the memory that a task's output takes.
OUTPUT_ROWS = 500

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def hilbert_places(cells: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    """Place of each grid cell (one row of coordinates below 2**bits) on the Hilbert curve.

    Works from the highest bit down: the orthant a cell lies in, in Gray-code
    order, gives the next digits of its place, and the coordinates are turned
    so that the curve inside the orthant starts where the last one ended.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for d in range(dims):
            flipped = (x[d] & high) != 0
            swapped = np.where(flipped, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(flipped, low, swapped)
            x[d] ^= swapped
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    places = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            places = places << 1 | (x[d] >> level & 1)
    return places


def hashed_vector(text: str | None) -> np.ndarray:
    """How many four-byte sequences of the text fall into each slot."""
    data = (text or "").encode("utf-8")
    sequences = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)) if len(data) > 3 else np.zeros(0, "<u4")
    slots = sequences * np.uint32(2654435761) >> np.uint32(32 - VECTOR_BITS)
    return np.bincount(slots, minlength=1 << VECTOR_BITS)


def curve_place(text: Column) -> Column:
    """Place of each text on the curve."""
    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        projection = np.random.default_rng(17).standard_normal((1 << VECTOR_BITS, DIMENSIONS))
        for texts in batches:
            points = np.zeros((len(texts), DIMENSIONS))
            for i, value in enumerate(texts):
                counts = hashed_vector(value)
                points[i] = counts @ projection / max(np.sqrt(counts @ counts), 1)
            cells = (1 << CELL_BITS) / (1 + np.exp(-1.7 * np.clip(points, -20, 20)))
            yield pd.Series(hilbert_places(np.minimum(cells, (1 << CELL_BITS) - 1)))

    return place(text)


class SequenceCutter:
    """Lays documents end to end and cuts them into pieces of sequences."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence, self.filled = length, first_sequence, 0
        self.tail: list[tuple] = []  # pieces of the sequence that isn't full yet

    def add(self, document: tuple, ids: bytes) -> list[tuple]:
        """Pieces of the sequences that this document completes."""
        full, total, start = [], len(ids) // 4, 0
        while start < total:
            taken = min(total - start, self.length - self.filled)
            self.tail.append((*document, start, taken, ids[4 * start: 4 * (start + taken)], total,
                              self.sequence, self.filled))
            start += taken
            self.filled += taken
            if self.filled == self.length:
                full += self.tail
                self.tail, self.filled = [], 0
                self.sequence += 1
        return full

    def close(self) -> list[tuple]:
        """The rest, laid out anew in sequences whose lengths are powers of two."""
        rest, left, pieces = self.tail, self.filled, []
        length = 1 << max(left.bit_length() - 1, 0)
        cutter = SequenceCutter(length, self.sequence)
        for *document, start, taken, ids, total, _, _ in rest:
            at = 0
            while at < taken:
                part = min(taken - at, cutter.length - cutter.filled)
                pieces.append((*document, start + at, part, ids[4 * at: 4 * (at + part)], total,
                               cutter.sequence, cutter.filled))
                at += part
                cutter.filled += part
                if cutter.filled == cutter.length:
                    left -= cutter.length
                    cutter = SequenceCutter(1 << max(left.bit_length() - 1, 0), cutter.sequence + 1)
        return pieces


def pack(docs: DataFrame, tokenizer_file: str, end_token: int, key: str = "doc_id", text_col: str = "text",
         length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece: ``key``, start, length, ids, doc_tokens, sequence_id and offset.

    Every text is encoded and closed with ``end_token``.  ``start`` counts the
    document's tokens before the piece and ``offset`` those before it in its
    sequence; ``ids`` are little-endian and four bytes each.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    closing = array("I", [end_token]).tobytes()
    columns = ["id", *[c.split()[0] for c in PIECES.split(", ")]]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = codes_for(definition.value)
        # Each partition is a stretch of the curve with sequence numbers of its own.
        cutter = SequenceCutter(length, TaskContext.get().partitionId() << 40)
        pieces: list[tuple] = []
        for batch in batches:
            for document, text in zip(batch["id"], batch["text"]):
                pieces += cutter.add((document,), codes.encode(text) + closing)
                if len(pieces) >= OUTPUT_ROWS:
                    yield pd.DataFrame(pieces, columns=columns)
                    pieces = []
        pieces += cutter.close()
        yield pd.DataFrame(pieces, columns=columns)

    id_type = docs.schema[key].dataType.simpleString()
    # Keys pass through Python as text, which keeps nulls and large numbers exact.
    rows = docs.select(F.col(key).cast("string").alias("id"), F.col(text_col).alias("text")).withColumn(
        "place", curve_place(F.col("text")))
    # The key is part of the range, so any number of equal texts can be divided.
    order = ["place", F.xxhash64("text"), "id"]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(cut, f"id string, {PIECES}")
            .select(F.col("id").cast(id_type).alias(key), *columns[1:]))
