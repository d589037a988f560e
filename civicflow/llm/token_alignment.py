"""Aligns the tokens of two tokenizers over a corpus.

A byte-level tokenizer (A) and a tokenizer of text pieces (B) cut the same text at
different places.  Two tokens are linked where their bytes overlap, and the
places where both cut divide a text into groups of tokens that stand for the same
bytes.  How many documents link a pair of ids tells which token of one vocabulary
best replaces a token of the other.

Copies are common in raw corpora, so texts are first reduced to distinct ones by
a shuffle on the full text.  Each is encoded and aligned once, its pairs count
once for every copy, and its measures are joined back to the documents.

A looks at a space and the text, and B adds that space itself.  Texts that are
null or empty, or that a tokenizer cannot give back byte by byte, have no tokens:
their counts are 0 and their groups are the empty string.  An empty table gives
empty results.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.bpe import read_definition
from civicflow.llm.storage import stored, without

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_GAP = re.compile(r"\s{1000}")
#: Pair counts that one pass over the stored links looks up; more of them take more passes.
PAIRS_PER_PASS = 4_000_000
#: Links and pair counts that a task holds before it passes them on.
HELD_LINKS = 2_000_000


class ByteLevelTokens:
    """A byte-level tokenizer, given by its definition file's text."""

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(shown))
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i
                 for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.steady = Tokenizer.from_str(definition)
        self.steady.encode_special_tokens = True  # their strings are ordinary text

    def encode(self, text: str) -> list[int]:
        # The faster library runs out of stack on very long white space.
        if LONG_GAP.search(text):
            return self.steady.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """A tokenizer of text pieces with single bytes for rare characters, given by its model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(len(self.model)))
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Aligned(NamedTuple):
    """One text's tokens in both vocabularies."""

    n_a: int
    n_b: int
    n_groups: int
    links: np.ndarray  # a code for each pair of overlapping tokens, in text order
    groups: str  # "a1,a2|b1;a3|b2,b3"


NO_TOKENS = Aligned(0, 0, 0, np.zeros(0, dtype=np.int64), "")


class Aligner:
    """Encodes texts with both tokenizers and links their tokens."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.lengths_a, self.lengths_b = (np.array(list(map(len, side.bytes))) for side in (a, b))
        # Each id with the mark that follows it: within a group, or at the end of its side of the group.
        self.shown = [f"{i}{mark}" for side, end in ((a, "|"), (b, ";")) for mark in (",", end)
                      for i in range(len(side.bytes))]

    def align(self, text: str | None) -> Aligned:
        if not text:
            return NO_TOKENS
        wanted = " " + text
        ids_a, ids_b = self.a.encode(wanted), self.b.encode(text)
        # The byte-level tokens always spell the text; pieces may not, as some characters have no piece of their own.
        if b"".join(map(self.b.bytes.__getitem__, ids_b)) != wanted.encode():
            return NO_TOKENS
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = self.lengths_a[ids_a].cumsum(), self.lengths_b[ids_b].cumsum()
        # Between two neighbouring cuts of either side lies exactly one token of each: a link.
        cuts = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")  # merges two sorted runs
        cuts = cuts[np.diff(cuts, prepend=0) > 0]
        at_a, at_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        shared = np.flatnonzero((ends_a[at_a] == cuts) & (ends_b[at_b] == cuts))
        links = ids_a[at_a] * len(self.b.bytes) + ids_b[at_b]
        return Aligned(len(ids_a), len(ids_b), len(shared), links,
                       self._groups(ids_a, ids_b, at_a[shared], at_b[shared]))

    def _groups(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups as text, given the positions of each group's last tokens."""
        size_a, size_b = len(self.a.bytes), len(self.b.bytes)
        order_a, order_b = np.arange(len(ids_a)), np.arange(len(ids_b))
        group_a, group_b = np.searchsorted(last_a, order_a), np.searchsorted(last_b, order_b)
        words = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        before = np.concatenate([[0], last_b + 1])  # tokens of B in earlier groups
        words[order_a + before[group_a]] = ids_a + size_a * (order_a == last_a[group_a])
        words[order_b + last_a[group_b] + 1] = ids_b + 2 * size_a + size_b * (order_b == last_b[group_b])
        return "".join(map(self.shown.__getitem__, words.tolist()))[:-1]


@cache
def aligner_for(definition: str, model: bytes) -> Aligner:
    """Built once per Python worker and kept between its tasks."""
    return Aligner(ByteLevelTokens(definition), PieceTokens(model))


def weighted_sums(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order with the sum of their weights."""
    order = np.argsort(codes, kind="stable")
    codes, weights = codes[order], weights[order]
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[starts], np.add.reduceat(weights, starts) if len(starts) else weights


def _align_texts(texts: DataFrame, tokenizers) -> DataFrame:
    """Measures and links of each distinct text: (text_key, copies, n_a, n_b, n_groups, groups_sha256, links)."""
    names = ("text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links")
    kinds = (pa.binary(), *[pa.int64()] * 5, pa.string(), pa.binary())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(*tokenizers.value)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        rows, held = [], 0
        for batch in batches:
            for key, text, copies in zip(*[batch.column(i) for i in range(3)]):
                found = aligner.align(text.as_py())
                if found.n_a:
                    rows.append((key.as_py(), copies.as_py(), found.n_a, found.n_b, found.n_groups, len(found.links),
                                 hashlib.sha256(found.groups.encode()).hexdigest(),
                                 found.links.astype(np.uint32).tobytes()))
                    held += len(found.links)
                if held >= HELD_LINKS:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return texts.mapInArrow(align, "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
                                   "groups_sha256 string, links binary")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """Documents that hold each pair of ids linked: (pair, documents)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, weights, held = [], [], 0

        def sums() -> tuple[np.ndarray, np.ndarray]:
            return weighted_sums(np.concatenate(codes), np.concatenate(weights))

        for batch in batches:
            for copies, links in zip(batch.column(0), batch.column(1)):
                once = np.unique(np.frombuffer(links.as_buffer(), np.uint32)).astype(np.int64)
                codes.append(once)
                weights.append(np.full(len(once), copies.as_py()))
                held += len(once)
                if held >= HELD_LINKS:
                    pairs, totals = sums()
                    if len(pairs) > HELD_LINKS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals)], ["pair", "documents"])
                        codes, weights, held = [], [], 0
                    else:
                        codes, weights, held = [pairs], [totals], len(pairs)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in sums()], ["pair", "documents"])

    partial = aligned.select("copies", "links").mapInArrow(count, "pair long, documents long")
    return partial.groupBy("pair").agg(F.sum("documents").alias("documents"))


def _link_measures(aligned: DataFrame, pairs: DataFrame, size_b: int) -> DataFrame:
    """How often each text's links are the best of their A id, and the sum of their counts.

    The counts are looked up in passes of about ``PAIRS_PER_PASS`` pairs, so what
    is sent to the tasks stays bounded; all pairs of an A id belong to one pass.
    """
    passes = -(-pairs.count() // PAIRS_PER_PASS)
    parts = []
    for number in range(passes):
        part = pairs.where(F.floor(F.col("pair") / size_b) % passes == number).toPandas().sort_values("pair")
        codes, counts = part["pair"].to_numpy(), part["documents"].to_numpy()
        starts = np.flatnonzero(np.diff(codes // size_b, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(codes))) if len(codes) else counts
        sent = aligned.sparkSession.sparkContext.broadcast((codes.astype(np.uint32), counts, counts == highest))

        def measure(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            codes, counts, best = sent.value
            for batch in batches:
                sums = []
                for links in batch.column(1):
                    links = np.frombuffer(links.as_buffer(), np.uint32)
                    at = np.minimum(np.searchsorted(codes, links), max(len(codes) - 1, 0))
                    at = at[codes[at] == links] if len(codes) else at[:0]
                    sums.append((int(best[at].sum()), int(counts[at].sum())))
                if sums:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), *[pa.array(c, pa.int64()) for c in zip(*sums)]],
                        ["text_key", "n_best", "count_sum"])

        parts.append(aligned.select("text_key", "links").mapInArrow(
            measure, "text_key binary, n_best long, count_sum long"))
    if not parts:
        return aligned.select("text_key", F.lit(0).alias("n_best"), F.lit(0).alias("count_sum"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found if passes == 1 else found.groupBy("text_key").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


class Alignment(NamedTuple):
    """``documents`` with their measures, and the ``pairs`` of ids that the corpus links."""

    documents: DataFrame
    pairs: DataFrame


def align(docs: DataFrame, byte_level_file: str, piece_file: str, text_col: str = "text") -> Alignment:
    """Aligns both tokenizers' tokens over all texts.

    ``documents`` is ``docs`` with, for each text, the tokens of each side (n_a, n_b),
    the groups (n_groups, and groups_sha256 of their ids), the links (n_links), how
    many of them are their A id's most frequent pair (n_best) and the sum of their
    pairs' document counts (count_sum).  ``pairs`` has a_id, b_id and documents.
    """
    spark = docs.sparkSession
    with open(piece_file, "rb") as file:
        tokenizers = (read_definition(byte_level_file), file.read())
    size_b = len(PieceTokens(tokenizers[1]).bytes)
    docs = without(docs, *MEASURES)
    key = F.unhex(F.sha2(F.col(text_col), 256))
    texts = docs.where(F.col(text_col) != "").groupBy(F.col(text_col).alias("text")).agg(
        F.count(F.lit(1)).alias("copies")).select(F.unhex(F.sha2("text", 256)).alias("text_key"), "text", "copies")
    aligned = stored(_align_texts(texts, spark.sparkContext.broadcast(tokenizers)), "aligned-texts")
    pairs = stored(_pair_counts(aligned), "pair-counts")
    measures = aligned.drop("copies", "links").join(_link_measures(aligned, pairs, size_b), "text_key")
    measures = measures.withColumnRenamed("text_key", "__text_key")
    counts = [F.coalesce(measures[c], F.lit("" if c == "groups_sha256" else 0)).alias(c) for c in MEASURES]
    keyed = docs.withColumn("__key", key)
    documents = keyed.join(measures, F.col("__key") == F.col("__text_key"), "left").select(
        *[keyed[f"`{c}`"] for c in docs.columns], *counts)
    return Alignment(documents, pairs.select(F.floor(F.col("pair") / size_b).cast("int").alias("a_id"),
                                             (F.col("pair") % size_b).cast("int").alias("b_id"), "documents"))
