"""Near-duplicate texts by SimHash fingerprints and Burkhard-Keller trees.

A fingerprint has 64 bits, taken by majority over the hashes of a text's word
shingles; near copies differ in few bits.  Two fingerprints within the allowed
distance agree in all but that many of any set of bit blocks, so each distinct
fingerprint is sent to one shard for every choice of agreeing blocks, and two
close ones meet in at least one shard.  A shard holds its fingerprints in a
Burkhard-Keller tree: children hang on edges named by their Hamming distance to
the parent, and a search follows only the edges within the radius.

All trees together grow with the corpus, so they are dealt out by the shuffle
and never broadcast.  A shard with more than ``MAX_TREE`` fingerprints is not
searched but dealt anew by narrower keys, until shards are small by
construction; no link is lost and no shard outgrows a task.

Null and empty texts, and texts without a word, have fingerprint zero and are
linked like any other.  Repeated texts share one fingerprint and cost one entry.
Rows with a null key get a fingerprint but never name a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.components import component_roots
from civicflow.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
MAX_TREE = 5_000
BITS = 64


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set when it is set in over half of the shingle hashes."""
    # bytes: lower() changes A-Z only, split() separates at ASCII white space only.
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        values = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return compute(text)


class BurkhardKellerTree:
    """Distinct integers under Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        node = self.root
        if node is None:
            self.root = (value, {})
            return
        while True:
            distance = (node[0] ^ value).bit_count()
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Members at most ``radius`` bits away from ``value``."""
        waiting = [self.root] if self.root else []
        while waiting:
            member, children = waiting.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                yield member
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    waiting.append(children[edge])


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """A spanning set of the links within ``radius`` among distinct ``values``.

    Each value is searched before it joins the tree.  Members already known to
    be connected need no further link, so the output is linear in the shard.
    """
    tree, parent, links = BurkhardKellerTree(), {}, []

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values:
        parent[value] = value
        for close in tree.within(value, radius):
            a, b = find(value), find(close)
            if a != b:
                parent[a] = b
                links.append((value, close))
        tree.add(value)
    return links


def _shard_keys(fingerprint: Column, blocks: int, radius: int) -> list[Column]:
    """One key per choice of the blocks that two close fingerprints agree in."""
    width = BITS // blocks
    keys = []
    for number, agreeing in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << width) - 1) << (width * b) for b in agreeing)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("choice"),
                             fingerprint.bitwiseAND(F.lit(signed)).alias("bits")))
    return keys


def _search_shards(distinct: DataFrame, blocks: int, radius: int, max_tree: int) -> DataFrame:
    """Links (a, b) found in the shards; members of shards over ``max_tree`` come back with b null."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, members, too_many = None, [], False

        def close() -> list[tuple[int, int | None]]:
            if too_many:
                return [(m, None) for m in members]
            found = tree_links([m % (1 << BITS) for m in members], radius) if len(members) > 1 else []
            return [tuple(v - (1 << BITS) if v >> (BITS - 1) else v for v in link) for link in found]

        for batch in batches:
            out: list[tuple[int, int | None]] = []
            for choice, bits, value in zip(batch["choice"].tolist(), batch["bits"].tolist(),
                                           batch["fingerprint"].tolist()):
                if (choice, bits) != key:
                    out += close()
                    key, members, too_many = (choice, bits), [], False
                members.append(value)
                if len(members) > max_tree:
                    too_many = True
                if too_many and len(members) >= max_tree:
                    out += close()
                    members = []
            yield _links(out)
        yield _links(close())

    shards = (distinct.select("fingerprint", F.explode(F.array(*_shard_keys(F.col("fingerprint"), blocks, radius)))
                              .alias("shard"))
              .select("shard.choice", "shard.bits", "fingerprint"))
    return (shards.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
            .mapInPandas(search, "a long, b long"))


def _links(rows: list[tuple[int, int | None]]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["a", "b"], dtype=object)
    return frame.astype({"a": "int64"}).assign(b=frame["b"].astype("Int64"))


def close_fingerprints(distinct: DataFrame, radius: int = MAX_DISTANCE, max_tree: int = MAX_TREE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    links = None
    for blocks in (4, 8, 16, 32, 64):
        if blocks <= radius:
            continue
        found = stored(_search_shards(distinct, blocks, radius, max_tree), "simhash-links")
        pairs = found.where("b is not null")
        links = pairs if links is None else links.union(pairs)
        distinct = found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
        if distinct.isEmpty():
            return links
    raise ValueError(f"max_tree={max_tree} is below the smallest shards for radius {radius}")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    max_tree: int = MAX_TREE) -> DataFrame:
    """One row per row of ``docs``: ``key``, fingerprint (signed long) and component_id.

    Texts are linked when their fingerprints differ in at most ``max_distance``
    bits; component_id is the smallest key reachable over such links.
    """
    marked = stored(docs.select(F.col(key).alias("id"), fingerprints(F.col(text_col), shingle_words)
                                .alias("fingerprint")), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    distinct = stored(first, "distinct-fingerprints")
    roots = component_roots(close_fingerprints(distinct.select("fingerprint"), max_distance, max_tree))
    # Components are found over fingerprints; name each by its smallest document.
    grouped = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(names, "root").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest key.

    Rows that repeat that key all stay out but one; rows with a null key stay.
    """
    groups = near_duplicates(docs.where(F.col(key).isNotNull()), key, text_col, shingle_words, max_distance)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key)
    nth = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (docs.where(F.col(key).isNotNull()).join(kept, key, "left_semi")
            .withColumn("__nth", nth).where("__nth = 1").drop("__nth")
            .select(docs.columns).unionByName(docs.where(F.col(key).isNull())))
