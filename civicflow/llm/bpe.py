"""Exact byte-pair encoding by dynamic programming over word prefixes.

Byte-pair encoding is usually computed by merging pairs again and again.  Here
each prefix of a word stores one thing, the last token of that prefix's own
encoding.  An automaton over the vocabulary names every token that ends at a
position; the right one is the only token that can follow the stored last token
of the prefix before it, which a test of the pair decides from the merge table.
Following the stored tokens back from the end of the word gives the exact ids
in time linear in the word for a bounded token length.

White space separates words, so each white-space-delimited chunk is encoded once
per task and then looked up; the tokenizer file's own normalisation and word
splitting are applied to each new chunk, and its special tokens are recognised.

Null texts count as empty and encode to no ids.  Every row is encoded on its
own, so repeated rows and null values elsewhere have no effect.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import without

NEVER = float("inf")
PLAIN_CHUNK = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class SuffixAutomaton(dict):
    """Finds, at each position of a word, every vocabulary entry that ends there.

    A state stands for the longest beginning of an entry that the word so far
    ends with.  ``self[state << 21 | symbol]`` is the next state; steps that fall
    back to a shorter beginning are remembered, up to ``limit`` steps in all.
    """

    def __init__(self, entries: dict[str, int], limit: int = 500_000):
        super().__init__()
        self.limit = 0  # nothing is remembered before all entries are in
        self.shorter = [0]  # state of the longest shorter beginning
        self.found: list[tuple[tuple[int, int], ...]] = [()]  # (length, token), longest first
        by_depth: dict[int, list[tuple[int, int, int]]] = {}
        for text, token in entries.items():
            state = 0
            for depth, symbol in enumerate(map(ord, text)):
                step = state << 21 | symbol
                if step not in self:
                    by_depth.setdefault(depth, []).append((state, symbol, len(self.shorter)))
                    self[step] = len(self.shorter)
                    self.shorter.append(0)
                    self.found.append(())
                state = self[step]
            self.found[state] = ((len(text), token),)
        for depth in sorted(by_depth):
            for parent, symbol, state in by_depth[depth]:
                if depth:
                    self.shorter[state] = self[self.shorter[parent] << 21 | symbol]
                self.found[state] += self.found[self.shorter[state]]
        self.limit = limit

    def __missing__(self, step: int) -> int:
        state, symbol = step >> 21, step & 0x1FFFFF
        target = self[self.shorter[state] << 21 | symbol] if state else 0
        if len(self) < self.limit:
            self[step] = target
        return target


class WordEncoder:
    """Encodes words, given in the vocabulary's own alphabet, to token ids."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end_of_word: str):
        self.end = end_of_word
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = (vocab[left], vocab[right])
            self.rank[pair] = rank
            parts.setdefault(vocab[left + right], pair)
        self.left_edge = cache(lambda token: self._edge(token, parts, 0))
        self.right_edge = cache(lambda token: self._edge(token, parts, 1))
        entries = {self._symbols(text): token for text, token in vocab.items()}
        self.automaton = SuffixAutomaton({s: t for s, t in entries.items() if len(s) == 1 or t in parts})
        self.pairs = PairTests(self._follows)

    def _symbols(self, text: str) -> str:
        """One character per symbol: the last letter of a word differs from the same letter within."""
        if self.end and text.endswith(self.end) and len(text) > len(self.end):
            text = text[: -len(self.end)]
            return text[:-1] + chr(0x10000 + ord(text[-1]))
        return text

    def _edge(self, token: int, parts: dict[int, tuple[int, int]], side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each with the
        rank of the merge that absorbs it."""
        edge = [(token, NEVER)]
        while edge[-1][0] in parts:
            pair = parts[edge[-1][0]]
            edge.append((pair[side], self.rank[pair]))
        return edge

    def _follows(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' joined text is just these two tokens.

        It is not when some merge across the border comes before the merges
        that absorb both of its sides.  Equal pairs merge from left to right, so
        a pair across the border yields to an equal one on its left only.
        """
        for a, a_absorbed in self.right_edge(left):
            for b, b_absorbed in self.left_edge(right):
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_absorbed and rank <= b_absorbed:
                    return False
        return True

    def encode(self, word: str) -> list[int]:
        symbols = self._symbols(word + self.end)
        tokens: list[int] = []  # last token of each prefix
        lengths: list[int] = []  # and how many symbols it has
        automaton, found, pairs = self.automaton, self.automaton.found, self.pairs
        state = 0
        for end, symbol in enumerate(map(ord, symbols), 1):
            state = automaton[state << 21 | symbol]
            for length, token in found[state]:
                if length == end or pairs[tokens[end - length - 1] << 32 | token]:
                    tokens.append(token)
                    lengths.append(length)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for {chr(symbol)!r}")
        ids, end = [], len(symbols)
        while end:
            ids.append(tokens[end - 1])
            end -= lengths[end - 1]
        return ids[::-1]


class PairTests(dict):
    """Remembers which tokens may follow each other; a key holds the left token in its upper half."""

    def __init__(self, follows: Callable[[int, int], bool], limit: int = 500_000):
        super().__init__()
        self.follows, self.limit = follows, limit

    def __missing__(self, pair: int) -> bool:
        if len(self) >= self.limit:
            self.clear()
        value = self[pair] = self.follows(pair >> 32, pair & 0xFFFFFFFF)
        return value


class ChunkCodes(dict):
    """Ids and token texts of chunks without white space, each as joined bytes.

    ``self[chunk]`` is the ids as little-endian unsigned 32-bit numbers;
    ``self.decode(ids)`` gives the text of such ids.  At most ``limit`` chunks
    are remembered.
    """

    def __init__(self, definition: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.limit = limit
        tokenizer = Tokenizer.from_str(definition)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        parsed = json.loads(definition)
        model = parsed["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.words = WordEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        # Most chunks are letters with closing marks.  If the tokenizer lower-cases letters and keeps
        # the marks apart from them, such a chunk is made of the ids of its two parts.
        self.plain = self._words("Éb.,") == self._words("éb") + self._words(".,") and self._words("ab") == ["ab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.texts = {i: t.encode("utf-8") for t, i in {**model["vocab"], **self.special}.items()}

    def _words(self, piece: str) -> list[str]:
        return [word for word, _ in self.split(self.normalize(piece))]

    def __missing__(self, chunk: str) -> bytes:
        simple = PLAIN_CHUNK.fullmatch(chunk) if self.plain else None
        if simple and (letters := simple[1].lower()) != chunk:
            ids = self[letters] + (self[simple[2]] if simple[2] else b"")
        elif simple and chunk.isascii():
            ids = array("I", self.words.encode(chunk)).tobytes()
        else:
            pieces = self.special_pattern.split(chunk) if self.special_pattern else [chunk]
            ids = b"".join(map(self._piece_ids, pieces))
        if len(self) >= self.limit:
            self.clear()
        self[chunk] = ids
        return ids

    def _piece_ids(self, piece: str) -> bytes:
        """Ids of a special token or of text without one."""
        if piece in self.special:
            return array("I", [self.special[piece]]).tobytes()
        return b"".join(array("I", self.words.encode(word)).tobytes() for word in self._words(piece)) if piece else b""

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, four bytes each."""
        return b"".join(map(self.__getitem__, chunks(text or "")))

    def decode(self, ids: bytes) -> bytes:
        """Tokens of the ids in UTF-8, joined as the tokenizer joins them."""
        return b" ".join(map(self.texts.__getitem__, memoryview(ids).cast("I")))


def chunks(text: str) -> list[str]:
    """Pieces of a text between white space.

    str.split() also separates at four control characters that are no white
    space to the tokenizer; texts that hold one are split at the others only.
    """
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return re.split(r"[ \t\n\r]+", text)
    return text.split()


@cache
def codes_for(definition: str) -> ChunkCodes:
    """The codes of a tokenizer definition, built once per Python worker and kept between its tasks."""
    return ChunkCodes(definition)


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer file's text, read where the job is started and sent to the tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with column ``ids``: each text's token ids, little-endian and four bytes each."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = codes_for(definition.value)
        for texts in batches:
            yield pd.Series([codes.encode(t) for t in texts], dtype=object)

    return without(docs, "ids").withColumn("ids", encode(docs[text_col]))


def decoded(rows: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """``rows`` with column ``decoded``: the text that the token ids stand for."""
    definition = rows.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = codes_for(definition.value)
        for column in batches:
            yield pd.Series([codes.decode(ids or b"").decode("utf-8") for ids in column], dtype=object)

    return without(rows, "decoded").withColumn("decoded", decode(rows[ids_col]))


def round_trip_digests(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with n_tokens and the SHA-256 digests of each text's ids and of their decoded text.

    Encodes and decodes in one pass over the texts, so neither ids nor decoded
    texts leave the task.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes = codes_for(definition.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = codes.encode(text)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(codes.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    others = [F.col(f"`{c}`") for c in without(docs, "n_tokens", "ids_sha256", "decoded_sha256").columns]
    return docs.select(*others, digest(docs[text_col]).alias("__digest")).select(*others, "__digest.*")
