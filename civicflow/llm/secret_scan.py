"""Finds credentials in texts with patterns behind a trigram index.

Running every pattern over every text is wasteful, as most patterns need letters
that most texts lack.  From each pattern a Boolean query over trigrams (three
bytes in a row) is derived that every match must satisfy.  Texts are indexed in
blocks: a posting list names, for each trigram that some query asks for, the texts
of the block that hold it.  A query's postings are intersected and joined, and
the pattern itself runs only over the texts that remain.  Patterns without any
trigram that must occur run over all texts.

The index of a block lives as long as the task works on that block, so nothing is
shuffled and a lost task repeats only its own blocks.

Null and empty texts hold no secrets, and neither nulls elsewhere nor repeated
rows have any effect.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import without

MOST_STRINGS = 64  # alternatives that are followed at once while a query is derived
BLOCK_BYTES = 8_000_000


class Rule(NamedTuple):
    """Matches of ``pattern`` are secrets if ``group`` of the match has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: Assigned passwords, cloud access keys and long hexadecimal keys.
GENERAL_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Equal to runs of any length, of which those under 32 characters are dropped.
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Credentials with a form of their own.
ISSUED_RULES = (
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |PGP |ENCRYPTED )?PRIVATE KEY(?: BLOCK)?-----"),
    Rule("code_host", r"\b(?:gh[opsur]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,})"),
    Rule("chat", r"\bxox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("cloud_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login_url", r"\b[a-z][a-z0-9+]{1,15}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@[A-Za-z0-9.-]+"),
)
RULES = GENERAL_RULES + ISSUED_RULES


class Query(NamedTuple):
    """Trigrams and further queries of which all, or any, must hold."""

    every: bool
    parts: tuple[int | Query, ...]

    def trigrams(self) -> set[int]:
        return {t for part in self.parts for t in (part.trigrams() if isinstance(part, Query) else {part})}

    def candidates(self, postings: dict[int, np.ndarray], texts: int) -> np.ndarray:
        """Which of the block's texts satisfy the query."""
        found = np.full(texts, self.every)
        for part in self.parts:
            held = part.candidates(postings, texts) if isinstance(part, Query) else postings[part]
            found = found & held if self.every else found | held
        return found


ANY_TEXT = Query(True, ())


def _string_query(strings: set[str]) -> Query:
    """A text must hold one of the strings."""
    choices = set()
    for string in strings:
        data = string.encode().lower()
        choices.add(Query(True, tuple(sorted({int.from_bytes(data[i:i + 3]) for i in range(len(data) - 2)}))))
    if ANY_TEXT in choices:
        return ANY_TEXT
    return choices.pop() if len(choices) == 1 else Query(False, tuple(choices))


def _all_of(queries: list[Query]) -> Query:
    useful = [q for q in dict.fromkeys(queries) if q != ANY_TEXT]
    return useful[0] if len(useful) == 1 else Query(True, tuple(useful))


def _any_of(queries: list[Query]) -> Query:
    return ANY_TEXT if ANY_TEXT in queries else Query(False, tuple(dict.fromkeys(queries)))


def _exact_strings(kind, value) -> set[str] | None:
    """All strings that a part of a pattern can match, or None if they are too many to list."""
    if kind is op.LITERAL:
        # Letters other than A to Z have case rules of their own, so they are not followed.
        return {chr(value)} if value < 128 else None
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return None if any(v >= 128 for _, v in value) else {chr(v) for _, v in value}
    if kind is op.BRANCH:
        options = [_sequence_strings(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is op.MAX_REPEAT or kind is op.MIN_REPEAT:
        least, most, item = value
        once = _sequence_strings(item) if most <= 4 else None
        if once is None:
            return None
        results, repeated = set(), {""}
        for times in range(most + 1):
            results |= repeated if times >= least else set()
            repeated = {a + b for a in repeated for b in once}
            if len(repeated) > MOST_STRINGS:
                return None
        return results
    return None


def _sequence_strings(items) -> set[str] | None:
    strings = {""}
    for kind, value in items:
        more = _exact_strings(kind, value)
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def _sequence_query(items) -> Query:
    """What a text must hold for a sequence of pattern parts to match in it."""
    queries, run = [], {""}  # run: all strings that the latest listed parts can form
    for kind, value in items:
        more = _exact_strings(kind, value)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        queries.append(_string_query(run))
        run = more if more is not None else {""}
        if more is None:
            if kind is op.SUBPATTERN:
                queries.append(_sequence_query(value[3]))
            elif kind is op.BRANCH:
                queries.append(_any_of([_sequence_query(option) for option in value[1]]))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                queries.append(_sequence_query(value[2]))
    return _all_of([*queries, _string_query(run)])


def trigram_query(pattern: str) -> Query:
    """A Boolean query that every text with a match of ``pattern`` satisfies, letter case aside."""
    return _sequence_query(_parser.parse(pattern))


class BlockIndex:
    """Posting lists of a block of texts, for the trigrams that are asked for."""

    def __init__(self, trigrams: set[int]):
        self.trigrams = sorted(trigrams)
        self.slots = np.zeros(1 << 24, dtype=np.uint16)
        self.slots[self.trigrams] = np.arange(1, len(self.trigrams) + 1)

    def postings(self, texts: list[bytes]) -> dict[int, np.ndarray]:
        """For each trigram, which texts hold it."""
        held = np.zeros((len(self.trigrams) + 1, len(texts)), dtype=bool)
        data = np.frombuffer(b"\0\0".join(texts).lower(), dtype=np.uint8)
        ends = np.cumsum([len(t) + 2 for t in texts])
        for start in range(0, max(len(data) - 2, 0), BLOCK_BYTES):
            part = data[start:start + BLOCK_BYTES + 2].astype(np.uint32)
            slots = self.slots[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            found = np.flatnonzero(slots)
            held[slots[found], np.searchsorted(ends, found + start, side="right")] = True
        return dict(zip(self.trigrams, held[1:]))


class Scanner:
    """Finds the matches of many rules in blocks of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self.index = BlockIndex(set().union(*[query.trigrams() for _, _, query in self.rules]))

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of each text's secrets, by start, then in the order of the rules."""
        postings = self.index.postings([t.encode() for t in texts])
        found: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
        for number, (rule, pattern, query) in enumerate(self.rules):
            for i in np.flatnonzero(query.candidates(postings, len(texts))):
                for match in pattern.finditer(texts[i]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                        found[i].append((match.start(), number, rule.kind, match.end()))
        return [[(kind, start, end) for start, _, kind, end in sorted(spans)] for spans in found]


@cache
def scanner_for(rules: tuple[Rule, ...]) -> Scanner:
    """Built once per Python worker and kept between its tasks."""
    return Scanner(rules)


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with column ``secrets``: (kind, start, end) of every match of every rule.

    Positions count characters and ends are exclusive.  Matches of one rule never
    overlap; those of different rules can.
    """
    rules = tuple(Rule(*rule) for rule in rules)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = scanner_for(rules)
        for column in batches:
            results, block, held = [], [], 0
            for text in column:
                block.append(text or "")
                held += len(block[-1])
                if held >= BLOCK_BYTES:
                    results += scanner.spans(block)
                    block, held = [], 0
            results += scanner.spans(block)
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in results],
                            dtype=object)

    return without(docs, "secrets").withColumn("secrets", scan(docs[text_col]))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
