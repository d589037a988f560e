"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Every rule is a test on one text.  On a sample of the corpus the operator
measures what each rule costs and how many texts it rejects, then orders the
rules by rejections per second: most bad texts meet a cheap, selective rule
first and the expensive rules never see them.  The order changes the speed, not
the verdict, because a text is kept only when no rule rejects it.

A null text counts as empty.  Empty texts have no words and are rejected by the
default rules.  Rows are judged one by one, so repeated rows, ties and null
values in other columns change nothing; an empty table gives an empty table.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import without

WINDOW = 5
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000


class TextMeasures:
    """Counts of one text, each computed when a rule first asks for it.

    Words are runs of characters other than ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        # bytes.split() separates at exactly the six ASCII white-space characters.
        return self.text.encode("utf-8").split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines_with_words(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(" \t\v\f\r")]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines_with_words) - len(set(self.lines_with_words))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a five-word window that the text holds at least twice."""
        words = self.words
        n_windows = len(words) - WINDOW + 1
        if n_windows < 2:
            return 0
        windows = [words[i:] for i in range(WINDOW)]
        if len(set(zip(*windows))) == n_windows:
            return 0
        counts = Counter(zip(*windows))
        covered, end = 0, 0
        for start, window in enumerate(zip(*windows)):
            if counts[window] > 1:
                covered += start + WINDOW - max(start, end)
                end = start + WINDOW
        return covered


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMeasures], bool]


#: Texts below these standards are rejected whatever other rules are in use.
BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 10),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
)

DEFAULT_RULES = BASE_RULES + (
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines_with_words)),
)


def rule_statistics(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text",
                    sample_rows: int = SAMPLE_ROWS) -> dict[str, tuple[float, int]]:
    """Seconds spent and texts rejected by each rule, alone, on about ``sample_rows`` rows."""
    total = docs.count()
    if not total:
        return {}

    def measure(batches):
        for batch in batches:
            for rule in rules:
                began = time.perf_counter()
                rejected = sum(rule.rejects(TextMeasures(t)) for t in batch["text"])
                yield pd.DataFrame({"rule": [rule.name], "seconds": [time.perf_counter() - began],
                                    "rejected": [rejected]})

    sample = docs.select(F.col(text_col).alias("text")).sample(min(1.0, sample_rows / total), seed=11)
    rows = (sample.mapInPandas(measure, "rule string, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
            .collect())  # one row per rule
    return {r["rule"]: (r["seconds"], r["rejected"]) for r in rows}


def cascade_order(rules: Sequence[Rule], statistics: dict[str, tuple[float, int]]) -> list[Rule]:
    """Rules by rejections per second, highest first; rules without figures keep their place at the end."""
    def gain(rule: Rule) -> float:
        seconds, rejected = statistics.get(rule.name, (1.0, 0))
        return rejected / max(seconds, 1e-9)

    return sorted(rules, key=gain, reverse=True)


def first_rejection(measures: TextMeasures, ordered: Sequence[Rule]) -> str | None:
    """Name of the first rule of the cascade that rejects the text; None when it is kept."""
    return next((rule.name for rule in ordered if rule.rejects(measures)), None)


def rejecting_rule(text: Column, ordered: Sequence[Rule]) -> Column:
    """The first rule that rejects each text, null for texts to keep."""
    @F.pandas_udf("string")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([first_rejection(TextMeasures(t), ordered) for t in texts], dtype=object)

    return judge(text)


def keep_good_texts(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                    text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with their columns unchanged."""
    ordered = cascade_order(rules, rule_statistics(docs, rules, text_col))
    return docs.where(rejecting_rule(F.col(text_col), ordered).isNull())


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_report(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                   text_col: str = "text") -> DataFrame:
    """``docs`` with the measures and verdicts of every text.

    Adds the five counts of ``MEASURES``, ``base_failed`` (a base rule rejects
    the text), ``kept`` and ``rejected_by`` (the cascade's first rejecting
    rule).  Columns of ``docs`` with one of these names are replaced.
    """
    ordered = cascade_order(rules, rule_statistics(docs, rules, text_col))
    schema = ", ".join(f"{m} long" for m in MEASURES) + ", base_failed boolean, rejected_by string"

    @F.pandas_udf(schema)
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            m = TextMeasures(text)
            rejected_by = first_rejection(m, ordered)
            rows.append([getattr(m, name) for name in MEASURES]
                        + [first_rejection(m, BASE_RULES) is not None, rejected_by])
        return pd.DataFrame(rows, columns=[*MEASURES, "base_failed", "rejected_by"])

    added = (*MEASURES, "base_failed", "rejected_by", "kept")
    others = [F.col(f"`{c}`") for c in without(docs, *added).columns]
    judged = docs.select(*others, report(F.col(text_col)).alias("__report"))
    return judged.select(*others, "__report.*").withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
