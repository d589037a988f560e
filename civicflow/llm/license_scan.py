"""Finds licence notices in texts by an exact set-similarity join with templates.

A block is any ``BLOCK_WORDS`` words in a row.  It matches a template when it
contains at least ``THRESHOLD`` of the template's distinct words and, where
licences differ by a word or a number only, the wording that tells them apart
starts in it.  Comparing every block with every template is avoided by exact
filters on the template's words, ordered by how many texts hold them, rarest first:

* prefix: a match holds one of the template's few rarest words, so only templates
  listed under a word of the text are looked at, and only near such words;
* position: the words found so far and those still to come must be enough, so
  most templates are given up after their first, rarest words;
* length: what is found in the whole text must be enough for one block.

In what remains the block slides word by word, with running counts of the
template's words, so no match is lost.

Short set phrases that name a licence are found word for word as well.

Null texts count as empty and have neither words nor labels; an empty table gives
an empty result.  Texts are read one by one, so repeated rows and nulls elsewhere
change nothing.  Time grows in proportion to the length of a text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import without

THRESHOLD = 0.8
BLOCK_WORDS = 96

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Notice(NamedTuple):
    label: str
    text: str
    telling: str = ""  # pattern of the words, joined by spaces, that only this licence uses


def _gnu_notices() -> Iterator[Notice]:
    """Notices of the GNU licences, with and without a version."""
    for label, name, versions in (("gpl", "GNU General Public License", ("2", "3")),
                                  ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
                                  ("agpl", "GNU Affero General Public License", ("3",))):
        yield Notice(label, "This program is free software: you can redistribute it and/or modify it under the terms "
                            f"of the {name} as published by the Free Software Foundation", name.lower())
        for version in versions:
            number = version.replace(".", " ")
            yield Notice(f"{label}-{version}", f"{name} version {version}",
                         f"{name.lower()} (?:as published by the free software foundation )?(?:either )?"
                         f"version {number}")


def _creative_commons_notices() -> Iterator[Notice]:
    """Notices of the Creative Commons licences that ask for attribution."""
    terms = {"nc": ("NonCommercial", "non ?commercial"), "nd": ("NoDerivatives", "no ?deriv[a-z]*"),
             "sa": ("ShareAlike", "share ?alike")}
    further = "|".join(pattern for _, pattern in terms.values())
    for chosen in ((), ("nc",), ("nd",), ("sa",), ("nc", "nd"), ("nc", "sa")):
        name = "-".join(["Attribution", *(terms[t][0] for t in chosen)])
        words = " ".join(["creative commons attribution", *(terms[t][1] for t in chosen)])
        yield Notice("-".join(["cc-by", *chosen]),
                     f"This work is licensed under a Creative Commons {name} International License",
                     f"{words}(?! (?:{further}))")


# Standard notices, as their licences ask for them to be written, and the sentences by which full texts are known.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction"),
    Notice("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in "
                       "compliance with the License", "apache license version 2"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    Notice("bsd-3", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           "mozilla public license (?:v|version) 2"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered"),
    *_gnu_notices(),
    *_creative_commons_notices(),
)

# Lower-cases A-Z; ASCII characters other than letters and digits separate words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                  for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_TO_WORDS).split()


class Template(NamedTuple):
    label: str
    words: list[bytes]  # distinct, rarest first
    needed: int  # of them, for a match
    telling: re.Pattern | None

    def rare_words(self) -> list[bytes]:
        """The words of which a matching block holds at least one."""
        return self.words[: len(self.words) - self.needed + 1]


def ordered_templates(texts_with_word: dict[bytes, int], threshold: float = THRESHOLD) -> list[Template]:
    """Templates with their words in the corpus's order of frequency, rarest first."""
    out = []
    for label, text, telling in NOTICES:
        words = sorted(set(words_of(text)), key=lambda w: (texts_with_word.get(w, 0), w))
        pattern = re.compile(f"(?<= ){telling}(?= )".encode()) if telling else None
        out.append(Template(label, words, math.ceil(threshold * len(words)), pattern))
    return out


def word_frequencies(docs: DataFrame, text_col: str = "text") -> dict[bytes, int]:
    """How many texts of the whole table hold each word of the templates."""
    vocabulary = {w for notice in NOTICES for w in words_of(notice.text)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(found.keys()), "texts": list(found.values())})

    rows = (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, texts long")
            .groupBy("word").agg(F.sum("texts").alias("texts")).collect())  # one row per template word
    return {bytes(r["word"]): r["texts"] for r in rows}


def word_numbers(line: bytes, starts: Iterable[int]) -> Iterator[int]:
    """Numbers of the words that begin at ``starts``, in ascending order, in a line with a space before each word."""
    counted = number = 0
    for start in starts:
        number += line.count(b" ", counted, start)
        counted = start
        yield number - 1


def most_shared(places: dict[bytes, list[int]], template: Template, telling: list[int] | None) -> int:
    """The largest number of the template's words that one block holds, counting only blocks in which one
    of the ``telling`` places lies, if these are given.

    ``places`` lists where each word stands.  Only blocks with a rare word of the
    template are looked at, as no others can match.
    """
    rare = sorted(at for word in template.rare_words() for at in places.get(word, ()))
    events = [(at, word) for word in template.words for at in places.get(word, ())]
    events = sorted(events + [(at, b"") for at in telling or ()])
    inside: dict[bytes, int] = {}
    first = most = near = 0
    for at, word in events:
        inside[word] = inside.get(word, 0) + 1
        while events[first][0] <= at - BLOCK_WORDS:
            left = events[first][1]
            inside[left] -= 1
            if not inside[left]:
                del inside[left]
            first += 1
        while near < len(rare) and rare[near] <= at - BLOCK_WORDS:
            near += 1
        if near == len(rare):
            break
        if rare[near] <= at and (telling is None or b"" in inside):
            most = max(most, len(inside) - (b"" in inside))
    return most


class TemplateIndex:
    """The templates under each of the rare words that a matching block must share."""

    def __init__(self, templates: list[Template]):
        self.by_word: dict[bytes, list[Template]] = {}
        self.vocabulary = {word for template in templates for word in template.words}
        for template in templates:
            for word in template.rare_words():
                self.by_word.setdefault(word, []).append(template)

    def matches(self, words: list[bytes], line: bytes) -> dict[str, float]:
        """Labels of all templates that some block contains, with the largest share contained.

        ``line`` holds the same words with a space before and after each."""
        present = self.vocabulary.intersection(words)
        likely = {t.label: t for word in self.by_word.keys() & present for t in self.by_word[word]
                  if self.enough(t, present)}
        if not likely:
            return {}
        places: dict[bytes, list[int]] = {}
        for at, word in enumerate(words):
            if word in present:
                places.setdefault(word, []).append(at)
        best: dict[str, float] = {}
        for template in likely.values():
            telling = None
            if template.telling:
                telling = list(word_numbers(line, (m.start() for m in template.telling.finditer(line))))
                if not telling:
                    continue
            shared = most_shared(places, template, telling)
            if shared >= template.needed:
                best[template.label] = shared / len(template.words)
        return best

    @staticmethod
    def enough(template: Template, present: set[bytes]) -> bool:
        """Whether the text holds enough of the template's words, given up at the first place where it cannot."""
        spare = len(template.words) - template.needed
        for word in template.words:
            spare -= word not in present
            if spare < 0:
                return False
        return True


def phrase_places(line: bytes) -> list[tuple[int, str]]:
    """Word number and label of every place where a set phrase stands."""
    def starts(sought: bytes) -> Iterator[int]:
        at = line.find(sought)
        while at >= 0:
            yield at + 1
            at = line.find(sought, at + 1)

    return [(number, label) for phrase, label in PHRASES.items()
            for number in word_numbers(line, starts(f" {phrase} ".encode()))]


COLUMNS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double")


def with_licenses(docs: DataFrame, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the licences that each text names or quotes.

    Adds n_words, the number of set phrases (n_base) with the first and last
    word at which one starts, their labels, all labels with those of matching
    templates, and a score: 1 for a set phrase, else the largest share of a
    template that a block contains, 0 without a match.
    """
    index = TemplateIndex(ordered_templates(word_frequencies(docs, text_col), threshold))
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    @F.pandas_udf(COLUMNS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            line = b" " + b" ".join(words) + b" "
            places = phrase_places(line)
            quoted = index.matches(words, line)
            named = {label for _, label in places}
            starts = [at for at, _ in places]
            rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(named)), ",".join(sorted(named | quoted.keys())),
                         1.0 if places else max(quoted.values(), default=0.0)))
        frame = pd.DataFrame(rows, columns=names)
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    others = [F.col(f"`{c}`") for c in without(docs, *names).columns]
    return docs.select(*others, scan(F.col(text_col)).alias("__scan")).select(*others, "__scan.*")
