"""Token alignment against a comparison of every token of one side with every token of the other."""

import hashlib
import os
from collections import Counter

import pytest

from civicflow.llm import token_alignment

TEXTS = ["Hello wörld, the cat's hat", "Hello wörld, the cat's hat", " two  spaces\n\tand tabs ", "the the the", "日本語 😀 x",
         "a▁b", "<|endoftext|> <s>", "", None, "x", "the hat", " " * 3000 + "the", "antidisestablishmentarianism\x00 \x1c"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def tokens(text, files):
    """(id, first byte, last byte + 1) of each token on both sides, by the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text:
        return [], []
    byte_level, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    value = {**{chr(b): b for b in printable}, **{chr(256 + n): b for n, b in enumerate(others)}}
    a = [(i, bytes(value[c] for c in byte_level.id_to_token(i)))
         for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
          else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    sides = []
    for side in (a, b):
        if b"".join(t for _, t in side) != (" " + text).encode():
            return [], []
        at, placed = 0, []
        for i, t in side:
            placed.append((i, at, at + len(t)))
            at += len(t)
        sides.append(placed)
    return sides


def test_measures_equal_a_full_comparison(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "PAIRS_PER_PASS", 20)  # several passes
    monkeypatch.setattr(token_alignment, "HELD_LINKS", 8)  # several batches
    sides = [tokens(text, files) for text in TEXTS]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in sides]
    documents = Counter(pair for found in links for pair in set(found))
    highest = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, n_a string")
    out = token_alignment.align(table, *files)
    rows = {r["doc_id"]: r for r in out.documents.collect()}
    assert len(rows) == len(TEXTS)
    for number, (a, b) in enumerate(sides):
        row, found = rows[number], links[number]
        shared = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, start = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(a), len(b), len(groups), len(found))
        assert row["n_best"] == sum(documents[p] == highest[p[0]] for p in found)
        assert row["count_sum"] == sum(documents[p] for p in found)
        assert row["groups_sha256"] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
    assert {(r["a_id"], r["b_id"]): r["documents"] for r in out.pairs.collect()} == documents


def test_tables_without_texts(spark, files):
    table = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    rows = token_alignment.align(table, *files).documents.collect()
    assert [tuple(r)[2:] for r in rows] == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert token_alignment.align(table.limit(0), *files).documents.count() == 0
