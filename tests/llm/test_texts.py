"""Operators on texts against direct evaluations over small made-up rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from civicflow.llm import bpe, license_scan, packing, personal_data, quality_classifier, quality_rules, simhash

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# Made-up rows with the cases that real tables hold: nulls, empties, repeats, long texts, odd characters.
LONG = sentence(1, 30_000)
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, LONG), (5, "Éa ß İ\x1c\x85 中文 <|endoftext|> it's"), (5, "Éa ß İ\x1c\x85 中文 <|endoftext|> it's"),
       (None, sentence(2, 40)), (7, "same line\nsame line\nother"), (8, "a b c d e a b c d e f g h i j")]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use for their own results.
    rows = [(i, t, "clash", None) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, ids string")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)})


def test_quality_report_counts_and_verdicts(docs):
    rows = quality_rules.quality_report(docs).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == repeated_words(row["text"])
        assert row["base_failed"] == (len(words) < 10 or 100 * row["n_repeat_words"] > 20 * len(words))
        assert row["kept"] == (row["rejected_by"] is None)


def test_cascade_runs_selective_cheap_rules_first():
    cheap, dear = quality_rules.Rule("cheap", lambda m: True), quality_rules.Rule("dear", lambda m: True)
    order = quality_rules.cascade_order([dear, cheap], {"cheap": (0.1, 50), "dear": (5.0, 60)})
    assert [r.name for r in order] == ["cheap", "dear"]
    assert quality_rules.first_rejection(quality_rules.TextMeasures("x"), order) == "cheap"


def test_rules_keep_columns_and_empty_tables(docs):
    kept = quality_rules.keep_good_texts(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} >= {None}
    assert quality_rules.quality_report(docs.limit(0)).count() == 0


def test_classifier_separates_held_out_texts(spark):
    # Made-up texts: bad ones carry symbols after every word.
    def text(i):
        return sentence(i, 60) if i % 2 else sentence(i, 60).replace(" ", " $$$ ")

    docs = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(3, 0), (None, 1), (7, 1)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels, "quality")
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.with_scores(docs, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(150, 200))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    none = quality_classifier.fit(docs, labels.limit(0), "quality")
    assert {r["score"] for r in quality_classifier.with_scores(docs, none).collect()} == {0.5}


def test_near_duplicates_equal_brute_force(spark):
    base = [sentence(i, 80) for i in range(12)]
    texts = base + [t + " extra" for t in base[:6]] + base[:3] + [None, "", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, base[0])], "doc_id long, text string")
    for limit in (5_000, 2):  # the second makes shards overflow into narrower ones
        found = {r["doc_id"]: r for r in simhash.near_duplicates(docs, max_distance=2, max_tree=limit).collect()}
        prints = [simhash.simhash(t) for t in texts]
        root = list(range(len(texts)))
        for _ in texts:
            for i, a in enumerate(prints):
                for j, b in enumerate(prints):
                    if (a ^ b).bit_count() <= 2:
                        root[i] = min(root[i], root[j])
        assert [found[i]["component_id"] for i in range(len(texts))] == root
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(root))


def test_tree_search_is_complete():
    values = [random.Random(5).getrandbits(12) for _ in range(300)]
    tree = simhash.BurkhardKellerTree()
    for value in set(values):
        tree.add(value)
    assert sorted(tree.within(77, 3)) == sorted(v for v in set(values) if (v ^ 77).bit_count() <= 3)


def test_encoding_equals_the_tokenizer(docs, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    for row in bpe.decoded(bpe.encoded(docs, tokenizer_file), tokenizer_file).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_and_whole(docs, tokenizer_file):
    pieces = packing.pack(docs, tokenizer_file, end_token=2, length=256).toPandas()
    whole = {r["text"]: bytes(r["ids"]) for r in bpe.encoded(docs, tokenizer_file).collect()}
    assert pieces["length"].sum() == sum(len(whole[t]) // 4 + 1 for _, t in ODD)
    longest = pieces[pieces["doc_id"] == 4].sort_values("start")
    assert b"".join(map(bytes, longest["ids"])) == whole[LONG] + (2).to_bytes(4, "little")
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        total = int(sequence["length"].sum())
        assert total <= 256 and total & (total - 1) == 0


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    walk = cells[np.argsort(packing.hilbert_places(cells, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


# Made-up contact data; none of it belongs to anyone.
CONTACTS = "é mail jo.x@mail.example.com_b@c.example and 10.0.0.255, 10.0.0.256; card 4111 1111 1111 1111 or +1 (614) 555-0100."


def test_personal_data_spans_and_redaction(spark):
    docs = spark.createDataFrame([(1, CONTACTS), (2, None), (3, ""), (4, "1 " * 20_000), (5, "a." * 20_000 + "@b.c")],
                                 "doc_id long, text string")
    model = personal_data.fit(docs)
    rows = {r["doc_id"]: r["personal"] for r in personal_data.with_spans(docs, model).collect()}
    found = {kind: [CONTACTS[s["start"]:s["end"]] for s in rows[1][kind]] for kind in personal_data.PATTERNS}
    assert found == {"email": ["jo.x@mail.example.com", "_b@c.example"], "ip": ["10.0.0.255"],
                     "card": ["4111 1111 1111 1111"], "phone": ["+1 (614) 555-0100"]}
    assert not any(rows[2][kind] for kind in personal_data.PATTERNS) and len(rows[5]["email"]) == 1
    clean = {r["doc_id"]: r["text"] for r in personal_data.redacted(docs).collect()}
    assert clean[1].startswith("é mail <email><email> and <ip>, 10.0.0.256; card <card> or <phone>.") and clean[2] is None


@pytest.mark.parametrize("more", [[], ["Mary Jones " * 500], ["Call Customer Service " * 500]])
def test_names_outside_the_list_are_put_to_the_vote(spark, more):
    # Made-up people and places; the numbers are there to outweigh the names.
    people = ["Mr. Ahmed Hassan", "Name: Ngozi O'Brien", "contact Jean-Luc Şahin", "Dr. Mei McAllister", "Mary Jones"]
    others = ["Call Customer Service", "at Charles University", "phone Support Desk", "on James Street", "Green Valley"]
    texts = [f"We met {t} again, see page 12 34." for t in people + others] + ["see page 12 34, 12 35, 12 36"] * 50 + more
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r["text"] for r in personal_data.redacted(docs).orderBy("doc_id").collect()]
    assert [t.split(" again")[0] for t in clean[:5]] == [
        "We met Mr. <other>", "We met Name: <other>", "We met contact <other>", "We met Dr. <other>", "We met <other>"]
    assert clean[5:60] == texts[5:60]


def test_reliability_follows_agreement():
    share, outcomes, belief = personal_data.estimate_reliability({"22": 50, "11": 50, "21": 2})
    assert belief["22"] > 0.9 and belief["11"] < 0.1 and 0.3 < share < 0.7 and len(outcomes) == 2


def test_license_scan_equals_direct_comparison(spark):
    notice = next(n.text for n in license_scan.NOTICES if n.label == "bsd")
    texts = [None, "", "It is under the MIT License. CC BY-NC!", sentence(1, 500) + " " + notice + " " + sentence(2, 500),
             " ".join(notice.split()[:10]), "apache license version 2 " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in license_scan.with_licenses(docs).collect()}
    assert rows[2]["base_labels"] == "cc-by-nc,mit" and (rows[2]["first_word"], rows[2]["last_word"]) == (2, 6)
    assert rows[3]["labels"] == "bsd" and rows[3]["base_labels"] == "" and rows[3]["score"] == 1.0
    assert rows[4]["labels"] == "" and rows[0]["n_words"] == 0 and rows[0]["first_word"] is None
    assert rows[5]["n_base"] == 3
