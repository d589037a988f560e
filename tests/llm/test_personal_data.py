import random
import re
import time

from pyspark.sql import functions as F

from civicflow.llm import personal_data


def test_running_combines_each_item_with_all_before(spark):
    rows = [([],), ([5],), ([3, 1, 4, 1, 5, 9, 2],)]
    df = spark.createDataFrame(rows, "x array<int>")
    found = df.select("x", personal_data.running(F.col("x"), lambda a, b: a + b).alias("sum"),
                      personal_data.running(F.col("x"), F.greatest).alias("max")).collect()
    for r in found:
        assert r["sum"] == [sum(r["x"][:i + 1]) for i in range(len(r["x"]))]
        assert r["max"] == [max(r["x"][:i + 1]) for i in range(len(r["x"]))]


def test_spans_and_masking_equal_a_plain_version(spark):
    # Made-up addresses and numbers between odd characters, the mark of byte order among them.
    rng = random.Random(4)
    parts = ["jo@mail.example", "10.0.0.7", "999.1.1.1", "+1 614 555 0100", "\ufeff", "😀 é", "x", " ", "\n", "614-555-0100"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", ", "]) for _ in range(rng.randrange(40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.fit(docs)
    rows = personal_data.with_spans(docs, model).collect()
    clean = {r["doc_id"]: r["text"] for r in personal_data.redacted(docs).collect()}
    for r in rows:
        text, spans = r["text"], r["personal"]
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(s["start"], s["end"]) for s in spans["email"]] == mails
        fixed = [s for kind in personal_data.PATTERNS for s in spans[kind]]
        assert all(text[s["start"]:s["end"]] == s["text"] for s in fixed)
        assert not any(s["start"] < o["end"] and o["start"] < s["end"] for s in fixed for o in spans["other"])
        out, at = "", 0
        for start, end, kind in sorted((s["start"], s["end"], kind) for kind in (*personal_data.PATTERNS, "other")
                                       for s in spans[kind]):
            if start >= at:
                out += text[at:start] + f"<{kind}>"
            at = max(at, end)
        assert clean[r["doc_id"]] == out + text[at:]
    assert any(r["personal"]["other"] for r in rows)


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(matches: int) -> float:
        docs = spark.createDataFrame([(1, "jo@mail.example, 614-555-0100; " * matches)], "doc_id long, text string")
        begun = time.monotonic()
        assert personal_data.redacted(docs).first()["text"] == "<email>, <other>; " * matches
        return time.monotonic() - begun

    seconds(10)
    assert seconds(32_000) < 8 * max(seconds(8_000), 1.0)


def test_contrary_labeler_is_rated_low():
    # Votes of three labelers, 2 for personal and 1 against; the third contradicts the others.
    for selected in (False, True):
        _, outcomes, belief = personal_data.estimate_reliability(
            {"221": 400, "112": 400, "222": 8, "111": 8}, selected=selected)
        right = [(o[0][1] + o[1][2]) / 2 for o in outcomes]
        assert min(right[:2]) > 0.9 and right[2] < 0.1
        assert belief["221"] > 0.9 and belief["112"] < 0.1


def test_learned_spans_where_fixed_patterns_find_nothing(spark):
    # Made-up people and numbers.
    texts = ["Call 614-555-0100 or ask for Mary Jones.", "Passport 123-45-6789, name: Ngozi Eze", "See page 12 34."]
    docs = spark.createDataFrame(list(enumerate(texts * 20)), "doc_id long, text string")
    rows = {r["doc_id"]: r["personal"] for r in personal_data.with_spans(docs, personal_data.fit(docs)).collect()}
    found = [[texts[i][s["start"]:s["end"]] for s in rows[i]["other"]] for i in range(3)]
    assert found == [["614-555-0100", "Mary Jones"], ["123-45-6789", "Ngozi Eze"], []]
    assert not any(rows[i][kind] for i in range(3) for kind in personal_data.PATTERNS)
