"""The stages of the corpus pipeline on small made-up rows and on a small corpus."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone market window garden letter music winter paper bridge engine doctor school island".split()


def prose(seed, n=60):
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + choose.choice(["", "s", "ed", "ing"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def small_dir(sf_dir):
    return sf_dir.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    # Made-up contact data; column "personal" has a name that a stage could use for itself.
    rows = [(1, prose(1)), (2, prose(1)), (3, prose(3) + " Write to jo@example.com today."), (4, None), (5, ""),
            (6, "x"), (7, prose(7, 20_000)), (3, prose(3) + " Write to jo@example.com today."), (8, prose(8))]
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "mine") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, personal string")


def test_quality_rules_drop_only_bad_texts(spark, docs, small_dir):
    kept = corpus_pipeline.apply_quality_rules(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 3, 7, 8]


def test_one_copy_stays(spark, docs, small_dir):
    kept = corpus_pipeline.drop_copies(spark, docs.where("length(text) > 5"), small_dir)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 7, 8]


def test_contact_data_is_masked_and_other_columns_stay(spark, docs, small_dir):
    masked = corpus_pipeline.mask_personal_data(spark, docs, small_dir)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    for row in masked.collect():
        assert row["personal"] == "mine"
        if row["doc_id"] == 3:
            assert row["text"] == prose(3) + " Write to <email> today." and row["n_chars"] == len(row["text"])
        if row["doc_id"] in (1, 7):
            assert row["text"] == prose(row["doc_id"], 60 if row["doc_id"] == 1 else 20_000)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stages_take_empty_tables(spark, docs, small_dir, stage):
    assert stage[1](spark, docs.limit(0), small_dir).count() == 0


def test_whole_run_packs_full_sequences(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).toPandas()
    assert len(pieces) and pieces.groupby("sequence_id")["length"].sum().max() <= 4096
    assert pieces.groupby("doc_id")["length"].sum().equals(pieces.groupby("doc_id")["doc_tokens"].first().rename("length"))
