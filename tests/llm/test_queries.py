"""Queries over whole tables against plain evaluations of the same tables."""

import hashlib
import re

import pytest

from civicflow.llm import queries

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_document_secrets(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.document_secrets(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for row in rows:
        text = texts[row["doc_id"]]
        spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        kinds = [kind for _, _, kind, _ in spans]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [kinds.count(k) for k in ("assign", "access", "hex")]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) - {""} <= set(row["spans"].split(","))
    assert sum(row["n_assign"] for row in rows)


def test_aligned_document_tokens(spark, sf_dir):
    rows = queries.aligned_document_tokens(spark, sf_dir).collect()
    assert len(rows) == len({r["doc_id"] for r in rows}) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    for row in rows:
        assert row["n_groups"] <= min(row["n_a"], row["n_b"]) <= row["n_links"] <= row["count_sum"] or not row["n_a"]
        assert row["n_links"] == row["n_a"] + row["n_b"] - row["n_groups"]
