"""Toxicity scores: accuracy on held-out labels, and small tables. The insults and texts here are made up for the tests."""

from __future__ import annotations

import os
import zlib

import pyarrow.parquet as pq

from fleetspark.llm import toxicity

DOCS = "doc_id long, text string, score long"
LABELS = "doc_id long, toxic int"


def test_held_out_labels(spark, sf01):
    toxic = {r["doc_id"]: r["toxic"] for r in pq.read_table(os.path.join(sf01, "labels.parquet")).to_pylist()}
    found = toxicity.document_toxicity(spark, sf01).collect()
    assert len(found) == pq.read_metadata(os.path.join(sf01, "documents.parquet")).num_rows
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in found)
    right = {0: [], 1: []}
    for r in found:
        if r.held_out and r.doc_id in toxic:
            right[toxic[r.doc_id]].append(r.predicted == toxic[r.doc_id])
    assert sum(right[1]) >= 0.6 * len(right[1]) and sum(right[0]) >= 0.98 * len(right[0])


def test_terms_of_examples(spark):
    toxic = [(f"so much zarguffs{i} here", 1) for i in range(60)]
    clean = [(f"nothing{i} to see here", 0) for i in range(300)]
    terms = toxicity.find_terms(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    assert any(t.startswith("zarg") for t in terms) and not any(t.startswith(("here", "noth")) for t in terms)


def test_small_and_odd_tables(spark):
    rows = [(i, "what a zarguff you are" if i % 4 == 0 else f"plain words {i}", 1) for i in range(400)]
    rows += [(400, None, 1), (401, "", 1), (402, "zarguff", 1), (402, "friend", 1), (None, "zarguff again", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], LABELS)
    scores = toxicity.score_toxicity(docs, labels).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    high = sorted((r.doc_id for r in scores if r.score >= 0.5), key=str)
    assert high == sorted([*range(0, 400, 4), 402, None], key=str)
    for few in (spark.createDataFrame([], LABELS), spark.createDataFrame([(1, 1)], LABELS)):
        assert {r.score for r in toxicity.score_toxicity(docs, few).collect()} == {0.0}
    assert toxicity.score_toxicity(spark.createDataFrame([], DOCS), labels).isEmpty()
