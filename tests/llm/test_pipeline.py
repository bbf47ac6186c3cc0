"""The document pipeline from end to end on the smallest tables, and on odd ones."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from reelrank.plans import storage


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stages_keep_columns_and_only_drop_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = storage.stored(stage(spark, docs, path), "test-stage")
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and docs.columns == columns, name
        ids = left
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert {r.doc_id for r in encoded.collect()} == ids
    assert ids


def test_a_run_leaves_one_table_for_each_stage(spark, small):
    root = storage.shared_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    assert corpus_pipeline.run(spark, small).count() > 0
    left = {name.rpartition("-")[0] for name in set(os.listdir(root)) - before}
    assert left == {name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES}
