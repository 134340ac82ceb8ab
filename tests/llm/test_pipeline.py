"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import data_dir


def test_every_stage_takes_effect(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    good = {r.doc_id for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality = 1").collect()}
    seen, columns = docs, docs.columns
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, folder).cache()
        assert seen.columns == columns
        texts[name] = {r.doc_id: r.text for r in seen.collect()}
    ids = {name: set(t) for name, t in texts.items()}
    assert len(good - ids["quality rules"]) <= 0.1 * len(good)
    assert ids["near duplicates"] < ids["quality rules"]
    assert any("[EMAIL]" in t for t in texts["personal data"].values())
    result = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in result} == ids["personal data"] and all(r.n_pieces == len(r.pieces) for r in result)
