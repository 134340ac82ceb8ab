"""Pieces against the vocabulary's own tokenizer, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

from sentencepiece import SentencePieceProcessor

from kestrel.llm.pieces import decode_pieces, default_model_file, document_pieces, encode_pieces
from tests.conftest import data_dir


def test_odd_texts(spark):
    rng = random.Random(10)
    texts = [None, "", " ", "   ", "a", " Hello  world\n a\t ", "▁x", "x" * 5000, "ab" * 3000, " " * 100, "Ω≈ç\U0001f600̀é", "<s></s><unk><0x0A>", "\r\n;\r", "　\xa0"]
    texts += ["".join(rng.choices("aeinorst THhé\n ▁1.;{}\U0001f600ß中", k=rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "p", 1) for i, t in enumerate(texts)], "id int, text string, pieces string, `a.b` int")
    model = SentencePieceProcessor(model_file=default_model_file())
    rows = decode_pieces(encode_pieces(docs, default_model_file()), default_model_file()).collect()
    assert {r["row"]["id"]: list(r.pieces) for r in rows} == {i: model.encode(t or "") for i, t in enumerate(texts)}
    assert {r["row"]["id"]: r.decoded for r in rows} == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}


def test_query_over_the_documents(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    model = SentencePieceProcessor(model_file=default_model_file())
    got = {r.doc_id: (r.n_pieces, list(r.pieces), r.decoded_sha256) for r in document_pieces(spark, folder).collect()}
    want = {i: model.encode(t) for i, t in texts.items()}
    assert got == {i: (len(ids), ids, hashlib.sha256(texts[i].encode()).hexdigest()) for i, ids in want.items()}
