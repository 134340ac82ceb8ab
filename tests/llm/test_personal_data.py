"""Personal data against a plain reading of the patterns, and the model on made-up spans."""

from __future__ import annotations

import hashlib
import os
import random
import re

from kestrel.llm.personal_data import boost_trees, calibrated_threshold, find_candidates, personal_data, redact_personal_data
from tests.conftest import data_dir


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def base_spans(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m)]


def test_base_spans_match_plain_reading(spark):
    # Made-up addresses and numbers, and random strings of the characters that matter.
    rng = random.Random(6)
    texts = [
        None, "", "a@b.c", "a@b.c_d@e.f", "x@y", "é a.b+c%d@e-f.gh.ij. k@l..m @n.o", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.001.1.1",
        "4111111111111111 4111-1111-1111-1111 4111 1111 1111 1112", "12  4111111111111111-", "+1 (555) 010-9999 +12 +1234567890123456", "\U0001f600 +49 30 1234567",
        "a" * 30000, "1" * 30000, "1 " * 9000, "a@" * 9000, "+" * 9000, "1." * 9000, "a.b@" + "c." * 9000,
    ]
    for alphabet in ("a1.@-_+é ", "0123456789 -", "+12 ().-", "25.0"):
        texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(70))) for _ in range(250)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, base string")
    got = {r.id: [(s.kind, s.start, s.end) for s in r.personal.base] for r in find_candidates(docs).collect()}
    assert got == {i: base_spans(t) for i, t in enumerate(texts)}


def test_trees_learn_which_proposals_to_trust():
    patterns = [(0b0001, 50, 49), (0b0101, 40, 40), (0b0010, 60, 1), (0b0110, 10, 9), (0b0000, 100, 0)]
    model = boost_trees(patterns)
    score = lambda bits: sum(v[(bits >> a & 1) * 2 + (bits >> b & 1)] for a, b, v in model)
    threshold = calibrated_threshold(model, patterns, 0.95)
    assert {bits for bits, _, _ in patterns if score(bits) >= threshold} == {0b0001, 0b0101, 0b0110}


def test_redaction(spark):
    # Made-up contact data; the spelled-out address is only proposed.
    rows = [(1, "Mail jo.doe@example.com, or +1 (555) 010-9999.", "a"), (2, None, "b"), (3, "nothing é", "c"), (4, "x 10.0.0.1é y@z.org", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    clean = redact_personal_data(docs)
    assert clean.columns == docs.columns
    assert sorted(tuple(r) for r in clean.collect()) == [
        (1, "Mail [EMAIL], or [PHONE].", "a"), (2, None, "b"), (3, "nothing é", "c"), (4, "x [IP]é [EMAIL]", None)
    ]
    assert redact_personal_data(docs.limit(0)).collect() == []


def test_spans_beyond_the_patterns_are_redacted_among_dates_and_ids(spark):
    # Made-up contact data, none of it among the labelled examples.
    personal = {
        "Ring (555) 123-4567 today.": "Ring [OTHER] today.",
        "On 2024-05-06 555-010-0177 rang.": "On 2024-05-06 [OTHER] rang.",
        "Write to ann.lee (at) example dot com!": "Write to [OTHER]!",
        "ann.lee[at]example.net": "[OTHER]",
        "Telefon: 030 23125 777, Zimmer 4": "Telefon: [OTHER], Zimmer 4",
        "020 7946 0321 or kö@bär.example": "[OTHER] or [OTHER]",
    }
    other = [f"Seen on 20{i % 30:02}-0{i % 9 + 1}-1{i % 10}, id {734512309 + 7919 * i}, part 0{i % 9 + 1}.1{i % 10}.2019." for i in range(500)]
    docs = spark.createDataFrame([(t,) for t in [*personal, *other]], "text string")
    assert [r.text for r in redact_personal_data(docs).collect()] == [*personal.values(), *other]


def test_query_over_the_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = personal_data(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.n_card for r in rows)
    for r in rows:
        base = base_spans(texts[r.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        kinds = [k for k, _, _ in base]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds.count(k) for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)
