"""License phrases against a plain reading, and rules on made-up notices."""

from __future__ import annotations

import os
import random
import re

from kestrel.llm.licenses import PHRASES, license_scan, scan_licenses, signature_rules
from tests.conftest import data_dir


def places(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(found)


def test_phrases_match_plain_reading(spark):
    rng = random.Random(4)
    parts = ["MIT", "license", "Apache", "cc", "CC-BY", "by", "GNU General\nPublic License", "é", "licenseé", "the", ".", "K", "İ", "mit  license mit license"]
    texts = [None, "", "cc by", "--CC...BY", "ccby", "cc byé"] + [rng.choice([" ", "", "/", "\x01"]).join(rng.choices(parts, k=rng.randrange(12))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, found string")
    got = {r.id: (r.license.n_words, sorted((p.word, p.label) for p in r.license.places)) for r in scan_licenses(docs).collect()}
    assert got == {i: places(t) for i, t in enumerate(texts)}


def test_the_best_rule_stands(spark):
    # Made-up notices.
    notices = {
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc-4.0"], 1.0),
        "This is licensed under the GNU General Public License, version 3.": (["gpl", "gpl-3.0"], 1.0),
        "Distributed under the terms of the Mozilla Public License v2.0": (["mpl-2.0"], 0.9),
        "License: ISC license": (["isc"], 0.8),
        "the three-clause BSD license": (["bsd-3-clause"], 0.6),
        "a driving licence is required": ([], 0.0),
        "GNU lesser general public license 2.1\nMIT license": (["lgpl-2.1", "mit"], 0.6),
    }
    docs = spark.createDataFrame([(n,) for n in notices], "text string")
    assert {r.text: (list(r.license["labels"]), r.license.score) for r in scan_licenses(docs).collect()} == notices
    assert len({regex for _, _, regex, _ in signature_rules()}) > 200


def labels_of(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r.text: (list(r.license["labels"]), r.license.score) for r in scan_licenses(docs).collect()}


def test_notices_without_license_words_or_over_several_lines(spark):
    # Made-up notices.
    notices = {
        "Released under the GNU GPL v3.": (["gpl-3.0"], 0.9),
        " * under the terms of the GNU Lesser General Public\n * License, version 2.1": (["lgpl-2.1"], 0.6),
        "# Licensed under the\r\n#   Mozilla Public\r\n# License 2.0": (["mpl-2.0"], 1.0),
        "// Foo. All rights\n// reserved": (["all-rights-reserved"], 0.6),
    }
    assert labels_of(spark, notices) == notices


def test_identifiers_and_license_texts(spark):
    # Made-up notices, and opening sentences of well-known licenses.
    notices = {
        "// SPDX-License-Identifier: Apache-2.0": (["apache-2.0"], 1.0),
        "SPDX-License-Identifier: MIT": (["mit"], 1.0),
        "# SPDX-License-Identifier: GPL-3.0-or-later": (["gpl-3.0"], 1.0),
        "SPDX-License-Identifier: (MIT OR BSD-3-Clause)\nint x;": (["bsd-3-clause", "mit"], 1.0),
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": (["cc-by-nc-sa-4.0"], 1.0),
        "Licensed under GPLv3": (["gpl-3.0"], 1.0),
        "Licensed under the transmission agreement": ([], 0.0),
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software": (["mit"], 1.0),
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": (["bsd"], 1.0),
        "under a Creative Commons Attribution 4.0 International License.": (["cc-by"], 1.0),
        "Creative Commons Attribution-ShareAlike 3.0": (["cc-by-sa"], 1.0),
        "Permission was granted by the commons; redistribution of gnu meat is reserved": ([], 0.0),
    }
    got = labels_of(spark, notices)
    # The phrase that always counts may add its label.
    assert {t: ([x for x in labels if x != "cc-by" or x in notices[t][0]], score) for t, (labels, score) in got.items()} == notices


def test_every_notice_of_a_text_counts(spark):
    # Made-up notices.
    notices = {
        "Photos: CC BY-NC-SA. Text: CC BY-NC.": (["cc-by", "cc-by-nc", "cc-by-nc-sa"], 0.6),
        "the 2-clause BSD license or the BSD license": (["bsd", "bsd-2-clause"], 0.6),
    }
    assert labels_of(spark, notices) == notices


def test_query_over_the_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = license_scan(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, found = places(texts[r.doc_id])
        where = [i for i, _ in found]
        labels = {label for _, label in found}
        assert (r.n_words, r.n_base, r.base_labels) == (n_words, len(found), ",".join(sorted(labels)))
        assert (r.first_word, r.last_word) == ((min(where), max(where)) if where else (None, None))
        assert labels <= set(r["labels"].split(",")) and (r.score > 0) == bool(r["labels"])
    assert any(r.n_base for r in rows)
