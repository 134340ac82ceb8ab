"""Find license notices in texts with ordered signature rules.

A rule is a regular expression for one license in one form of notice, such as a full grant, an identifier
or a bare name. All notices are cut out first, also those that run over several lines; a rule is tried only on
notices that hold its keyword, and where detections overlap, the one of the stronger form or the wider span stands.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import read_table

# label: (keyword in lower case, regular expression of the name, versions that get labels of their own)
LICENSES = {
    "gpl": ("gnu", r"(?:the )?gnu (?:general public license|gpl)", "1.0 2.0 3.0"),
    "lgpl": ("lesser", r"(?:the )?gnu lesser general public license", "2.1 3.0"),
    "agpl": ("affero", r"(?:the )?gnu affero general public license", "3.0"),
    "gfdl": ("documentation", r"(?:the )?gnu free documentation license", "1.2 1.3"),
    "apache": ("apache", r"(?:the )?apache (?:software )?license", "1.1 2.0"),
    "mit": ("mit", r"(?:the )?mit(?:/x11)? license", ""),
    "bsd": ("bsd", r"(?:the )?(?:new |modified |simplified )?bsd license", ""),
    "bsd-2-clause": ("clause", r"(?:the )?(?:2|two)[- ]clause bsd license", ""),
    "bsd-3-clause": ("clause", r"(?:the )?(?:3|three)[- ]clause bsd license", ""),
    "isc": ("isc", r"(?:the )?isc license", ""),
    "mpl": ("mozilla", r"(?:the )?mozilla public license", "1.1 2.0"),
    "epl": ("eclipse", r"(?:the )?eclipse public license", "1.0 2.0"),
    "eupl": ("european", r"(?:the )?european union public licen[cs]e", "1.1 1.2"),
    "cddl": ("distribution", r"(?:the )?common development and distribution license", "1.0 1.1"),
    "artistic": ("artistic", r"(?:the )?artistic license", "1.0 2.0"),
    "zlib": ("zlib", r"(?:the )?zlib(?:/libpng)? license", ""),
    "boost": ("boost", r"(?:the )?boost software license", "1.0"),
    "unlicense": ("unlicense", r"(?:the )?unlicense", ""),
    "wtfpl": ("wtfpl", r"(?:the )?wtfpl", ""),
    "ofl": ("font", r"(?:the )?sil open font license", "1.0 1.1"),
    "odbl": ("database", r"(?:the )?open (?:data commons open )?database license", "1.0"),
    "psf": ("python", r"(?:the )?python software foundation license", "2.0"),
    "cc0": ("cc0", r"cc0", "1.0"),
    "cc-by": ("cc", r"cc[- ]by", "2.0 2.5 3.0 4.0"),
    "cc-by-sa": ("sa", r"cc[- ]by-sa", "2.0 2.5 3.0 4.0"),
    "cc-by-nc": ("nc", r"cc[- ]by-nc", "2.0 2.5 3.0 4.0"),
    "cc-by-nd": ("nd", r"cc[- ]by-nd", "2.0 2.5 3.0 4.0"),
    "cc-by-nc-sa": ("nc-sa", r"cc[- ]by-nc-sa", "2.0 2.5 3.0 4.0"),
    "cc-by-nc-nd": ("nc-nd", r"cc[- ]by-nc-nd", "2.0 2.5 3.0 4.0"),
    "all-rights-reserved": ("rights", r"all rights reserved", ""),
}

# Opening sentences of license texts, which seldom name the license: (keyword, regular expression).
OPENINGS = {
    "mit": ("permission", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "boost": ("permission", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    "isc": ("permission", r"permission to use, copy, modify,? (?:and/or|and) distribute this software for any purpose with or without fee"),
    "bsd": ("redistribution", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    "unlicense": ("unencumbered", r"this is free and unencumbered software released into the public domain"),
    "cc-by": ("commons", r"creative commons attribution(?! ?-)"),
    "cc-by-sa": ("commons", r"creative commons attribution ?- ?share ?alike"),
    "cc-by-nc": ("commons", r"creative commons attribution ?- ?non ?commercial(?! ?-)"),
    "cc-by-nd": ("commons", r"creative commons attribution ?- ?no ?deriv(?:ative)?s"),
    "cc-by-nc-sa": ("commons", r"creative commons attribution ?- ?non ?commercial ?- ?share ?alike"),
    "cc-by-nc-nd": ("commons", r"creative commons attribution ?- ?non ?commercial ?- ?no ?deriv(?:ative)?s"),
}

# Short identifiers, which count behind a tag or "licensed under": label and regular expression, without the version.
IDENTIFIERS = {
    "gpl": "gpl",
    "lgpl": "lgpl",
    "agpl": "agpl",
    "gfdl": "gfdl",
    "apache": "apache",
    "mit": "mit",
    "bsd-2-clause": "bsd-2-clause",
    "bsd-3-clause": "bsd-3-clause",
    "isc": "isc",
    "mpl": "mpl",
    "epl": "epl",
    "eupl": "eupl",
    "cddl": "cddl",
    "artistic": "artistic",
    "zlib": "zlib",
    "boost": "bsl",
    "unlicense": "unlicense",
    "wtfpl": "wtfpl",
    "ofl": "ofl",
    "odbl": "odbl",
    "psf": "psf",
    "cc0": "cc0",
    "cc-by": "cc-by",
    "cc-by-sa": "cc-by-sa",
    "cc-by-nc": "cc-by-nc",
    "cc-by-nd": "cc-by-nd",
    "cc-by-nc-sa": "cc-by-nc-sa",
    "cc-by-nc-nd": "cc-by-nc-nd",
}
_TAG = "spdx-license-identifier:"

# One of these words is in every notice; "cc" only as a word of its own. Texts without any are not searched.
KEYWORDS = ("licen", "gnu", "cc0", "wtfpl", "reserved", "permission", "redistribution", "unencumbered", "commons", "cc-", "cc ", "cc\n", "cc\r", "cc\t")

# Forms of notice around a license's name, weakest first, with the confidence that the text is under it.
FORMS = (
    (r"\b{name}\b", 0.6),
    (r"\b(?:see|read|refer to) {name}\b", 0.7),
    (r"\blicen[cs]es?: ?{name}\b", 0.8),
    (r"\b(?:released|distributed|available|published|provided) under (?:the terms of )?{name}\b", 0.9),
    (r"\b(?:dual[- ])?licen[cs]ed under (?:the terms of )?{name}\b", 1.0),
)

# What may stand between two words of a notice: white space, also with line breaks and comment marks.
_SPACE = r"(?:\s[\s*#;/%!|>-]*+)"


def _notices() -> tuple[str, str]:
    """Regular expressions of all names of licenses, and of names with the words and the version around them."""
    # Where one name begins another, the longer one is tried first.
    names = "|".join(sorted((name for _, name, _ in LICENSES.values()), key=len, reverse=True))
    openings = "|".join(sorted((opening for _, opening in OPENINGS.values()), key=len, reverse=True))
    around = "|".join(form.removeprefix(r"\b").removesuffix(r"{name}\b") for form, _ in FORMS[1:])
    version = r"(?:,? (?:version |v\.? ?)?[0-9]+(?:\.[0-9]+)*)?"
    identifiers = "|".join(sorted(IDENTIFIERS.values(), key=len, reverse=True))
    short = rf"{_TAG} ?[(a-z0-9.+)-]+(?: (?:and|or|with) [(a-z0-9.+)-]+)*|licen[cs]ed under (?:the )?(?:{identifiers})(?:-?v?[0-9]+(?:\.[0-9]+)*)?(?:\+|-only|-or-later)?(?![a-z0-9-])(?! licen[cs]e)"
    spaced = lambda regex: "(?i)" + regex.replace("[- ]", f"(?:-|{_SPACE})").replace(" ", _SPACE)
    return spaced(rf"\b(?:{names}|{openings}|{short})"), spaced(rf"\b(?:{openings}|{short}|(?:{around})?(?:{names}){version}\b)")


_NAMES, _NOTICES = _notices()
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, as consecutive words.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
_PHRASE_GATE = "(?i)" + "|".join(p.replace(" ", _BETWEEN_WORDS) for p in PHRASES)


def signature_rules() -> list[tuple[str, str, str, float]]:
    """(label, keyword, regular expression, confidence) of every rule: each license and version in each form."""
    rules = []
    for label, (keyword, name, versions) in LICENSES.items():
        for form, confidence in FORMS:
            rules.append((label, keyword, form.format(name=name), confidence))
            for version in versions.split():
                number = version.removesuffix(".0").replace(".", r"\.") + (r"(?:\.0)?" if version.endswith(".0") else "")
                rules.append(
                    (f"{label}-{version}", keyword, form.format(name=rf"{name},? (?:version |v\.? ?)?{number}"), confidence)
                )
    rules += [(label, keyword, rf"\b{opening}", 1.0) for label, (keyword, opening) in OPENINGS.items()]
    for label, identifier in IDENTIFIERS.items():
        named = rf"\b(?:{_TAG} ?|licen[cs]ed under (?:the )?){identifier}"
        rules.append((label, identifier, rf"{named}(?=v?[0-9]|[^a-z0-9]|$)", 1.0))
        for version in LICENSES[label][2].split():
            number = version.removesuffix(".0").replace(".", r"\.") + (r"(?:\.0)?" if version.endswith(".0") else "")
            rules.append((f"{label}-{version}", identifier, rf"{named}-?v?{number}(?![0-9]|\.[0-9])", 1.0))
    return rules


def _single(notice: Column) -> Column:
    """A notice as an array; a tag that joins several identifiers gives one notice for each."""
    listed = F.regexp_replace(F.substr(notice, F.lit(len(_TAG) + 1)), "[()]", "")
    each = F.transform(F.split(listed, " (?:and|or|with) "), lambda i: F.concat(F.lit(_TAG), F.trim(i)))
    return F.when(notice.startswith(_TAG), each).otherwise(F.array(notice))


def _ascii_lower(text: Column) -> Column:
    upper = "".join(map(chr, range(65, 91)))
    return F.translate(text, upper, upper.lower())


def _detections(notice: Column) -> Column:
    """Detections of all rules in one notice, without those that lie inside a better one."""
    rules = F.array(
        *[
            F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(regex).alias("regex"), F.lit(confidence).alias("confidence"))
            for label, keyword, regex, confidence in signature_rules()
        ]
    )
    tried = F.filter(rules, lambda r: F.contains(notice, r["keyword"]) & F.regexp_like(notice, r["regex"]))
    found = F.transform(
        tried,
        lambda r: F.struct(
            r["label"].alias("label"),
            r["confidence"].alias("confidence"),
            F.regexp_instr(notice, r["regex"]).alias("start"),
            (F.regexp_instr(notice, r["regex"]) + F.length(F.regexp_substr(notice, r["regex"]))).alias("end"),
        ),
    )
    inside = lambda x, y: (y["start"] <= x["start"]) & (y["end"] >= x["end"])
    wider = lambda x, y: y["end"] - y["start"] > x["end"] - x["start"]
    better = lambda x, y: inside(x, y) & (wider(x, y) | (y["confidence"] > x["confidence"]))
    return F.transform(
        F.array(found), lambda all_found: F.filter(all_found, lambda x: ~F.exists(all_found, lambda y: better(x, y)))
    )[0]


def _phrase_places(words: Column, phrase: list[str], label: str) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - 1)
    same = F.filter(starts, lambda i: F.slice(words, i + 1, len(phrase)) == F.array(*map(F.lit, phrase)))
    return F.transform(same, lambda i: F.struct(i.alias("word"), F.lit(label).alias("label")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``license`` of what their texts say about licenses.

    n_words (runs of ASCII letters and digits and non-ASCII characters), ``places`` (first word and label of
    each phrase of ``PHRASES``, A-Z as a-z), ``labels`` (sorted, of phrases and rules) and ``score`` (confidence
    of the strongest detection, at least 0.5 with a phrase, 0 without any). A null text counts as empty. An earlier
    column ``license`` is replaced.
    """
    docs = docs.drop("license")
    text = F.coalesce("text", F.lit(""))
    words = F.split(F.trim(F.regexp_replace(_ascii_lower(text), _BETWEEN_WORDS, " ")), " ")

    def places(w: Column) -> Column:
        return F.concat(*[_phrase_places(w, phrase.split(), label) for phrase, label in PHRASES.items()])

    no_places = F.array().cast("array<struct<word:int,label:string>>")
    notices = F.transform(F.regexp_extract_all(text, F.lit(_NOTICES), F.lit(0)), lambda n: _ascii_lower(F.regexp_replace(n, _SPACE, " ")))
    found = F.flatten(F.transform(F.array_distinct(F.flatten(F.transform(notices, _single))), _detections))
    no_found = F.array().cast("array<struct<label:string,confidence:double,start:int,end:int>>")
    lower = F.lower(text)
    named = reduce(lambda a, b: a | b, [F.contains(lower, F.lit(k)) for k in KEYWORDS]) & text.rlike(_NAMES)
    scanned = F.struct(
        F.size(F.array_remove(F.split(text, _BETWEEN_WORDS), "")).cast("long").alias("n_words"),
        F.when(text.rlike(_PHRASE_GATE), F.transform(F.array(words), places)[0]).otherwise(no_places).alias("places"),
        F.when(named, found).otherwise(no_found).alias("found"),
    )
    # The generator keeps the scan from running again for each field that is used.
    scanned_docs = docs.select("*", F.explode(F.array(scanned)).alias("license"))
    seen = F.col("license")
    labels = F.array_sort(F.array_distinct(F.concat(seen["places"]["label"], seen["found"]["label"])))
    strongest = F.coalesce(F.array_max(seen["found"]["confidence"]), F.lit(0.0))
    return scanned_docs.withColumn(
        "license",
        F.struct(
            "license.n_words",
            "license.places",
            labels.alias("labels"),
            F.greatest(strongest, F.when(F.size(seen["places"]) > 0, 0.5).otherwise(0.0)).alias("score"),
        ),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: license phrases with their first and last place, and all license labels."""
    scanned = scan_licenses(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    places = F.col("license.places")
    return scanned.select(
        "doc_id",
        "license.n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places["word"]).cast("long").alias("first_word"),
        F.array_max(places["word"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(places["label"])), ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"),
        "license.score",
    )
