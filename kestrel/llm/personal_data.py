"""Find and redact personal data with patterns and a small boosted-tree model.

Exact patterns find e-mail and IP addresses, payment cards and phone numbers. High-recall generators also
propose looser, overlapping spans: anything around an @ sign, any long group of digits, phone numbers as written
within a country, addresses that are spelled out. Boosted trees learn from labelled examples
(``kestrel.llm.personal_examples``) which of them are personal data, by their format and the words before them,
and proposals that score above a calibrated threshold are redacted too.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.personal_examples import OTHER, PERSONAL
from kestrel.llm.storage import read_table

# Kinds in the order in which spans are listed: a cheap test whether a text can hold any, and the pattern.
# Possessive parts and look-behinds keep long runs of matching characters linear.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][0-9 -]{15}", r"(?<![0-9])(?=[0-9 -]{16})[0-9]++(?:[ -][0-9]++)*+"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}

# What the generators propose, in the same form.
GENERATORS = {
    "at": ("@", r"(?<![^\s<>\"'(),;@])[^\s<>\"'(),;@]*+@[^\s<>\"'(),;]*+"),
    "digits": (r"[0-9][0-9 ().-]{6}", r"(?<![0-9A-Za-z])[+(]?[0-9][0-9 ().-]{6,}(?<=[0-9])(?![0-9A-Za-z])"),
    # An area code in parentheses, groups of 3-3-4 digits, or a leading 0; also after other digits, such as a date.
    "domestic": (
        r"[0-9][)/ .-] ?[0-9]",
        r"(?<![0-9A-Za-z+(]|[0-9][.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|(?:\(0[1-9][0-9]{0,4}\) ?|0[1-9][0-9]{0,4}[ /.-])[0-9](?:[ .-]?[0-9]){4,9})(?![0-9A-Za-z])",
    ),
    "spelled": (
        r"(?i)[(\[ ]at[)\] ]",
        r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?(?:[(\[ ]at[)\] ] ?[a-z0-9-]++(?: ?[(\[ ]dot[)\] ] ?[a-z0-9-]++)++"
        r"|[(\[]at[)\]] ?[a-z0-9-]++(?:\.[a-z0-9-]++)++)",
    ),
}
_PHONE_WORD = r"(?i)(?:phone|tel|telefono?|teléfono|téléphone|call|mobile?|móvil|cell|handy|fax|contact|whatsapp)(?: (?:me|us))?(?: (?:at|on))?\W{0,3}$"
_DATE = (
    r"^(?:(?:19|20)[0-9]{2}[ .-][01]?[0-9][ .-][0-3]?[0-9]|[0-3]?[0-9][ .-][0-3]?[0-9][ .-](?:19|20)[0-9]{2}"
    r"|(?:19|20)[0-9]{2} ?- ?(?:19|20)[0-9]{2})(?![0-9])"
)
_PLACE_AT = r"(?i)^(?:us|me|it|them|look|find|found|visit|available|more|online|site|website|shop|store|is|are|here) at "
# Cards with 14 or 15 digits.
_SHORT_CARD = r"^3(?:[47][0-9]{13}|(?:0[0-5]|[689][0-9])[0-9]{11})$"

_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _spans(text: Column, kind: str, gate: str, pattern: str) -> Column:
    """All matches of ``pattern`` as spans in characters, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))

    def step(done: Column, match: Column) -> Column:
        first = done["at"] + F.length(match["gap"])
        last = first + F.length(match["value"])
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), last.alias("end"), match["value"].alias("value"))
        return F.struct(last.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    none = F.array().cast(_SPANS)
    pairs = F.zip_with(gaps, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])
    return F.when(F.contains(text, F.lit(gate)) if gate == "@" else text.rlike(gate), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(span: Column) -> Column:
    kind, digits = span["kind"], _digits(span["value"])
    byte = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(kind == "ip", span["value"].rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


# What the trees see of a proposal: its format, and whether a word such as "phone" stands before it.
_FEATURES = (
    lambda p, before: p["kind"] == "at",
    lambda p, before: p["kind"] == "spelled",
    lambda p, before: p["kind"] == "domestic",
    lambda p, before: p["value"].rlike(r"^[^@]+@[^@]+\.\p{L}{2,}[.:!?]*$"),
    lambda p, before: p["value"].rlike(_PLACE_AT),
    lambda p, before: p["value"].rlike(_DATE),
    lambda p, before: p["value"].rlike("^[0-9]+$"),
    lambda p, before: p["value"].rlike(r"^\(?0\)?[1-9]"),
    lambda p, before: p["value"].rlike(r"^(?:1[ .-])?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$"),
    lambda p, before: F.length(_digits(p["value"])).between(7, 12),
    lambda p, before: F.length(_digits(p["value"])).between(9, 12),
    lambda p, before: _digits(p["value"]).rlike(_SHORT_CARD) & F.call_function("luhn_check", _digits(p["value"])),
    lambda p, before: before.rlike(_PHONE_WORD),
)


def find_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``personal``: the ``base`` spans of the patterns and the ``proposals``.

    Each proposal carries its features as bits, and whether it overlaps a base span. A null text is empty. An earlier
    column ``personal`` is replaced.
    """
    docs = docs.drop("personal")
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_spans(text, kind, gate, pattern) for kind, (gate, pattern) in PATTERNS.items()])
    proposals = F.concat(*[_spans(text, kind, gate, pattern) for kind, (gate, pattern) in GENERATORS.items()])
    # The generators keep the searches from running again for each use of their results.
    searched = docs.select("*", F.explode(F.array(F.struct(F.filter(base, _valid).alias("base"), proposals.alias("proposals")))).alias("personal"))

    def described(p: Column) -> Column:
        before = F.substring(F.coalesce("text", F.lit("")), F.greatest(p["start"] - 19, F.lit(1)), F.least(p["start"], F.lit(20)))
        bits = sum((F.coalesce(feature(p, before), F.lit(False)).cast("int") * (1 << i) for i, feature in enumerate(_FEATURES)), F.lit(0))
        known = F.exists("personal.base", lambda b: (b["start"] < p["end"]) & (b["end"] > p["start"]))
        return F.struct(p["start"].alias("start"), p["end"].alias("end"), bits.alias("bits"), known.alias("known"))

    both = F.struct("personal.base", F.transform("personal.proposals", described).alias("proposals"))
    return searched.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.array(both)).alias("personal"))


Tree = tuple[int, int, tuple[float, float, float, float]]


def boost_trees(patterns: list[tuple[int, int, int]], *, trees: int = 20, rate: float = 0.5) -> list[Tree]:
    """Gradient-boosted trees of depth two for (feature bits, rows, personal rows) under logistic loss.

    A tree is two features and the values of its four leaves.
    """
    scores = [0.0] * len(patterns)
    model: list[Tree] = []
    for _ in range(trees):
        chances = [1 / (1 + math.exp(-s)) for s in scores]
        best: tuple[float, Tree] | None = None
        for a, b in combinations(range(len(_FEATURES)), 2):
            slope, bend = [0.0] * 4, [1.0] * 4
            for (bits, rows, known), chance in zip(patterns, chances):
                leaf = (bits >> a & 1) * 2 + (bits >> b & 1)
                slope[leaf] += known - rows * chance
                bend[leaf] += rows * chance * (1 - chance)
            gain = sum(s * s / h for s, h in zip(slope, bend))
            if best is None or gain > best[0]:
                best = gain, (a, b, tuple(max(-4.0, min(4.0, rate * s / h)) for s, h in zip(slope, bend)))
        assert best is not None
        model.append(best[1])
        scores = [s + _leaf(best[1], bits) for s, (bits, _, _) in zip(scores, patterns)]
    return model


def _leaf(tree: Tree, bits: int) -> float:
    a, b, leaves = tree
    return leaves[(bits >> a & 1) * 2 + (bits >> b & 1)]


def calibrated_threshold(model: list[Tree], patterns: list[tuple[int, int, int]], precision: float) -> float:
    """The lowest score from which on at least ``precision`` of all rows are personal data."""
    threshold, rows, known = math.inf, 0, 0
    for score, n, k in sorted(((sum(_leaf(t, bits) for t in model), n, k) for bits, n, k in patterns), reverse=True):
        rows, known = rows + n, known + k
        if known >= precision * rows:
            threshold = score
    return threshold


def labelled_patterns(spark: SparkSession) -> list[tuple[int, int, int]]:
    """(feature bits, rows, personal rows) of the proposals in the labelled examples."""
    examples = [F.struct(F.lit(text).alias("text"), F.lit(label).alias("label")) for label, texts in ((1, PERSONAL), (0, OTHER)) for text in texts]
    found = find_candidates(spark.range(0, 1, 1, 1).select(F.inline(F.array(*examples))))
    # Of several proposals with the same features an example counts once.
    seen = found.select(F.explode(F.array_distinct("personal.proposals.bits")), "label").collect()
    rows, personal = Counter(bits for bits, _ in seen), Counter(bits for bits, label in seen if label)
    return sorted((bits, n, personal[bits]) for bits, n in rows.items())


def choose_spans(found: DataFrame, *, precision: float = 0.95) -> DataFrame:
    """``found`` (from ``find_candidates``) with ``spans``: all base spans, then the proposals the model selects.

    The model is fitted on the labelled examples, so what it selects doesn't depend on the other texts.
    Selected proposals are of kind ``other`` and touch no base span; of nested ones the widest stays.
    """
    base = F.transform("personal.base", lambda b: F.struct(b["kind"], b["start"], b["end"]))
    patterns = labelled_patterns(found.sparkSession)
    model = boost_trees(patterns)
    # What is more likely not personal is never redacted, however precise the rest is.
    threshold = max(0.0, calibrated_threshold(model, patterns, precision) - 1e-9)

    def score(bits: Column) -> Column:
        bit = lambda i: F.shiftright(bits, i).bitwiseAND(1)
        return sum((F.get(F.array(*map(F.lit, leaves)), bit(a) * 2 + bit(b)) for a, b, leaves in model), F.lit(0.0))

    chosen = F.filter("personal.proposals", lambda p: ~p["known"] & (score(p["bits"]) >= threshold))
    other = F.array_sort(F.array_distinct(F.transform(chosen, lambda p: F.struct(F.lit("other").alias("kind"), p["start"], p["end"]))))
    wider = lambda x, y: (y["start"] <= x["start"]) & (y["end"] >= x["end"]) & (y["end"] - y["start"] > x["end"] - x["start"])
    widest = F.transform(F.array(other), lambda o: F.filter(o, lambda x: ~F.exists(o, lambda y: wider(x, y))))[0]
    return found.withColumn("spans", F.concat(base, widest))


def redact_personal_data(docs: DataFrame, *, precision: float = 0.95) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Other columns, null texts and texts without personal data stay as they are.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = choose_spans(find_candidates(docs.select(row, "text")), precision=precision)
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        # A span that overlaps the one before adds no second label.
        added = F.when(span["start"] >= done["at"], F.concat(gap, label)).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], added).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    clean = F.when(F.size("spans") > 0, F.aggregate(by_start, start, step, rest)).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of each kind of personal data, and all spans to redact."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = choose_spans(find_candidates(docs).drop("text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("personal.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed("personal.base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
