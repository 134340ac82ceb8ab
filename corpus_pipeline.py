"""Turn raw documents into training-ready pieces, in stages that each read what the one before kept.

``run`` applies all stages to the ``documents`` table. Every stage writes its result to shared storage, so a
lost executor or a later failure never repeats earlier stages within a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import decontaminate
from kestrel.llm.near_duplicates import drop_near_duplicates
from kestrel.llm.personal_data import redact_personal_data
from kestrel.llm.pieces import default_model_file, encode_pieces
from kestrel.llm.quality import filter_quality
from kestrel.llm.storage import read_table, stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after its texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_usual_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose runs of five words are at least 80 % the same."""
    return drop_near_duplicates(docs, words=5, percent=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the ``benchmark`` table, and drop documents that are mostly such passages."""
    return _measured(decontaminate(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text")))


def redact_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(redact_personal_data(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: the columns of each document, with its pieces and their number instead of its text."""
    encoded = encode_pieces(docs, default_model_file())
    others = [c for c in docs.columns if c not in ("text", "n_pieces", "pieces")]
    return encoded.select(*[F.col(f"row.`{c}`").alias(c) for c in others], F.size("pieces").cast("long").alias("n_pieces"), "pieces")


STAGES = [
    ("quality rules", keep_usual_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", redact_people),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
