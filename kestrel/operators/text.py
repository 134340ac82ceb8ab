"""Word operators over received text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import space_tokens


def tokenize(lines: DataFrame, value_col: str = "value", id_col: str | None = "line_id") -> DataFrame:
    """One row per token occurrence: ``line_id`` (when given), ``position`` from 0 and ``word``.

    Tokens keep case, punctuation and Unicode form exactly; see
    ``kestrel.functions.text.space_tokens`` for the split rule.
    """
    keep = [id_col] if id_col else []
    return lines.select(*keep, F.posexplode(space_tokens(F.col(value_col))).alias("position", "word")).select(
        *keep, F.col("position").cast("int").alias("position"), "word"
    )


def words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Just the ``word`` column of every token occurrence."""
    return lines.select(F.explode(space_tokens(F.col(value_col))).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences per distinct token text; the partial aggregate collapses hot words map-side."""
    return words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def top_words(lines: DataFrame, k: int = 10, value_col: str = "value") -> DataFrame:
    """The ``k`` most frequent tokens; ties broken by binary (UTF-8 byte) order of the word."""
    return word_count(lines, value_col).orderBy(F.desc("word_count"), F.asc("word")).limit(k)


def distinct_words_approx(lines: DataFrame, lg_config_k: int = 16, value_col: str = "value") -> DataFrame:
    """One row: estimated number of distinct tokens from a mergeable HLL sketch."""
    return words(lines, value_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).alias("distinct_words_approx")
    )
