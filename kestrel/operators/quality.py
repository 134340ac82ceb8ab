"""Integer-token validation that keeps its rejects.

A token is valid when the whole token is an optional '-' and ASCII digits and its
value fits a signed 64-bit integer. Valid and rejected occurrences always add up
to all token occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kestrel.functions.text import plain_integer
from kestrel.operators.text import tokenize

EXACT_SUM_TYPE = DecimalType(38, 0)


def classify_tokens(tokens: DataFrame, token_col: str = "word") -> DataFrame:
    """Adds ``number``: the token's integer value, or null when the token is rejected."""
    return tokens.withColumn("number", plain_integer(F.col(token_col)))


def validate_integer_tokens(lines: DataFrame) -> DataFrame:
    """One row per valid token occurrence: ``line_id``, ``token`` text and its ``number``."""
    classified = classify_tokens(tokenize(lines))
    return classified.filter(F.col("number").isNotNull()).select(
        "line_id", F.col("word").alias("token"), "number"
    )


def exact_total(number_col: str = "number"):
    """Exact DECIMAL(38,0) sum of a BIGINT column, 0 when there is nothing to add."""
    return F.coalesce(F.sum(F.col(number_col).cast(EXACT_SUM_TYPE)), F.lit(0).cast(EXACT_SUM_TYPE))


def sum_valid_integers(lines: DataFrame) -> DataFrame:
    """One row: the exact sum of all valid integer tokens."""
    return validate_integer_tokens(lines).agg(exact_total().alias("total"))


def rejected_tokens(lines: DataFrame) -> DataFrame:
    """Each distinct rejected token text once, with how often it occurs."""
    classified = classify_tokens(tokenize(lines, id_col=None))
    return (
        classified.filter(F.col("number").isNull())
        .groupBy(F.col("word").alias("token"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def token_validation_summary(lines: DataFrame) -> DataFrame:
    """One row from a single scan: token, valid and rejected counts, distinct rejects and the total."""
    classified = classify_tokens(tokenize(lines, id_col=None))
    valid = F.col("number").isNotNull()
    return classified.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(valid).alias("valid_tokens"),
        F.count_if(~valid).alias("rejected_tokens"),
        F.countDistinct(F.when(~valid, F.col("word"))).alias("distinct_rejects"),
        exact_total().alias("total"),
    )


def observed_integer_tokens(lines: DataFrame, name: str = "token_validation") -> tuple[DataFrame, Observation]:
    """Valid integer tokens, with validation counts gathered in the same pass.

    Returns the rows of ``validate_integer_tokens`` and an ``Observation`` whose
    ``get`` gives ``tokens``, ``valid_tokens`` and ``rejected_tokens`` once an
    action (writing the rows, say) has run; no second scan is needed for them.
    """
    observation = Observation(name)
    classified = classify_tokens(tokenize(lines)).observe(
        observation,
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(F.col("number").isNotNull()).alias("valid_tokens"),
        F.count_if(F.col("number").isNull()).alias("rejected_tokens"),
    )
    valid = classified.filter(F.col("number").isNotNull()).select("line_id", F.col("word").alias("token"), "number")
    return valid, observation
