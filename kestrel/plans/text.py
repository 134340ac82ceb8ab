"""Word and integer-token jobs over a folder holding the ``word_lines`` table.

The ``*_SQL`` constants state in portable SQL what each job returns over the raw
``word_lines`` table; they serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import quality, text
from kestrel.sources.files import text_scan
from kestrel.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_lines")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokenize(_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_count(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_words(_lines(spark, tables_dir), 10)


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.distinct_words_approx(_lines(spark, tables_dir))


def validate_integer_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_integer_tokens(_lines(spark, tables_dir))


def sum_valid_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sum_valid_integers(_lines(spark, tables_dir))


def rejected_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejected_tokens(_lines(spark, tables_dir))


def token_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.token_validation_summary(_lines(spark, tables_dir))


def word_count_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of all text files in ``folder``; a line ends at LF, CR or both."""
    return text.word_count(text_scan(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL. TOKENS_SQL is a CTE body naming every token occurrence.

TOKENS_SQL = """
token_lists AS (
    SELECT line_id,
           CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS parts
    FROM word_lines
),
tokens AS (
    SELECT line_id, unnest(parts) AS word, unnest(range(len(parts))) AS position FROM token_lists
),
checked AS (
    SELECT line_id, word, position,
           CASE WHEN regexp_full_match(word, '-?[0-9]+') THEN TRY_CAST(word AS BIGINT) END AS number
    FROM tokens
)
"""

TOKENIZE_LINES_SQL = "WITH" + TOKENS_SQL + "SELECT line_id, CAST(position AS INTEGER) AS position, word FROM checked"

WORD_COUNT_SQL = "WITH" + TOKENS_SQL + "SELECT word, COUNT(*) AS word_count FROM checked GROUP BY word"

TOP_WORDS_SQL = (
    "WITH" + TOKENS_SQL
    + "SELECT word, COUNT(*) AS word_count FROM checked GROUP BY word ORDER BY word_count DESC, word ASC LIMIT 10"
)

VALIDATE_INTEGER_TOKENS_SQL = (
    "WITH" + TOKENS_SQL + "SELECT line_id, word AS token, number FROM checked WHERE number IS NOT NULL"
)

SUM_VALID_INTEGERS_SQL = (
    "WITH" + TOKENS_SQL
    + "SELECT CAST(COALESCE(SUM(CAST(number AS DECIMAL(38, 0))), 0) AS DECIMAL(38, 0)) AS total FROM checked"
)

REJECTED_TOKENS_SQL = (
    "WITH" + TOKENS_SQL + "SELECT word AS token, COUNT(*) AS occurrences FROM checked WHERE number IS NULL GROUP BY word"
)

TOKEN_VALIDATION_SUMMARY_SQL = (
    "WITH" + TOKENS_SQL
    + """SELECT COUNT(*) AS tokens,
       COUNT(number) AS valid_tokens,
       COUNT(*) - COUNT(number) AS rejected_tokens,
       COUNT(DISTINCT CASE WHEN number IS NULL THEN word END) AS distinct_rejects,
       CAST(COALESCE(SUM(CAST(number AS DECIMAL(38, 0))), 0) AS DECIMAL(38, 0)) AS total
FROM checked"""
)

WORD_COUNT_PER_INTERVAL_SQL = """
WITH token_lists AS (
    SELECT received_at,
           CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS parts
    FROM word_lines
),
tokens AS (
    SELECT to_timestamp(CAST(floor(epoch_us(received_at) / 5000000) AS BIGINT) * 5) AS batch_start,
           unnest(parts) AS word
    FROM token_lists
)
SELECT batch_start, word, COUNT(*) AS word_count FROM tokens GROUP BY batch_start, word
"""
