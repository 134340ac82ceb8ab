"""People JSON-lines jobs over a folder holding the ``people_json`` table (one JSON document per row).

The ``*_SQL`` constants state in portable SQL what each job returns over the raw
``people_json`` table; they serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import people
from kestrel.operators.rows import rows_where
from kestrel.session import run_dir
from kestrel.sources.tables import read_table

PEOPLE_SCHEMA = "id bigint, name string, age bigint"


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.parse_people_json(read_table(spark, tables_dir, "people_json"))


def people_json_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the JSON lines once into a typed table and a quarantine of malformed lines.

    Both land in one table under ``status=valid`` and ``status=malformed``; blank
    lines give no row. The typed rows are returned, read with the declared schema.
    """
    out = out_dir or run_dir(spark, "people_json_scan")
    classified = _classified(spark, tables_dir)
    classified = rows_where(classified, F.col("status") != F.lit("blank"), classified.columns)
    classified.write.partitionBy("status").parquet(out)
    return (
        spark.read.schema(PEOPLE_SCHEMA + ", raw string, status string")
        .parquet(out)
        .filter(F.col("status") == F.lit("valid"))
        .select(*people.PEOPLE_COLUMNS)
    )


def people_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines set aside by the people parse: values that are not one complete JSON object."""
    return people.malformed_people(_classified(spark, tables_dir))


def people_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred top-level fields of the JSON objects: name, type and nullability."""
    return people.infer_json_fields(read_table(spark, tables_dir, "people_json"))


def people_age_filter(spark: SparkSession, tables_dir: str, bound: int = 20) -> DataFrame:
    """People older than ``bound``, through SQL over the ``people`` view and through a column expression.

    Both say the same, so the second keeps every row of the first.
    """
    selected = people.age_filter_sql(spark, people.valid_people(_classified(spark, tables_dir)), bound)
    return people.age_filter(selected, bound)


def people_json_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, bound: int = 20, mode: str = "errorifexists"
) -> DataFrame:
    """Write the people older than ``bound`` as JSON lines (null fields left out) and read them back.

    Each export goes to a new folder unless ``out_dir`` is given; an existing
    ``out_dir`` is replaced only when the caller asks for ``mode="overwrite"``.
    """
    out = out_dir or run_dir(spark, "people_json_export")
    selected = people.age_filter(people.valid_people(_classified(spark, tables_dir)), bound)
    selected.write.mode(mode).json(out)
    return spark.read.schema(PEOPLE_SCHEMA).json(out)


def people_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 people by id, name and age."""
    return people.preview(people.valid_people(_classified(spark, tables_dir)), 20)


# ---------------------------------------------------------------------------
# Reference SQL. PEOPLE_SQL is a CTE body naming the well-formed, typed rows.

PEOPLE_SQL = r"""
objects AS (
    SELECT value FROM people_json
    WHERE regexp_matches(value, '^\s*\{') AND regexp_matches(value, '\}\s*$') AND json_valid(value)
      AND json_type(value) = 'OBJECT'
),
people AS (
    SELECT CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name,
           CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(value, '$.age') AS BIGINT) END AS age
    FROM objects
)
"""

PEOPLE_JSON_SCAN_SQL = "WITH" + PEOPLE_SQL + "SELECT id, name, age FROM people"

PEOPLE_AGE_FILTER_SQL = "WITH" + PEOPLE_SQL + "SELECT id, name, age FROM people WHERE age > 20"

PEOPLE_JSON_EXPORT_SQL = PEOPLE_AGE_FILTER_SQL

PEOPLE_PREVIEW_SQL = (
    "WITH" + PEOPLE_SQL
    + "SELECT id, name, age FROM people ORDER BY id ASC NULLS LAST, name ASC NULLS LAST, age ASC NULLS LAST LIMIT 20"
)

# Lines that are not blank and not one complete JSON object.
PEOPLE_MALFORMED_LINES_SQL = r"""
SELECT value FROM people_json
WHERE NOT regexp_full_match(value, '\s*')
  AND NOT (regexp_matches(value, '^\s*\{') AND regexp_matches(value, '\}\s*$')
           AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
"""
