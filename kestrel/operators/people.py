"""People JSON lines: typed parsing with a quarantine, filters, preview and schema report.

Values are parsed with Spark's VARIANT type, which keeps each JSON value's own
type, so an integer ``age`` can be told apart from the string "31", the fraction
30.5 or an integer beyond 64 bits, all of which give null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import inspect
from kestrel.operators.filters import filter_threshold
from kestrel.operators.rows import rows_where

PEOPLE_COLUMNS = ["id", "name", "age"]


def json_integer(field: Column) -> Column:
    """A VARIANT as BIGINT when it is a JSON integer that fits 64 bits, else null."""
    return F.when(F.schema_of_variant(field) == F.lit("BIGINT"), F.try_variant_get(field, "$", "bigint"))


def json_string(field: Column) -> Column:
    """A VARIANT as text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), F.try_variant_get(field, "$", "string"))


# JSON as the standard has it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(value: Column, *fields: str) -> Column:
    """A struct of ``fields`` as VARIANTs when the value is exactly one JSON object, else null.

    Without ``fields`` it is a map of all of them. Where an object has a field more than once, the last one counts.
    """
    kind = f"struct<{', '.join(f'{f}: variant' for f in fields)}>" if fields else "map<string, variant>"
    # The parser stops after the first complete value. A mark behind the object shows whether it was all, and as the
    # mark is a digest of the value, no value can hold it.
    mark = F.md5(value)
    marked = F.when(value.rlike(r"\A\s*\{"), F.concat(F.lit('{"v":'), value, F.lit(',"end":"'), mark, F.lit('"}')))
    parsed = F.from_json(marked, f"struct<v: {kind}, end: string>", _STRICT)
    return F.when(parsed["end"] == mark, parsed["v"])


def parse_people_json(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Classify JSON lines into ``id, name, age, status, raw``.

    ``status`` is 'valid', 'malformed' (not one complete JSON object; ``raw`` keeps
    the text) or 'blank' (empty or white space only, which yields no row).
    Unknown fields are ignored and missing fields give null.
    """
    value = F.col(value_col)
    parsed = lines.select(value.alias("_raw"), json_object(value, *PEOPLE_COLUMNS).alias("_v"))
    blank = F.col("_raw").rlike(r"\A\s*\z")
    status = F.when(blank, F.lit("blank")).when(F.col("_v").isNull(), F.lit("malformed")).otherwise(F.lit("valid"))
    v = F.col("_v")
    return parsed.select(
        json_integer(v["id"]).alias("id"),
        json_string(v["name"]).alias("name"),
        json_integer(v["age"]).alias("age"),
        status.alias("status"),
        F.when(status == F.lit("malformed"), F.col("_raw")).alias("raw"),
    )


def valid_people(classified: DataFrame) -> DataFrame:
    """Well-formed people rows as ``id, name, age`` (selected so each line is parsed once)."""
    return rows_where(classified, F.col("status") == F.lit("valid"), PEOPLE_COLUMNS)


def malformed_people(classified: DataFrame) -> DataFrame:
    """Malformed lines with their raw text."""
    return classified.filter(F.col("status") == F.lit("malformed")).select(F.col("raw").alias("value"))


def age_filter(people: DataFrame, bound: int = 20) -> DataFrame:
    """People with ``age > bound`` as a column expression; a null age drops out."""
    return filter_threshold(people, "age", bound).select(*PEOPLE_COLUMNS)


# The same filter as SQL over a named view of the parsed people.
AGE_FILTER_SQL = "SELECT id, name, age FROM {view} WHERE age > :bound"


def age_filter_sql(spark: SparkSession, people: DataFrame, bound: int = 20, view: str = "people") -> DataFrame:
    """People with ``age > bound`` through SQL over the view ``view``."""
    people.createOrReplaceTempView(view)
    return spark.sql(AGE_FILTER_SQL.format(view=view), args={"bound": bound})


def preview(people: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` people by id, then name, then age, each ascending with nulls last."""
    return inspect.preview(people, ["id", "name", "age"], n)


def infer_json_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Infer the top-level fields of JSON-object lines: ``name, type, nullable``.

    A distributed aggregate merges the VARIANT schema of every value per field,
    so no line is sent to the driver. ``type`` is Spark's name for the merged
    type (VARIANT when values disagree); a field is nullable when some object
    lacks it or holds null. The number of objects is counted first (one number
    reaches the driver), so fields can be many without gathering them in one task.
    """
    objects = lines.select(json_object(F.col(value_col)).alias("v")).filter(F.col("v").isNotNull())
    total = objects.count()
    fields = objects.select(F.explode("v").alias("name", "value"))
    per_field = fields.groupBy("name").agg(
        F.count_if(F.col("value").isNotNull() & ~F.is_variant_null("value")).alias("_present"),
        F.schema_of_variant_agg(F.when(~F.is_variant_null("value"), F.col("value"))).alias("type"),
    )
    return per_field.select("name", "type", (F.col("_present") < F.lit(total)).alias("nullable")).orderBy("name")


__all__ = [
    "AGE_FILTER_SQL",
    "age_filter",
    "age_filter_sql",
    "infer_json_fields",
    "json_integer",
    "json_object",
    "json_string",
    "malformed_people",
    "parse_people_json",
    "preview",
    "valid_people",
]
