"""Row selection that keeps an expensive parse evaluated once per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """The ``columns`` of the rows of ``df`` where ``condition`` holds.

    Equivalent to ``df.filter(condition).select(*columns)``, but built as a
    generator over a one-element array (or none) instead of a filter. Catalyst
    pushes a filter below the projection that computed its columns and inlines
    their expressions into the predicate, so a parse (a line split, a JSON
    parse) would run once for the predicate and again for the output. No
    predicate crosses a generator, so here each row is parsed exactly once.
    """
    kept = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.explode(kept).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in columns])
