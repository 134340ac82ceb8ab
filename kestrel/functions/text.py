"""Column expressions for space-separated text and integer tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole token that is an optional minus sign followed by ASCII digits.
INTEGER_TOKEN_PATTERN = r"\A-?[0-9]+\z"


def space_tokens(value: Column) -> Column:
    """Tokens of a line as an array.

    Trailing U+0020 spaces are dropped, then the line is split at every single
    U+0020: leading or doubled spaces give empty tokens, tabs stay inside tokens,
    a line of only spaces gives no token and an empty line gives one empty token.
    """
    kept = F.rtrim(value)
    return F.when((kept == F.lit("")) & (value != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(kept, " ", -1)
    )


def plain_integer(token: Column) -> Column:
    """The token's value when it is an optional '-' and ASCII digits fitting 64 bits, else null."""
    return F.when(token.rlike(INTEGER_TOKEN_PATTERN), token.try_cast("bigint"))
