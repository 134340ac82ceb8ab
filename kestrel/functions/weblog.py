"""Column expressions for Common Log Format access-log lines.

A line is split at every single space, so consecutive spaces give empty fields.
Field 0 is the client IP, 3 the time with a leading '[', 6 the URL, 8 the
status and 9 the response bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IP_FIELD = 0
TIME_FIELD = 3
URL_FIELD = 6
STATUS_FIELD = 8
BYTES_FIELD = 9
MIN_FIELDS = 10

# English month abbreviations, in calendar order, as written in the log time.
LOG_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# '[' then dd/Mon/yyyy:HH:mm:ss with an English month abbreviation, nothing before or after.
LOG_TIME_PATTERN = (
    r"\A\[[0-9]{2}/(" + "|".join(LOG_MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)

# Response bytes: '-' (no body) or ASCII digits.
LOG_BYTES_PATTERN = r"\A(-|[0-9]+)\z"


def log_fields(value: Column) -> Column:
    """The line split at every single space."""
    return F.split(value, " ", -1)


def log_field(fields: Column, index: int) -> Column:
    """Field ``index`` (zero-based) of the split line, null when the line is shorter."""
    return F.get(fields, index)


def log_wall_time(field: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a '[dd/Mon/yyyy:HH:mm:ss' field, null unless it is a real time.

    Once the field matches the strict pattern every part sits at a fixed
    position, so the parts are plain substrings. The zone that follows in the
    next field is ignored on purpose: reports group by the time the edge server
    wrote, whatever the session time zone.
    """

    def part(start: int, length: int) -> Column:
        return F.substring(field, start, length).cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in LOG_MONTHS]), F.substring(field, 5, 3)).cast("int")
    stamp = F.try_make_timestamp_ntz(part(9, 4), month, part(2, 2), part(14, 2), part(17, 2), part(20, 2))
    return F.when(field.rlike(LOG_TIME_PATTERN), stamp)


def log_bytes_ok(field: Column) -> Column:
    """True when the bytes field is '-' or digits that fit 64 bits."""
    return field.rlike(LOG_BYTES_PATTERN) & ((field == F.lit("-")) | field.try_cast("bigint").isNotNull())


def log_bytes(field: Column) -> Column:
    """Bytes as BIGINT; '-' gives null."""
    return F.when(field != F.lit("-"), field.try_cast("bigint"))
