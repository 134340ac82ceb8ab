"""CDN access-log operators: parsing with a quarantine, then traffic and audience reports.

``parse_access_log`` classifies every raw line once. Reports take its valid rows;
each is a single aggregation whose partial (map-side) step collapses hot keys,
such as an IP that sends a tenth of all lines, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.time import day_hour_key, hour_of_day
from kestrel.operators.filters import filter_suffix
from kestrel.operators.rows import rows_where
from kestrel.functions.weblog import (
    BYTES_FIELD,
    IP_FIELD,
    MIN_FIELDS,
    STATUS_FIELD,
    TIME_FIELD,
    URL_FIELD,
    log_bytes,
    log_bytes_ok,
    log_field,
    log_fields,
    log_wall_time,
)

VIDEO_SUFFIX = ".mp4"
PARSED_COLUMNS = ["log_file", "ip", "ts", "url", "bytes"]


def parse_access_log(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("log_file",)) -> DataFrame:
    """Classify raw log lines.

    Returns ``keep`` columns, then ``ip, ts, url, bytes`` and ``http_status`` (field 8
    as an integer, null when it is not one) for valid lines, plus
    ``valid`` (boolean), ``reason`` (null when valid) and ``raw`` (the line text,
    kept only for rejected lines). A line is valid when it has at least 10
    space-separated fields, field 3 is a real '[dd/Mon/yyyy:HH:mm:ss' time and
    field 9 is '-' or digits fitting 64 bits.
    """
    fields = log_fields(F.col(value_col))
    with_fields = lines.select(*keep, F.col(value_col).alias("_line"), fields.alias("_f"))
    time_field = log_field(F.col("_f"), TIME_FIELD)
    bytes_field = log_field(F.col("_f"), BYTES_FIELD)
    staged = with_fields.select(
        *keep,
        "_line",
        F.size("_f").alias("_n"),
        log_field(F.col("_f"), IP_FIELD).alias("_ip"),
        log_wall_time(time_field).alias("_ts"),
        log_field(F.col("_f"), URL_FIELD).alias("_url"),
        log_field(F.col("_f"), STATUS_FIELD).alias("_status_text"),
        bytes_field.alias("_bytes_text"),
    )
    reason = (
        F.when(F.col("_n") < MIN_FIELDS, F.lit("too_few_fields"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(~log_bytes_ok(F.col("_bytes_text")), F.lit("bad_bytes"))
    )
    classified = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return classified.select(
        *keep,
        F.when(valid, F.col("_ip")).alias("ip"),
        F.when(valid, F.col("_ts")).alias("ts"),
        F.when(valid, F.col("_url")).alias("url"),
        F.when(valid, log_bytes(F.col("_bytes_text"))).alias("bytes"),
        F.when(valid & F.col("_status_text").rlike(r"\A[0-9]{1,3}\z"), F.col("_status_text").cast("int")).alias("http_status"),
        valid.alias("valid"),
        "reason",
        F.when(~valid, F.col("_line")).alias("raw"),
    )


def valid_log(classified: DataFrame, columns: tuple[str, ...] = tuple(PARSED_COLUMNS)) -> DataFrame:
    """The valid rows of ``parse_access_log``, by default as ``log_file, ip, ts, url, bytes``.

    Selected with ``rows_where`` so that each line is split only once. Naming only
    the ``columns`` a report needs lets the scan skip the rest.
    """
    return rows_where(classified, F.col("valid"), list(columns))


def rejected_log(classified: DataFrame) -> DataFrame:
    """The rejected rows of ``parse_access_log``: ``log_file``, the raw line and the reason (each line split once)."""
    rejected = rows_where(classified, ~F.col("valid"), ["log_file", "raw", "reason"])
    return rejected.select("log_file", F.col("raw").alias("value"), "reason")


def reject_summary(classified: DataFrame) -> DataFrame:
    """Rejected lines per log file and reason, with one example line of each."""
    return rejected_log(classified).groupBy("log_file", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("value").alias("example")
    )


def status_traffic(log: DataFrame) -> DataFrame:
    """Requests and delivered bytes per HTTP status code (null for a status that is not a number)."""
    return log.groupBy("http_status").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))


def requests_per_ip(log: DataFrame) -> DataFrame:
    """Requests per client IP (exact text)."""
    return log.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))


def top_ips(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` IPs with the most requests; ties broken by IP text ascending."""
    return requests_per_ip(log).orderBy(F.desc("requests"), F.asc("ip")).limit(k)


def video_requests(log: DataFrame, suffix: str = VIDEO_SUFFIX) -> DataFrame:
    """Requests whose URL ends with ``suffix`` (case-sensitive; a query string disqualifies)."""
    return filter_suffix(log, "url", suffix)


def video_visitors(log: DataFrame, suffix: str = VIDEO_SUFFIX) -> DataFrame:
    """Distinct (url, ip) pairs of video requests."""
    return video_requests(log, suffix).select("url", "ip").distinct()


def video_unique_ips(log: DataFrame, suffix: str = VIDEO_SUFFIX) -> DataFrame:
    """Distinct client IPs per video URL.

    Spark plans the distinct count as a partial aggregate on (url, ip), a shuffle
    on both keys and a count per url, so a video watched by many IPs is spread
    over many tasks rather than gathered into one.
    """
    return video_requests(log, suffix).groupBy("url").agg(F.countDistinct("ip").alias("unique_ips"))


def top_videos(log: DataFrame, k: int = 10, suffix: str = VIDEO_SUFFIX) -> DataFrame:
    """The ``k`` videos with the most distinct IPs; ties broken by URL ascending."""
    return video_unique_ips(log, suffix).orderBy(F.desc("unique_ips"), F.asc("url")).limit(k)


def video_count(log: DataFrame, suffix: str = VIDEO_SUFFIX) -> DataFrame:
    """One row: the number of distinct video URLs (0 when there are none)."""
    return video_requests(log, suffix).agg(F.countDistinct("url").alias("videos"))


def video_bytes(log: DataFrame, suffix: str = VIDEO_SUFFIX) -> DataFrame:
    """Requests and delivered bytes per video URL."""
    return video_requests(log, suffix).groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes")
    )


def video_unique_ips_approx(log: DataFrame, lg_config_k: int = 14, suffix: str = VIDEO_SUFFIX) -> DataFrame:
    """Estimated distinct IPs per video URL from an HLL sketch per URL.

    Sketches are built map-side and merged, so no (url, ip) pair is shuffled;
    a sketch stays exact while small and is capped at 2^lg_config_k registers.
    """
    return video_requests(log, suffix).groupBy("url").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)).alias("unique_ips_approx")
    )


def top_ips_approx(log: DataFrame, k: int = 10, support: float = 0.01) -> DataFrame:
    """Heavy-hitter IPs with their request counts, in bounded memory.

    Pass 1 finds candidate IPs with Spark's frequent-items summary, which keeps at
    most ``1/support`` counters per task and never misses an IP above ``support``
    of the lines. Pass 2 counts only the candidates (at most ``1/support`` of
    them, a proven bound) together with the total line count, keeps those at or
    above ``support`` of all lines, and returns the top ``k``.
    """
    summary = log.select("ip").stat.freqItems(["ip"], support).first()
    candidates = [ip for ip in (summary[0] if summary else []) if ip is not None]
    counted = log.groupBy(F.when(F.col("ip").isin(candidates), F.col("ip")).alias("ip")).agg(
        F.count(F.lit(1)).alias("requests_approx")
    )
    # ``counted`` holds at most 1/support + 1 rows, so one window over all of it is cheap.
    total = F.sum("requests_approx").over(Window.partitionBy())
    return (
        counted.withColumn("_total", total)
        .filter(F.col("ip").isNotNull() & (F.col("requests_approx") >= F.col("_total") * F.lit(support)))
        .orderBy(F.desc("requests_approx"), F.asc("ip"))
        .limit(k)
        .select("ip", "requests_approx")
    )


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Bytes and requests per hour of day 0..23, all days folded together."""
    return log.groupBy(hour_of_day(F.col("ts")).alias("hour")).agg(
        F.sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("requests")
    )


def day_hour_traffic(log: DataFrame) -> DataFrame:
    """Bytes and requests per '<day>_<hour>' key."""
    return log.groupBy(day_hour_key(F.col("ts")).alias("day_hour")).agg(
        F.sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("requests")
    )


def hourly_unique_ips(log: DataFrame) -> DataFrame:
    """Distinct client IPs per hour of day."""
    return log.groupBy(hour_of_day(F.col("ts")).alias("hour")).agg(F.countDistinct("ip").alias("unique_ips"))


def late_lines(log: DataFrame) -> DataFrame:
    """Per log file: valid lines, lines dated before the file's own day, and the earliest time.

    The file's day is the ``yyyymmdd`` after 'access-' in its name.
    """
    file_day = F.try_to_date(F.regexp_extract("log_file", r"access-([0-9]{8})", 1), "yyyyMMdd")
    late = F.to_date(F.col("ts")) < file_day
    return log.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
        F.min("ts").alias("earliest_ts"),
    )
