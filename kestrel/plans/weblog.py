"""CDN access-log jobs over a folder holding the ``cdn_log`` table.

The ``*_SQL`` constants state in portable SQL what each report returns, over
the raw ``cdn_log`` table; they serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import playback, usage, weblog
from kestrel.operators.topics import of_topic
from kestrel.session import run_dir
from kestrel.sources.tables import read_table


def _valid_log(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    classified = weblog.parse_access_log(read_table(spark, tables_dir, "cdn_log"))
    return weblog.valid_log(classified, columns or tuple(weblog.PARSED_COLUMNS))


def cdn_log_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the access log once into a typed table plus a quarantine of rejected lines.

    One scan writes both, as folders ``status=valid`` and ``status=rejected`` of
    one table (valid rows also keep their HTTP status); the valid rows are returned
    as read back (a partition-pruned read).
    """
    out = out_dir or run_dir(spark, "cdn_log_parse")
    classified = weblog.parse_access_log(read_table(spark, tables_dir, "cdn_log"))
    table = classified.select(
        *weblog.PARSED_COLUMNS,
        "http_status",
        "reason",
        "raw",
        F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )
    table.write.partitionBy("status").parquet(out)
    return spark.read.schema(table.schema).parquet(out).filter(F.col("status") == F.lit("valid")).select(*weblog.PARSED_COLUMNS)


def cdn_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected access-log lines per log file and reason (the quarantine's summary)."""
    return weblog.reject_summary(weblog.parse_access_log(read_table(spark, tables_dir, "cdn_log")))


def cdn_status_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per HTTP status code, to size error and not-modified traffic."""
    return weblog.status_traffic(_valid_log(spark, tables_dir, "http_status", "bytes"))


def cdn_requests_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.requests_per_ip(_valid_log(spark, tables_dir, "ip"))


def cdn_top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.top_ips(_valid_log(spark, tables_dir, "ip"), 10)


def cdn_top_ips_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.top_ips_approx(_valid_log(spark, tables_dir, "ip"), 10)


def cdn_video_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.video_unique_ips(_valid_log(spark, tables_dir, "url", "ip"))


def cdn_video_unique_ips_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.video_unique_ips_approx(_valid_log(spark, tables_dir, "url", "ip"))


def cdn_top_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.top_videos(_valid_log(spark, tables_dir, "url", "ip"), 10)


def cdn_video_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.video_count(_valid_log(spark, tables_dir, "url"))


def cdn_video_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.video_visitors(_valid_log(spark, tables_dir, "url", "ip"))


def cdn_video_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.video_bytes(_valid_log(spark, tables_dir, "url", "bytes"))


def cdn_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.hourly_traffic(_valid_log(spark, tables_dir, "ts", "bytes"))


def cdn_day_hour_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.day_hour_traffic(_valid_log(spark, tables_dir, "ts", "bytes"))


def cdn_hourly_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.hourly_unique_ips(_valid_log(spark, tables_dir, "ts", "ip"))


def cdn_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.late_lines(_valid_log(spark, tables_dir, "log_file", "ts"))


def cdn_client_visits(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client: its requests without a pause of more than ``gap_minutes``."""
    return usage.client_visits(_valid_log(spark, tables_dir, "ip", "ts", "bytes"), gap_minutes)


def cdn_bandwidth_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily 95th-percentile and peak bandwidth of each edge node."""
    return usage.node_bandwidth(_valid_log(spark, tables_dir, "log_file", "ts", "bytes"))


def playback_errors_with_requests(spark: SparkSession, tables_dir: str, topic: str = "edge-events", minutes: int = 10) -> DataFrame:
    """Each playback error with the requests its client made in the ``minutes`` before, and how many failed."""
    errors = playback.playback_errors(of_topic(read_table(spark, tables_dir, "topic_messages"), topic))
    return playback.errors_with_requests(errors, _valid_log(spark, tables_dir, "ip", "ts", "http_status"), minutes)


# ---------------------------------------------------------------------------
# Reference SQL. VALID_LOG_SQL is a CTE body naming the valid, typed lines.

VALID_LOG_SQL = r"""
valid_log AS (
    SELECT log_file, p[1] AS ip, ts, p[7] AS url,
           CASE WHEN p[10] = '-' THEN NULL ELSE TRY_CAST(p[10] AS BIGINT) END AS bytes
    FROM (
        SELECT log_file, p,
               CASE WHEN regexp_full_match(p[4], '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]')
                    THEN try_strptime(substr(p[4], 2), '%d/%b/%Y:%H:%M:%S') END AS ts
        FROM (SELECT log_file, string_split(value, ' ') AS p FROM cdn_log)
        WHERE len(p) >= 10
    )
    WHERE ts IS NOT NULL
      AND (p[10] = '-' OR (regexp_full_match(p[10], '[0-9]+') AND TRY_CAST(p[10] AS BIGINT) IS NOT NULL))
)
"""

VIDEOS_SQL = "videos AS (SELECT * FROM valid_log WHERE suffix(url, '.mp4'))"

CDN_LOG_PARSE_SQL = "WITH" + VALID_LOG_SQL + "SELECT log_file, ip, CAST(ts AS TIMESTAMP) AS ts, url, bytes FROM valid_log"

CDN_REQUESTS_PER_IP_SQL = "WITH" + VALID_LOG_SQL + "SELECT ip, COUNT(*) AS requests FROM valid_log GROUP BY ip"

CDN_TOP_IPS_SQL = (
    "WITH" + VALID_LOG_SQL + "SELECT ip, COUNT(*) AS requests FROM valid_log GROUP BY ip "
    "ORDER BY requests DESC, ip ASC LIMIT 10"
)

CDN_VIDEO_UNIQUE_IPS_SQL = (
    "WITH" + VALID_LOG_SQL + ", " + VIDEOS_SQL
    + " SELECT url, COUNT(DISTINCT ip) AS unique_ips FROM videos GROUP BY url"
)

CDN_TOP_VIDEOS_SQL = (
    "WITH" + VALID_LOG_SQL + ", " + VIDEOS_SQL
    + " SELECT url, COUNT(DISTINCT ip) AS unique_ips FROM videos GROUP BY url "
    "ORDER BY unique_ips DESC, url ASC LIMIT 10"
)

CDN_VIDEO_COUNT_SQL = "WITH" + VALID_LOG_SQL + ", " + VIDEOS_SQL + " SELECT COUNT(DISTINCT url) AS videos FROM videos"

CDN_VIDEO_VISITORS_SQL = "WITH" + VALID_LOG_SQL + ", " + VIDEOS_SQL + " SELECT DISTINCT url, ip FROM videos"

CDN_VIDEO_BYTES_SQL = (
    "WITH" + VALID_LOG_SQL + ", " + VIDEOS_SQL
    + " SELECT url, COUNT(*) AS requests, CAST(SUM(bytes) AS BIGINT) AS total_bytes FROM videos GROUP BY url"
)

CDN_HOURLY_TRAFFIC_SQL = (
    "WITH" + VALID_LOG_SQL
    + " SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(SUM(bytes) AS BIGINT) AS total_bytes, COUNT(*) AS requests"
    " FROM valid_log GROUP BY 1"
)

CDN_DAY_HOUR_TRAFFIC_SQL = (
    "WITH" + VALID_LOG_SQL
    + " SELECT CAST(dayofmonth(ts) AS VARCHAR) || '_' || CAST(hour(ts) AS VARCHAR) AS day_hour,"
    " CAST(SUM(bytes) AS BIGINT) AS total_bytes, COUNT(*) AS requests FROM valid_log GROUP BY 1"
)

CDN_HOURLY_UNIQUE_IPS_SQL = (
    "WITH" + VALID_LOG_SQL
    + " SELECT CAST(hour(ts) AS INTEGER) AS hour, COUNT(DISTINCT ip) AS unique_ips FROM valid_log GROUP BY 1"
)

CDN_LATE_LINES_SQL = (
    "WITH" + VALID_LOG_SQL
    + r""" SELECT log_file, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE CAST(ts AS DATE) < CAST(try_strptime(regexp_extract(log_file, 'access-([0-9]{8})', 1), '%Y%m%d') AS DATE)) AS late_lines,
       CAST(MIN(ts) AS TIMESTAMP) AS earliest_ts
FROM valid_log GROUP BY log_file"""
)

CDN_STATUS_TRAFFIC_SQL = (
    "WITH" + VALID_LOG_SQL.replace("p[7] AS url,", "p[7] AS url, CASE WHEN regexp_full_match(p[9], '[0-9]{1,3}') THEN CAST(p[9] AS INTEGER) END AS http_status,")
    + " SELECT http_status, COUNT(*) AS requests, CAST(SUM(bytes) AS BIGINT) AS total_bytes FROM valid_log GROUP BY http_status"
)

# Rejected lines per file and reason: the first failing check names the reason.
CDN_PARSE_REJECTS_SQL = r"""
WITH split_lines AS (
    SELECT log_file, value, string_split(value, ' ') AS p FROM cdn_log
),
classified AS (
    SELECT log_file, value,
           CASE WHEN len(p) < 10 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(p[4], '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]')
                     OR try_strptime(substr(p[4], 2), '%d/%b/%Y:%H:%M:%S') IS NULL THEN 'bad_time'
                WHEN NOT (p[10] = '-' OR (regexp_full_match(p[10], '[0-9]+') AND TRY_CAST(p[10] AS BIGINT) IS NOT NULL))
                     THEN 'bad_bytes'
           END AS reason
    FROM split_lines
)
SELECT log_file, reason, COUNT(*) AS lines, MIN(value) AS example
FROM classified WHERE reason IS NOT NULL GROUP BY log_file, reason
"""

CDN_CLIENT_VISITS_SQL = (
    "WITH" + VALID_LOG_SQL
    + """, marked AS (
    SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS begins
    FROM valid_log
),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM marked)
SELECT ip, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(*) AS requests, CAST(SUM(bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY ip, visit"""
)

# Every node and day is laid out over all 288 intervals of the day.
CDN_BANDWIDTH_P95_SQL = (
    "WITH" + VALID_LOG_SQL
    + """, used AS (
    SELECT string_split(log_file, '/')[1] AS node, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 5 AS slot, SUM(bytes) AS bytes
    FROM valid_log GROUP BY 1, 2, 3
),
grid AS (SELECT node, day, slot FROM (SELECT DISTINCT node, day FROM used), (SELECT unnest(range(288)) AS slot)),
rates AS (
    SELECT node, day, COALESCE(bytes, 0) * 8 / 300 AS bps,
           ROW_NUMBER() OVER (PARTITION BY node, day ORDER BY COALESCE(bytes, 0) DESC) AS place
    FROM grid LEFT JOIN used USING (node, day, slot)
)
SELECT node, day, CAST(MAX(bps) FILTER (WHERE place = 15) AS DOUBLE) AS p95_bps, CAST(MAX(bps) AS DOUBLE) AS peak_bps
FROM rates GROUP BY node, day"""
)
