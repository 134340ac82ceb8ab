"""Every exact job matches its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from kestrel.plans import people, routing, sales, streams, text, topics, weblog
from tests.conftest import data_dir
from tests.helpers import duck, multiset

CASES = [
    (sales.annual_sales, sales.ANNUAL_SALES_SQL),
    (streams.annual_sales_stream, sales.ANNUAL_SALES_SQL),
    (sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    (sales.sales_by_location_year, sales.SALES_BY_LOCATION_YEAR_SQL),
    (sales.yearly_largest_order, sales.YEARLY_LARGEST_ORDER_SQL),
    (sales.yearly_best_item, sales.YEARLY_BEST_ITEM_SQL),
    (sales.dated_sales_lines, sales.DATED_SALES_LINES_SQL),
    (sales.orders_without_calendar_date, sales.ORDERS_WITHOUT_CALENDAR_DATE_SQL),
    (sales.orphan_order_lines, sales.ORPHAN_ORDER_LINES_SQL),
    (sales.duplicate_calendar_dates, sales.DUPLICATE_CALENDAR_DATES_SQL),
    (sales.items_bought_together, sales.ITEMS_BOUGHT_TOGETHER_SQL),
    (weblog.cdn_log_parse, weblog.CDN_LOG_PARSE_SQL),
    (weblog.cdn_requests_per_ip, weblog.CDN_REQUESTS_PER_IP_SQL),
    (weblog.cdn_status_traffic, weblog.CDN_STATUS_TRAFFIC_SQL),
    (weblog.cdn_parse_rejects, weblog.CDN_PARSE_REJECTS_SQL),
    (weblog.cdn_top_ips, weblog.CDN_TOP_IPS_SQL),
    (weblog.cdn_video_unique_ips, weblog.CDN_VIDEO_UNIQUE_IPS_SQL),
    (weblog.cdn_top_videos, weblog.CDN_TOP_VIDEOS_SQL),
    (weblog.cdn_video_count, weblog.CDN_VIDEO_COUNT_SQL),
    (weblog.cdn_video_visitors, weblog.CDN_VIDEO_VISITORS_SQL),
    (weblog.cdn_video_bytes, weblog.CDN_VIDEO_BYTES_SQL),
    (weblog.cdn_hourly_traffic, weblog.CDN_HOURLY_TRAFFIC_SQL),
    (streams.cdn_hourly_traffic_stream, weblog.CDN_HOURLY_TRAFFIC_SQL),
    (weblog.cdn_day_hour_traffic, weblog.CDN_DAY_HOUR_TRAFFIC_SQL),
    (weblog.cdn_hourly_unique_ips, weblog.CDN_HOURLY_UNIQUE_IPS_SQL),
    (weblog.cdn_late_lines, weblog.CDN_LATE_LINES_SQL),
    (weblog.cdn_client_visits, weblog.CDN_CLIENT_VISITS_SQL),
    (weblog.cdn_bandwidth_p95, weblog.CDN_BANDWIDTH_P95_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (streams.stream_word_count_running, text.WORD_COUNT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.validate_integer_tokens, text.VALIDATE_INTEGER_TOKENS_SQL),
    (text.sum_valid_integers, text.SUM_VALID_INTEGERS_SQL),
    (text.rejected_tokens, text.REJECTED_TOKENS_SQL),
    (text.token_validation_summary, text.TOKEN_VALIDATION_SUMMARY_SQL),
    (streams.stream_line_ingest, streams.STREAM_LINE_INGEST_SQL),
    (streams.stream_custom_source, streams.STREAM_CUSTOM_SOURCE_SQL),
    (streams.stream_word_count_per_batch, text.WORD_COUNT_PER_INTERVAL_SQL),
    (people.people_json_scan, people.PEOPLE_JSON_SCAN_SQL),
    (people.people_malformed_lines, people.PEOPLE_MALFORMED_LINES_SQL),
    (people.people_age_filter, people.PEOPLE_AGE_FILTER_SQL),
    (people.people_json_export, people.PEOPLE_JSON_EXPORT_SQL),
    (people.people_preview, people.PEOPLE_PREVIEW_SQL),
    (routing.route_orders_by_key_suffix, routing.ROUTE_ORDERS_BY_KEY_SUFFIX_SQL),
    (routing.bucket_profile, routing.BUCKET_PROFILE_SQL),
    (topics.topic_start_offsets, topics.TOPIC_START_OFFSETS_SQL),
    (topics.topic_offset_ranges, topics.TOPIC_OFFSET_RANGES_SQL),
    (topics.consumer_lag, topics.CONSUMER_LAG_SQL),
    (topics.topic_relay_lag_per_batch, topics.TOPIC_RELAY_LAG_PER_BATCH_SQL),
    (topics.topic_duplicate_deliveries, topics.TOPIC_DUPLICATE_DELIVERIES_SQL),
]

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    got = job(spark, tables).collect()
    want = duck(tables).execute(sql).fetchall()
    assert len(got) == len(want)
    assert multiset(got) == multiset(want)


SORTED = [
    (sales.annual_sales, "theyear"),
    (sales.monthly_sales, "years"),
]


@pytest.mark.parametrize("job,key", SORTED, ids=[j.__name__ for j, _ in SORTED])
def test_sorted_reports_come_in_key_order(spark, job, key):
    values = [r[key] for r in job(spark, data_dir("sf0.001")).collect()]
    assert values == sorted(values)


def test_top_lists_come_in_rank_order(spark):
    tables = data_dir("sf0.001")
    ips = [(-r.requests, r.ip) for r in weblog.cdn_top_ips(spark, tables).collect()]
    assert ips == sorted(ips)
    words = [(-r.word_count, r.word.encode()) for r in text.top_words(spark, tables).collect()]
    assert words == sorted(words)
    videos = [(-r.unique_ips, r.url) for r in weblog.cdn_top_videos(spark, tables).collect()]
    assert videos == sorted(videos)
    people_rows = people.people_preview(spark, tables).collect()
    keys = [(r.id is None, r.id or 0, r.name is None, r.name or "", r.age is None, r.age or 0) for r in people_rows]
    assert keys == sorted(keys)
