"""Approximate reports stay within their error bounds; topic jobs match a brute-force reading."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from kestrel.plans import people, sales, streams, text, topics, weblog
from tests.conftest import data_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_annual_sales_approx_within_five_percent(spark, folder):
    tables = data_dir(folder)
    exact = {r.theyear: r for r in sales.annual_sales(spark, tables).collect()}
    approx = {r.theyear: r for r in sales.annual_sales_approx(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for year, row in exact.items():
        assert abs(approx[year].order_count_approx - row.order_count) <= 0.05 * row.order_count
        assert approx[year].total_amount == row.total_amount


@pytest.mark.parametrize("folder", FOLDERS)
def test_video_unique_ips_approx_bounds(spark, folder):
    tables = data_dir(folder)
    exact = {r.url: r.unique_ips for r in weblog.cdn_video_unique_ips(spark, tables).collect()}
    approx = {r.url: r.unique_ips_approx for r in weblog.cdn_video_unique_ips_approx(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[u] - n) <= max(1, 0.05 * n) for u, n in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_ips_approx_bounds(spark, folder):
    tables = data_dir(folder)
    exact = {r.ip: r.requests for r in weblog.cdn_requests_per_ip(spark, tables).collect()}
    total = sum(exact.values())
    got = weblog.cdn_top_ips_approx(spark, tables).collect()
    assert len(got) <= 10
    returned = {r.ip: r.requests_approx for r in got}
    heavy = {ip for ip, n in exact.items() if n > 0.05 * total}
    assert heavy <= returned.keys()
    for ip, estimate in returned.items():
        assert exact[ip] >= 0.01 * total
        assert abs(estimate - exact[ip]) <= 0.005 * total
    estimates = [r.requests_approx for r in got]
    assert estimates == sorted(estimates, reverse=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_words_approx_within_three_percent(spark, folder):
    tables = data_dir(folder)
    exact = text.word_count(spark, tables).count()
    approx = text.distinct_words_approx(spark, tables).first().distinct_words_approx
    assert abs(approx - exact) <= 0.03 * exact


def _archive(folder: str, topic: str = "edge-events") -> dict[tuple[int, int], dict]:
    table = pq.read_table(f"{data_dir(folder)}/topic_messages.parquet").to_pylist()
    return {(r["partition"], r["offset"]): r for r in table if r["topic"] == topic}


def _message(r) -> str:
    key = "null" if r["key"] is None else r["key"].decode("utf-8", "replace")
    return f"key:{key} value:{r['value'].decode('utf-8', 'replace')}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_decode_and_format_match_python_decoding(spark, folder):
    records = _archive(folder)
    decoded = {(r.partition, r.offset): (r.key, r.value) for r in topics.topic_message_decode(spark, data_dir(folder)).collect()}
    assert decoded.keys() == records.keys()
    for k, (key, value) in decoded.items():
        src = records[k]
        assert key == (None if src["key"] is None else src["key"].decode("utf-8", "replace"))
        assert value == src["value"].decode("utf-8", "replace")
    formatted = {(r.partition, r.offset): r.message for r in topics.topic_message_format(spark, data_dir(folder)).collect()}
    assert formatted == {k: _message(r) for k, r in records.items()}


def test_relays_deliver_each_record_once(spark):
    folder = "sf0.001"
    want = Counter(_message(r) for r in _archive(folder).values())
    assert Counter(r.value for r in topics.topic_relay(spark, data_dir(folder)).collect()) == want
    keyed = topics.topic_relay_keyed(spark, data_dir(folder)).collect()
    assert Counter(r.value for r in keyed) == want
    assert all(r.value.startswith(f"key:{'null' if r.key is None else r.key} value:") for r in keyed)


def test_relay_from_saved_positions(spark):
    folder = "sf0.001"
    records = _archive(folder)
    starts = {r.partition: r.start_offset for r in topics.topic_start_offsets(spark, data_dir(folder)).collect()}
    got = {(r.partition, r.offset): r.message for r in topics.topic_relay_from_saved(spark, data_dir(folder)).collect()}
    want = {k: _message(r) for k, r in records.items() if k[1] >= starts.get(k[0], 0)}
    assert got == want


@pytest.mark.parametrize("folder,zone,shift", [("sf0.001", "UTC", 0), ("sf0.001", "Asia/Shanghai", 8), ("sf0.01", "UTC", 0)])
def test_messages_per_hour_match_python(spark, folder, zone, shift):
    counts = Counter()
    for r in _archive(folder).values():
        # Values are read as UTF-8 with invalid bytes replaced, as everywhere else in the topic jobs.
        try:
            doc = json.loads(r["value"].decode("utf-8", "replace"))
        except ValueError:
            continue
        if isinstance(doc, dict) and type(doc.get("ts")) is int and -(2**63) <= doc["ts"] < 2**63:
            hour = datetime.fromtimestamp(doc["ts"] / 1000, tz=timezone.utc).hour
            counts[(hour + shift) % 24] += 1
    got = {r.hour: r.messages for r in topics.topic_messages_per_hour(spark, data_dir(folder), zone=zone).collect()}
    assert got == dict(counts)


def test_stream_jobs_that_print_or_read_custom_sources(spark):
    tables = data_dir("sf0.001")
    values = sorted(pq.read_table(f"{tables}/word_lines.parquet").column("value").to_pylist())
    assert sorted(r.value for r in streams.stream_custom_source(spark, tables).collect()) == values
    preview = streams.stream_batch_preview(spark, tables).collect()
    # The table is one file, so the stream reads it in one batch whose top ten
    # words are the top ten of the whole table.
    assert {r.batch_id for r in preview} == {0}
    shown = [(r.word, r.word_count) for r in sorted(preview, key=lambda r: r.rank)]
    assert shown == [(r.word, r.word_count) for r in text.top_words(spark, tables).collect()]


def test_people_schema_lists_the_fields(spark):
    fields = {r.name: r for r in people.people_schema(spark, data_dir("sf0.001")).collect()}
    assert {"id", "name", "age"} <= fields.keys()
    assert fields["age"].nullable


def test_parsed_and_rejected_log_lines_add_up(spark):
    tables = data_dir("odd")
    total = pq.read_metadata(f"{tables}/cdn_log.parquet").num_rows
    valid = weblog.cdn_log_parse(spark, tables).count()
    rejected = sum(r.lines for r in weblog.cdn_parse_rejects(spark, tables).collect())
    assert valid + rejected == total
