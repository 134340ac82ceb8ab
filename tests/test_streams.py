"""Streaming jobs: restarts lose and repeat nothing, per-interval counts never accumulate."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators.topics import consumer_lag, decode_records, distinct_records, format_messages, relay_lag_per_batch
from kestrel.sources.linefeed import LineFeedReader, _with_reconnect
from kestrel.sources.streams import line_stream, topic_stream
from kestrel.sources.tables import RELAY_BATCHES_SCHEMA, TOPIC_RECORD_SCHEMA, WORD_LINES_SCHEMA
from kestrel.streaming import lines as line_jobs
from kestrel.streaming.relay import archived_topic, offset_audit, offset_audit_summary, relay_batches, start_relay, write_offset_audit
from kestrel.streaming.reports import report_table, start_annual_sales


def land(spark, rows, schema, folder, name):
    """Write ``rows`` as one new Parquet folder inside the landing folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def words_stream(spark, landing):
    return line_stream(spark, "table", path=f"{landing}/*", file_glob="*.parquet")


T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def test_line_ingest_restart_keeps_every_row_once(spark, scratch):
    landing = f"{scratch}/landing"
    first = [(1, T0, "a b"), (1, T0, "a b"), (2, T0, "")]
    second = [(3, T0, "  c"), (4, T0, "é")]
    land(spark, first, WORD_LINES_SCHEMA, landing, "p0")
    line_jobs.start_line_ingest(words_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    land(spark, second, WORD_LINES_SCHEMA, landing, "p1")
    line_jobs.start_line_ingest(words_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    line_jobs.start_line_ingest(words_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    got = sorted((r.line_id, r.value) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted((r[0], r[2]) for r in first + second)


def test_interval_counts_do_not_carry_over(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, [(1, T0, "a b a")], WORD_LINES_SCHEMA, landing, "p0")
    stream = words_stream(spark, landing)
    line_jobs.start_word_count_per_interval(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True)
    later = T0 + dt.timedelta(seconds=7)
    # A late line for the first interval arrives together with the second interval's line.
    land(spark, [(2, later, "a c"), (3, T0 + dt.timedelta(seconds=4), "b")], WORD_LINES_SCHEMA, landing, "p1")
    line_jobs.start_word_count_per_interval(words_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    got = {(r.batch_start.replace(tzinfo=None), r.word): r.word_count
           for r in line_jobs.word_counts_per_interval(spark, f"{scratch}/out").collect()}
    assert got == {(T0, "a"): 2, (T0, "b"): 2, (T0 + dt.timedelta(seconds=5), "a"): 1,
                   (T0 + dt.timedelta(seconds=5), "c"): 1}


def test_running_counts_resume_without_recounting(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, [(1, T0, "a b a")], WORD_LINES_SCHEMA, landing, "p0")
    line_jobs.start_running_word_count(words_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    land(spark, [(2, T0, "a c")], WORD_LINES_SCHEMA, landing, "p1")
    line_jobs.start_running_word_count(words_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    line_jobs.start_running_word_count(words_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    got = {r.word: r.word_count for r in line_jobs.running_word_counts(spark, f"{scratch}/out").collect()}
    assert got == {"a": 3, "b": 1, "c": 1}


def record(partition, offset, key, value, minute=0):
    return ("src", partition, offset, T0 + dt.timedelta(minutes=minute), key, value)


def test_relay_restarts_with_new_partitions_and_repeats(spark, scratch):
    # Made-up topic records for the test: a null key, a repeated delivery and invalid UTF-8.
    landing = f"{scratch}/landing"
    batches = [
        [record(0, 10, b"k1", b"v1"), record(0, 11, None, b"v2"), record(1, 5, b"k3", b"\xff")],
        [record(0, 11, None, b"v2"), record(0, 14, b"k4", b"v4"), record(2, 0, b"k5", b"")],
        [record(3, 7, b"k6", b"v6"), record(1, 6, b"k7", b"v7")],
    ]
    for i, rows in enumerate(batches):
        land(spark, rows, TOPIC_RECORD_SCHEMA, landing, f"p{i}")
        source = topic_stream(spark, "src", "archive", archive_dir=f"{landing}/*", archive_glob="*.parquet")
        start_relay(source, f"{scratch}/ck", target_topic="dst", sink="archive", target_dir=f"{scratch}/topics",
                    audit_dir=f"{scratch}/audit", available_now=True)
    got = sorted(r.value for r in archived_topic(spark, f"{scratch}/topics", "dst").collect())
    assert got == sorted(["key:k1 value:v1", "key:null value:v2", "key:k3 value:�", "key:k4 value:v4",
                          "key:k5 value:", "key:k6 value:v6", "key:k7 value:v7"])
    summary = {r.partition: (r.from_offset, r.until_offset, r.records)
               for r in offset_audit_summary(spark, f"{scratch}/audit").collect()}
    assert summary == {0: (10, 15, 3), 1: (5, 7, 2), 2: (0, 1, 1), 3: (7, 8, 1)}
    audit = sorted((r.partition, r.batch_id, r.from_offset, r.until_offset) for r in offset_audit(spark, f"{scratch}/audit").collect())
    for (p1, _, _, until), (p2, _, start, _) in zip(audit, audit[1:]):
        if p1 == p2:
            assert start == until


def test_relay_records_its_own_batches(spark, scratch):
    landing = f"{scratch}/landing"
    for i, offsets in enumerate([(3, 4, 9), (10, 12)]):
        land(spark, [record(0, o, b"k", b"v") for o in offsets], TOPIC_RECORD_SCHEMA, landing, f"p{i}")
        source = topic_stream(spark, "src", "archive", archive_dir=f"{landing}/*", archive_glob="*.parquet")
        start_relay(source, f"{scratch}/ck", target_topic="dst", sink="archive", target_dir=f"{scratch}/topics",
                    audit_dir=f"{scratch}/audit", available_now=True)
    batches = relay_batches(spark, f"{scratch}/audit")
    assert batches.schema == RELAY_BATCHES_SCHEMA
    ranges = [tuple(r)[:5] for r in batches.orderBy("batch_id").collect()]
    assert [r[1:] for r in ranges] == [("src", 0, 3, 10), ("src", 0, 10, 13)]
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{landing}/*")
    lag = relay_lag_per_batch(records, batches).orderBy("batch_id").collect()
    assert [r.records for r in lag] == [3, 2]
    assert all(r.avg_delay_s == r.max_delay_s > 0 for r in lag)


def test_keyed_relay_keeps_source_keys(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, [record(0, 1, b"k1", b"v1"), record(0, 2, None, b"v2")], TOPIC_RECORD_SCHEMA, landing, "p0")
    source = topic_stream(spark, "src", "archive", archive_dir=f"{landing}/*", archive_glob="*.parquet")
    start_relay(source, f"{scratch}/ck", target_topic="dst", sink="archive", target_dir=f"{scratch}/topics",
                keyed=True, available_now=True)
    got = sorted((r.key or "", r.value) for r in archived_topic(spark, f"{scratch}/topics", "dst", keyed=True).collect())
    assert got == [("", "key:null value:v2"), ("k1", "key:k1 value:v1")]


def test_relay_matches_batch_formatting_on_the_archive(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    source = topic_stream(spark, "edge-events", "archive", archive_dir=tables)
    start_relay(source, f"{scratch}/ck", target_topic="dst", sink="archive", target_dir=f"{scratch}/topics",
                available_now=True)
    relayed = sorted(r.value for r in archived_topic(spark, f"{scratch}/topics", "dst").collect())
    batch = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{tables}/topic_messages.parquet")
    expected = format_messages(decode_records(distinct_records(batch.filter(F.col("topic") == "edge-events"))))
    assert relayed == sorted(r.message for r in expected.collect())


def test_annual_sales_stream_resumes_without_recounting(spark, scratch):
    headers = spark.createDataFrame([("O1", "L", "2007-8-23"), ("O2", "L", "2007-8-23")],
                                    "ordernumber string, locationid string, dateid string")
    calendar = spark.createDataFrame([("2007-8-23", 2007)], "dateid string, theyear int")
    schema = "ordernumber string, rownum int, itemid string, number int, price double, amount double"
    landing = f"{scratch}/landing"

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{landing}/*")
        start_annual_sales(stream, headers, calendar, f"{scratch}/ck", report_dir=f"{scratch}/report", available_now=True)

    land(spark, [("O1", 1, "I", 1, 1.25, 1.25)], schema, landing, "p0")
    run()
    land(spark, [("O1", 2, "I", 1, 2.0, 2.0), ("O2", 1, "I", 1, None, None)], schema, landing, "p1")
    run()
    run()
    got = [tuple(r) for r in report_table(spark, f"{scratch}/report", "theyear int, order_count bigint, total_amount double").collect()]
    assert got == [(2007, 2, 3.25)]


def test_reconnect_resumes_after_the_rows_already_read():
    calls = {"n": 0}

    def flaky():
        calls["n"] += 1
        for i in range(5):
            if calls["n"] == 1 and i == 3:
                raise OSError("connection reset")
            yield i

    assert list(_with_reconnect(flaky, retries=2, delay=0.0)) == [0, 1, 2, 3, 4]

    def dead():
        raise OSError("refused")
        yield 0

    with pytest.raises(OSError):
        list(_with_reconnect(dead, retries=1, delay=0.0))


def test_linefeed_source_reads_text_files(spark, scratch):
    folder = f"{scratch}/feed"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "wb") as f:
        f.write("one two\n\nthr\xe9e\r\n".encode("utf-8") + b"bad \xff\n")
    stream = line_stream(spark, "linefeed", path=folder, file_glob="*.txt")
    line_jobs.start_line_ingest(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True)
    got = sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted(["one two", "", "thr\xe9e", "bad �"])


def test_relay_runs_on_its_five_second_trigger(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, [record(0, 1, b"k1", b"v1")], TOPIC_RECORD_SCHEMA, landing, "p0")
    source = topic_stream(spark, "src", "archive", archive_dir=f"{landing}/*", archive_glob="*.parquet")
    query = start_relay(source, f"{scratch}/ck", target_topic="dst", sink="archive", target_dir=f"{scratch}/topics")
    try:
        query.processAllAvailable()
        land(spark, [record(0, 2, b"k2", b"v2")], TOPIC_RECORD_SCHEMA, landing, "p1")
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(r.value for r in archived_topic(spark, f"{scratch}/topics", "dst").collect())
    assert got == ["key:k1 value:v1", "key:k2 value:v2"]


def test_de_duplication_holds_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, [record(0, 1, b"k", b"v1", minute=0), record(0, 1, b"k", b"v1", minute=0)], TOPIC_RECORD_SCHEMA, landing, "p0")
    source = topic_stream(spark, "src", "archive", archive_dir=f"{landing}/*", archive_glob="*.parquet")
    start_relay(source, f"{scratch}/ck", target_topic="dst", sink="archive", target_dir=f"{scratch}/topics",
                available_now=True)
    land(spark, [record(0, 1, b"k", b"v1", minute=0), record(0, 2, b"k", b"v2", minute=5)], TOPIC_RECORD_SCHEMA, landing, "p1")
    source = topic_stream(spark, "src", "archive", archive_dir=f"{landing}/*", archive_glob="*.parquet")
    start_relay(source, f"{scratch}/ck", target_topic="dst", sink="archive", target_dir=f"{scratch}/topics",
                available_now=True)
    got = sorted(r.value for r in archived_topic(spark, f"{scratch}/topics", "dst").collect())
    assert got == ["key:k value:v1", "key:k value:v2"]


def audited(spark, folder, batches):
    """The audit rows and their summary after ``batches`` of offsets of one partition."""
    for batch_id, offsets in enumerate(batches):
        write_offset_audit(spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint"), folder, batch_id)
    rows = offset_audit(spark, folder).orderBy("batch_id", "from_offset").collect()
    return [tuple(r)[2:] for r in rows], tuple(offset_audit_summary(spark, folder).first())


def test_offset_ranges_never_overlap_when_records_arrive_late(spark, scratch):
    rows, _ = audited(spark, f"{scratch}/audit", [[10, 14], [12], [15]])
    assert rows == [(10, 15, 2), (15, 15, 1), (15, 16, 1)]


def test_offset_ranges_span_late_records_below_the_first(spark, scratch):
    rows, summary = audited(spark, f"{scratch}/audit", [[10, 14], [5, 12], [2, 15, 20]])
    assert rows == [(10, 15, 2), (5, 10, 1), (15, 15, 1), (2, 5, 1), (15, 21, 2)]
    assert summary == (0, 2, 21, 7)


def test_kafka_starting_offsets_json():
    from kestrel.sources.streams import kafka_starting_offsets

    assert kafka_starting_offsets("t", {1: 9, 0: 5}) == '{"t": {"0": 5, "1": 9}}'


def test_hourly_traffic_stream_restarts_and_quarantines(spark, scratch):
    from kestrel.operators import weblog
    from kestrel.sources.tables import ACCESS_LOG_SCHEMA
    from kestrel.streaming.reports import start_hourly_traffic

    def line(ip, hour, size):
        return ("edge-1/access-20240305.log", f'{ip} - - [05/Mar/2024:{hour:02d}:10:00 +0800] "GET /v.mp4 HTTP/1.1" 200 {size} "-" "ua" 0.1 x')

    first = [line("10.0.0.1", 1, "10"), line("10.0.0.2", 1, "-"), ("edge-1/access-20240305.log", "cut short")]
    second = [line("10.0.0.1", 1, "5"), line("10.0.0.3", 23, "7"), ("edge-1/access-20240305.log", "")]
    landing = f"{scratch}/landing"

    def run():
        stream = spark.readStream.schema(ACCESS_LOG_SCHEMA).parquet(f"{landing}/*")
        start_hourly_traffic(stream, f"{scratch}/ck", report_dir=f"{scratch}/report", partials_dir=f"{scratch}/partials",
                             quarantine_dir=f"{scratch}/quarantine", available_now=True)

    land(spark, first, ACCESS_LOG_SCHEMA, landing, "p0")
    run()
    land(spark, second, ACCESS_LOG_SCHEMA, landing, "p1")
    run()
    run()
    got = sorted(tuple(r) for r in report_table(spark, f"{scratch}/report", "hour int, total_bytes bigint, requests bigint").collect())
    batch = spark.createDataFrame(first + second, ACCESS_LOG_SCHEMA)
    want = sorted(tuple(r) for r in weblog.hourly_traffic(weblog.valid_log(weblog.parse_access_log(batch))).collect())
    assert got == want == [(1, 15, 3), (23, 7, 1)]
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == ["", "cut short"]


def test_text_folder_ingest_resumes(spark, scratch):
    folder = f"{scratch}/incoming"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w", encoding="utf-8") as f:
        f.write("one\n\ntwo three\n")
    line_jobs.start_line_ingest(line_stream(spark, "text", path=folder), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    with open(f"{folder}/b.txt", "w", encoding="utf-8") as f:
        f.write("four\n")
    line_jobs.start_line_ingest(line_stream(spark, "text", path=folder), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect()) == ["", "four", "one", "two three"]


def test_micro_batch_counts_never_accumulate(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, [(1, T0, "a b a")], WORD_LINES_SCHEMA, landing, "p0")
    line_jobs.start_word_count_per_batch(words_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    land(spark, [(2, T0, "a c")], WORD_LINES_SCHEMA, landing, "p1")
    line_jobs.start_word_count_per_batch(words_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    got = sorted(tuple(r) for r in line_jobs.word_counts_per_batch(spark, f"{scratch}/out").collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "a", 1), (1, "c", 1)]


def test_linefeed_parquet_chunks_resume_across_restarts(spark, scratch):
    import time

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = f"{scratch}/feed"
    os.makedirs(folder)
    pq.write_table(pa.table({"value": ["a", "b b", ""]}), f"{folder}/0001.parquet", row_group_size=2)

    def run():
        stream = line_stream(spark, "linefeed", path=folder, file_glob="*.parquet",
                             options={"format": "parquet", "column": "value"})
        line_jobs.start_line_ingest(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True)

    run()
    time.sleep(0.05)
    pq.write_table(pa.table({"value": ["c", "é"]}), f"{folder}/0002.parquet")
    run()
    run()
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect()) == ["", "a", "b b", "c", "é"]


def test_transports_that_need_outside_services_are_declared_lazily(spark):
    # Declaring these streams opens no connection; only starting a query would.
    socket_lines = line_stream(spark, "socket", host="localhost", port=9999)
    assert socket_lines.isStreaming and socket_lines.columns == ["value"]
    try:
        records = topic_stream(spark, "edge-events", "kafka", brokers="localhost:9092")
    except RuntimeError as error:
        assert "spark-sql-kafka" in str(error)
    else:
        assert records.isStreaming


def test_linefeed_offset_names_recent_files_only(scratch):
    def land_file(name: str, day: float) -> None:
        with open(f"{scratch}/{name}", "w") as file:
            file.write(name)
        os.utime(f"{scratch}/{name}", (day * 86400, day * 86400))

    reader = LineFeedReader({"path": scratch, "maxFileAge": "2"})
    names = lambda start, end: [os.path.basename(chunk.path) for chunk in reader.partitions(start, end)]
    land_file("a", 100)
    land_file("b", 109.5)
    land_file("c", 110)
    first = reader.latestOffset()
    assert names(reader.initialOffset(), first) == ["a", "b", "c"]
    assert [os.path.basename(path) for path in first["files"]] == ["b", "c"]
    # A late file within the time is read, one from before it is not, and a long pause loses none.
    land_file("d", 109)
    land_file("old", 101)
    second = reader.latestOffset()
    assert names(first, second) == ["d"]
    land_file("e", 111)
    land_file("f", 150)
    third = reader.latestOffset()
    assert names(second, third) == ["e", "f"] and len(third["files"]) == 1
    # The newest file may be moved away once it is read.
    os.rename(f"{scratch}/f", f"{scratch}/.f")
    assert names(third, reader.latestOffset()) == []


def test_consumer_lag_adds_up_blocks(spark):
    rng = random.Random(3)
    offsets = [(rng.choice("tu"), rng.randrange(2), rng.randrange(60) * rng.choice([1, 3])) for _ in range(150)]
    saved = [(f"g{i}", rng.choice("tuv"), rng.randrange(3), rng.randrange(200)) for i in range(60)]
    saved = list({row[:3]: row for row in saved}.values())
    saved += [saved[0], ("none", "t", 0, None)]  # a repeated row, and a position without an offset
    records = spark.createDataFrame(offsets, "topic string, partition int, offset long")
    positions = spark.createDataFrame(saved, "group_id string, topic string, partition int, offset long")
    want = []
    for group, topic, partition, at in saved:
        held = {o for t, p, o in offsets if (t, p) == (topic, partition)}
        end = max(held) + 1 if held else None
        known = held and at is not None
        want.append((group, topic, partition, at, end, end - at if known else None, sum(o >= at for o in held) if known else 0))
    for block in (1, 7, 10_000):
        assert sorted((tuple(r) for r in consumer_lag(records, positions, block).collect()), key=repr) == sorted(want, key=repr)
