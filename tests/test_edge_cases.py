"""Small hand-built inputs, including odd rows, with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kestrel.functions.messages import relay_message, utf8_text
from kestrel.operators import people, quality, routing, sales, text, topics, weblog
from kestrel.sources.delimited import CALENDAR_FIELDS, ORDER_HEADER_FIELDS, ORDER_LINE_FIELDS, parse_delimited


def lines_df(spark, values):
    return spark.createDataFrame([(i, dt.datetime(2024, 3, 4), v) for i, v in enumerate(values)],
                                 "line_id bigint, received_at timestamp, value string")


def test_tokens_follow_the_space_rule(spark):
    df = lines_df(spark, ["a  b ", " a", "", "  ", "x\ty", "Ka ka ka,"])
    got = {}
    for r in text.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.position, r.word))
    assert [w for _, w in sorted(got[0])] == ["a", "", "b"]
    assert [w for _, w in sorted(got[1])] == ["", "a"]
    assert [w for _, w in sorted(got[2])] == [""]
    assert 3 not in got
    assert [w for _, w in sorted(got[4])] == ["x\ty"]
    counts = {r.word: r.word_count for r in text.word_count(df).collect()}
    assert counts["Ka"] == 1 and counts["ka"] == 1 and counts["ka,"] == 1
    assert sum(counts.values()) == sum(len(v) for v in got.values())


def test_composed_and_decomposed_letters_stay_distinct(spark):
    df = lines_df(spark, ["café café"])
    assert text.word_count(df).count() == 2


def test_integer_tokens(spark):
    df = lines_df(spark, ["-3 +4 1.5 2a 2a 007 -0", "\t6", "12345678901234567890 １２ -", "9223372036854775807"])
    valid = {r.token: r.number for r in quality.validate_integer_tokens(df).collect()}
    assert valid == {"-3": -3, "007": 7, "-0": 0, "9223372036854775807": 9223372036854775807}
    rejects = {r.token: r.occurrences for r in quality.rejected_tokens(df).collect()}
    assert rejects["2a"] == 2
    assert {"+4", "1.5", "\t6", "12345678901234567890", "１２", "-"} <= set(rejects)
    summary = quality.token_validation_summary(df).first()
    assert summary.valid_tokens + summary.rejected_tokens == summary.tokens
    assert summary.distinct_rejects == len(rejects)
    assert int(summary.total) == -3 + 7 + 0 + 9223372036854775807


def test_integer_sum_is_exact_and_zero_when_empty(spark):
    big = lines_df(spark, ["2147483647 1", "9223372036854775807 9223372036854775807"])
    assert int(quality.sum_valid_integers(big).first().total) == 2147483648 + 2 * 9223372036854775807
    none = lines_df(spark, ["a b", ""])
    assert int(quality.sum_valid_integers(none).first().total) == 0


def test_delimited_lines(spark):
    df = spark.createDataFrame(
        [("A1,1,SKU1, 2 , 3.5 ,7.00",), ("A1,2,SKU2,1,1.0,1.0,extra",), ("A1,3,SKU3,1,1.0",),
         ("A1, 4,SKU4,1,1.0,1.0",), ("A1,5,SKU5,,1.0,1.0",), ("A1,6,SKU6,1,1.0E7,-2.5",)],
        "value string",
    )
    out = parse_delimited(df, ORDER_LINE_FIELDS).collect()
    ok = [r for r in out if r.valid]
    assert [(r.rownum, r.number, r.price, r.amount) for r in ok] == [
        (1, 2, 3.5, 7.0), (2, 1, 1.0, 1.0), (6, 1, 1.0e7, -2.5)
    ]
    bad = {r.raw: r.reason for r in out if not r.valid}
    assert bad["A1,3,SKU3,1,1.0"].startswith("fewer than")
    assert bad["A1, 4,SKU4,1,1.0,1.0"] == "bad rownum"
    assert bad["A1,5,SKU5,,1.0,1.0"] == "bad number"
    header = spark.createDataFrame([("Q-17,harbour,2011-4-9",)], "value string")
    assert parse_delimited(header, ORDER_HEADER_FIELDS).first().dateid == "2011-4-9"
    cal = spark.createDataFrame([("2016-9-5,201609,2016,9,5,1,36,3,25,1",)], "value string")
    row = parse_delimited(cal, CALENDAR_FIELDS).first()
    assert row.valid and row.theyear == 2016 and row.halfmonth == 1


def _sales_inputs(spark):
    headers = spark.createDataFrame(
        [("O1", "L1", "2007-8-23"), ("O2", "L1", "2007-8-23"), ("O3", "L2", "2007-08-23"),
         ("O4", "L2", "2008-1-1"), ("O4", "L2", "2008-1-1"), ("O5", None, "2008-1-1")],
        "ordernumber string, locationid string, dateid string",
    )
    lines = spark.createDataFrame(
        [("O1", 1, "I1", 1, 10.0, 10.0), ("O1", 2, "I2", 1, 5.5, 5.5), ("O3", 1, "I1", 1, 1.0, 1.0),
         ("O4", 1, "I1", 1, 2.25, 2.25), ("O5", 1, "I9", 1, None, None), ("O9", 1, "I1", 1, 3.0, 3.0)],
        "ordernumber string, rownum int, itemid string, number int, price double, amount double",
    )
    calendar = spark.createDataFrame(
        [("2007-8-23", 200708, 2007), ("2008-1-1", 200801, 2008), ("2008-1-1", 200801, 2008)],
        "dateid string, years int, theyear int",
    )
    return headers, lines, calendar


def test_annual_sales_joins_and_multiplies(spark):
    headers, lines, calendar = _sales_inputs(spark)
    got = {r.theyear: (r.order_count, r.total_amount) for r in sales.annual_sales(headers, lines, calendar).collect()}
    # O1: two lines, counts once; O2: no lines; O3: padded date, no match;
    # O4: header twice and calendar row twice multiply its line by 4; O5: all-null amount.
    assert got == {2007: (1, 15.5), 2008: (2, 9.0)}
    largest = {r.theyear: r.max_order_amount for r in sales.yearly_largest_order(headers, lines, calendar).collect()}
    assert largest == {2007: 15.5, 2008: 9.0}
    best = {(r.theyear, r.itemid): r.item_amount for r in sales.yearly_best_item(headers, lines, calendar).collect()}
    assert best == {(2007, "I1"): 10.0, (2008, "I1"): 9.0}
    missing = {(r.ordernumber, r.dateid): r.line_rows
               for r in sales.orders_without_calendar_date(headers, lines, calendar).collect()}
    assert missing == {("O3", "2007-08-23"): 1}
    orphans = {r.ordernumber: (r.line_rows, r.total_amount) for r in sales.orphan_order_lines(headers, lines).collect()}
    assert orphans == {"O9": (1, 3.0)}
    by_location = {(r.theyear, r.locationid): r.order_count
                   for r in sales.sales_by_location_year(headers, lines, calendar).collect()}
    assert by_location == {(2007, "L1"): 1, (2008, "L2"): 1, (2008, None): 1}


def test_calendar_join_is_broadcast(spark, scratch):
    headers, lines, calendar = _sales_inputs(spark)
    # Spark knows the size of a stored table, not that of rows made in memory.
    calendar.write.parquet(f"{scratch}/calendar")
    calendar = spark.read.schema(calendar.schema).parquet(f"{scratch}/calendar")
    plan = sales.annual_sales(headers, lines, calendar)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


LINE = '10.0.0.8 - - {t} +0800] "GET {url} HTTP/1.1" 200 {b} "-" "ua" 0.1 abc'


def log_df(spark, rows):
    return spark.createDataFrame([("edge-0001/access-20240305.log", v) for v in rows], "log_file string, value string")


def test_log_line_validation(spark):
    rows = [
        LINE.format(t="[05/Mar/2024:00:10:00", url="http://x/a.mp4", b="10"),
        LINE.format(t="[05/MAR/2024:00:10:00", url="http://x/a.mp4", b="10"),
        LINE.format(t="[30/Feb/2024:00:10:00", url="http://x/a.mp4", b="10"),
        LINE.format(t="[05/Mar/2024:24:10:00", url="http://x/a.mp4", b="10"),
        LINE.format(t="2024-03-05T00:10:00", url="http://x/a.mp4", b="10"),
        LINE.format(t="[05/Mar/2024:00:10:00", url="http://x/a.mp4", b="-"),
        LINE.format(t="[05/Mar/2024:00:10:00", url="http://x/a.mp4", b="99999999999999999999"),
        LINE.format(t="[05/Mar/2024:00:10:00", url="http://x/a.mp4", b="12x"),
        '10.0.0.8 - - [05/Mar/2024:00:10:00 +0800] "GET /a HTTP/1.1" 200',
        LINE.format(t="[05/Mar/2024:00:10:00", url="http://x/a.mp4", b="10").replace(" - - ", " -  - "),
    ]
    classified = weblog.parse_access_log(log_df(spark, rows))
    out = classified.orderBy(F.monotonically_increasing_id()).collect()
    assert [r.valid for r in out] == [True, False, False, False, False, True, False, False, False, False]
    assert out[0].ts == dt.datetime(2024, 3, 5, 0, 10) and out[0].bytes == 10
    assert out[5].bytes is None
    assert weblog.valid_log(classified).count() + weblog.rejected_log(classified).count() == len(rows)


def test_video_reports(spark):
    def line(ip, url, b="10", t="[05/Mar/2024:01:00:00"):
        return f'{ip} - - {t} +0800] "GET {url} HTTP/1.1" 200 {b} "-" "ua" 0.1 x'

    rows = [line("1.1.1.1", "/v/a_1.mp4"), line("1.1.1.1", "/v/a_1.mp4"), line("1.1.1.1", "/v/a_2.mp4"),
            line("2.2.2.2", "/v/a.MP4"), line("2.2.2.2", "/v/a.mp4?start=3"),
            line("3.3.3.3", "/p.html", "20", "[05/Mar/2024:01:00:05"), line("3.3.3.3", "/p.html", "-", "[05/Mar/2024:01:59:59")]
    log = weblog.valid_log(weblog.parse_access_log(log_df(spark, rows)))
    assert {r.url: r.unique_ips for r in weblog.video_unique_ips(log).collect()} == {"/v/a_1.mp4": 1, "/v/a_2.mp4": 1}
    assert weblog.video_count(log).first().videos == 2
    assert {(r.url, r.ip) for r in weblog.video_visitors(log).collect()} == {("/v/a_1.mp4", "1.1.1.1"), ("/v/a_2.mp4", "1.1.1.1")}
    hourly = weblog.hourly_traffic(log).collect()
    assert [(r.hour, r.total_bytes, r.requests) for r in hourly] == [(1, 70, 7)]
    assert weblog.day_hour_traffic(log).first().day_hour == "5_1"


def test_empty_video_count_is_zero(spark):
    log = weblog.valid_log(weblog.parse_access_log(log_df(spark, ["short line"])))
    assert weblog.video_count(log).first().videos == 0


def test_top_ips_break_ties_by_ip_text(spark):
    log = spark.createDataFrame([(f"10.0.0.{i}",) for i in range(11, 0, -1)], "ip string")
    got = [r.ip for r in weblog.top_ips(log, 10).collect()]
    assert got == sorted(f"10.0.0.{i}" for i in range(1, 12))[:10]


def test_routing_by_last_digit(spark):
    df = spark.createDataFrame([("k.17",), ("kx",), ("",), ("k1 ",), ("aa.4",), ("aa.4",)], "ordernumber string")
    routed = routing.route_by_key_suffix(df, 4)
    assert {r.ordernumber: r.bucket for r in routing.accepted_routes(routed).collect()} == {"k.17": 3, "aa.4": 0}
    assert routing.rejected_routes(routed).count() == 3
    profile = {r.bucket: (r.row_count, r.distinct_keys, r.min_key)
               for r in routing.bucket_profile(spark, routing.accepted_routes(routed), 4).collect()}
    assert profile == {0: (2, 1, "aa.4"), 1: (0, 0, None), 2: (0, 0, None), 3: (1, 1, "k.17")}
    placed = routing.place_by_bucket(routing.accepted_routes(routed), 4)
    by_partition = placed.select("bucket", F.spark_partition_id().alias("p")).collect()
    assert all(r.bucket == r.p for r in by_partition)


def test_people_json_parsing(spark):
    # Made-up JSON lines for the test, with deliberately broken ones.
    values = ['{"id":1,"name":"Ann","age":30}', '{"age":"31","name":"Bob","id":2}', '{"id":3,"age":30.5}',
              '{"id":4,"age":123456789012345678901}', '{"id":5, "name": " Zoë ", "age": -4, "city":"X"}',
              '{"id":6', '[1,2]', '   ', '', '{"id":7,"name":5,"age":null}', '{"id":8,"age":21} trailing']
    classified = people.parse_people_json(spark.createDataFrame([(v,) for v in values], "value string"))
    valid = {r.id: (r.name, r.age) for r in people.valid_people(classified).collect()}
    assert valid == {1: ("Ann", 30), 2: ("Bob", None), 3: (None, None), 4: (None, None),
                     5: (" Zoë ", -4), 7: (None, None)}
    assert sorted(r.value for r in people.malformed_people(classified).collect()) == sorted(
        ['{"id":6', "[1,2]", '{"id":8,"age":21} trailing'])
    ppl = people.valid_people(classified)
    assert sorted(people.age_filter(ppl, 20).collect()) == sorted(people.age_filter_sql(spark, ppl, 20).collect())
    assert [r.id for r in people.age_filter(ppl, 20).collect()] == [1]


def test_json_field_inference(spark):
    values = ['{"id":1,"name":"a","age":3}', '{"id":2,"name":"b"}', '{"id":3,"name":"c","age":"x"}']
    fields = {r.name: (r.type, r.nullable)
              for r in people.infer_json_fields(spark.createDataFrame([(v,) for v in values], "value string")).collect()}
    assert fields["id"] == ("BIGINT", False)
    assert fields["name"] == ("STRING", False)
    assert fields["age"][1] is True


def test_message_text(spark):
    df = spark.createDataFrame([(None, b"v"), (b"k\xff", b"\xe2\x82"), (b"k", b"")], "key binary, value binary")
    got = [r.m for r in df.select(relay_message(utf8_text(F.col("key")), utf8_text(F.col("value"))).alias("m")).collect()]
    assert got == ["key:null value:v", "key:k� value:�", "key:k value:"]


def test_start_offsets_raise_expired_positions(spark):
    records = spark.createDataFrame(
        [("t", 0, o) for o in range(8, 12)] + [("t", 1, o) for o in range(8, 12)] + [("t", 2, 5)],
        "topic string, partition int, offset bigint",
    )
    saved = spark.createDataFrame([("g", "t", 0, 5), ("g", "t", 1, 9)], "group_id string, topic string, partition int, offset bigint")
    got = {r.partition: (r.start_offset, r.expired) for r in topics.start_offsets(records, saved, "t", "g").collect()}
    assert got == {0: (8, 3), 1: (9, 0), 2: (5, 0)}
    kept = {r.partition: (r.start_offset, r.expired) for r in topics.start_offsets(records, saved, "t", "g", False).collect()}
    assert kept[0] == (5, 0)
    fresh = {r.partition: r.start_offset for r in topics.start_offsets(records, saved, "t", "nobody").collect()}
    assert fresh == {0: 12, 1: 12, 2: 6}


def test_offset_ranges_and_duplicates(spark):
    records = spark.createDataFrame([("t", 0, 3), ("t", 0, 4), ("t", 0, 5), ("t", 0, 5)], "topic string, partition int, offset bigint")
    r = topics.offset_ranges(records).first()
    assert (r.from_offset, r.until_offset, r.records) == (3, 6, 3)
    d = topics.duplicate_deliveries(records).first()
    assert (d.deliveries, d.records, d.repeated_records) == (4, 3, 1)


def test_text_and_json_files_round_trip(spark, scratch):
    from kestrel.sources.files import json_rejects, json_rows, json_scan, json_sink, text_scan

    folder = f"{scratch}/in"
    import os

    os.makedirs(folder)
    # Made-up JSON lines for the test; the third line is deliberately cut short.
    with open(f"{folder}/people.json", "w", encoding="utf-8") as f:
        f.write('{"name":"Oriel"}\n{"name":"Tamsin", "age":47}\n{"name":"Wen\n{"age":12,"name":"Bao"}\n')
    assert text_scan(spark, folder).count() == 4
    scanned = json_scan(spark, folder, "name string, age bigint")
    rows = sorted((r.name, r.age) for r in json_rows(scanned).collect())
    assert rows == [("Bao", 12), ("Oriel", None), ("Tamsin", 47)]
    assert [r.value for r in json_rejects(scanned).collect()] == ['{"name":"Wen']
    inferred = json_rows(json_scan(spark, folder))
    assert {"age", "name"} <= set(inferred.columns)
    json_sink(json_rows(scanned).filter("age > 20"), f"{scratch}/out")
    back = spark.read.schema("name string, age bigint").json(f"{scratch}/out").collect()
    assert [(r.name, r.age) for r in back] == [("Tamsin", 47)]


def test_generic_preview_filters_and_schema(spark):
    from kestrel.operators.filters import filter_suffix, filter_threshold
    from kestrel.operators.inspect import describe_schema, preview

    df = spark.createDataFrame([(3, "a.mp4"), (None, "b.MP4"), (1, "c.mp4?x=1"), (2, "d.mp4")], "k int, url string")
    assert [r.k for r in preview(df, ["k"], 3).collect()] == [1, 2, 3]
    assert [r.k for r in filter_threshold(df, "k", 1).orderBy("k").collect()] == [2, 3]
    assert sorted(r.url for r in filter_suffix(df, "url", ".mp4").collect()) == ["a.mp4", "d.mp4"]
    assert [tuple(r) for r in describe_schema(spark, df).collect()] == [("k", "int", True), ("url", "string", True)]


def test_time_buckets_from_wall_time_and_epoch_text(spark):
    from kestrel.operators.time import add_time_buckets

    epochs = spark.createDataFrame([("1487088046000",), ("x",)], "t string")
    shanghai = add_time_buckets(epochs, "t", "Asia/Shanghai", epoch_millis=True).collect()
    assert (shanghai[0].hour, shanghai[0].day_hour) == (0, "15_0")
    assert shanghai[1].hour is None
    utc = add_time_buckets(epochs, "t", epoch_millis=True).first()
    assert (utc.hour, utc.day_hour) == (16, "14_16")
    wall = spark.createDataFrame([(dt.datetime(2024, 3, 5, 9, 30),)], "ts timestamp_ntz")
    row = add_time_buckets(wall, "ts").first()
    assert (row.hour, row.day_hour) == (9, "5_9")


def test_validation_counts_come_from_the_same_pass(spark, scratch):
    df = lines_df(spark, ["1 2a -3", "", "x 7"])
    valid, observation = quality.observed_integer_tokens(df)
    valid.write.parquet(f"{scratch}/valid")
    assert sorted(r.number for r in spark.read.parquet(f"{scratch}/valid").collect()) == [-3, 1, 7]
    assert observation.get == {"tokens": 6, "valid_tokens": 3, "rejected_tokens": 3}


def test_a_repeated_json_field_counts_with_its_last_value(spark):
    lines = spark.createDataFrame([('{"id":1,"id":2,"age":30}',), ('{"id":9},"end"] x',)], "value string")
    classified = people.parse_people_json(lines)
    assert [tuple(r) for r in people.valid_people(classified).collect()] == [(2, None, 30)]
    assert [r.value for r in people.malformed_people(classified).collect()] == ['{"id":9},"end"] x']
