"""One key holding a third of the rows: results stay exact and the plans split the hot key."""

from __future__ import annotations

import datetime as dt

from kestrel.operators import sales, text, weblog


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_combined_before_each_shuffle(spark):
    lines = [f'10.0.0.1 - - [05/Mar/2024:01:00:00 +0800] "GET /hot.mp4 HTTP/1.1" 200 1 "-" "ua" 0.1 x'] * 300
    lines += [f'10.0.1.{i} - - [05/Mar/2024:0{i % 10}:00:00 +0800] "GET /v{i}.mp4 HTTP/1.1" 200 1 "-" "ua" 0.1 x' for i in range(600)]
    log = weblog.valid_log(weblog.parse_access_log(spark.createDataFrame([("f", v) for v in lines], "log_file string, value string")))
    per_ip = weblog.requests_per_ip(log)
    assert {r.ip: r.requests for r in per_ip.collect()}["10.0.0.1"] == 300
    plan = physical(per_ip)
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(ip")
    words = text.word_count(spark.createDataFrame([(i, dt.datetime(2024, 3, 4), "hot hot x") for i in range(500)],
                                                  "line_id bigint, received_at timestamp, value string"))
    assert {r.word: r.word_count for r in words.collect()} == {"hot": 1000, "x": 500}
    assert "partial_count" in physical(words)


def test_hot_order_join_takes_the_skew_path(spark):
    saved = {k: spark.conf.get(k) for k in (
        "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled", "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.adaptive.skewJoin.skewedPartitionFactor")}
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # A third of the header rows belong to one order (made-up rows for the test). Their
        # store codes differ so that the hot shuffle partition does not compress away.
        headers = spark.createDataFrame(
            [("HOT", f"L{i * 7919 % 100003:06d}{i}", "2007-8-23") for i in range(3000)]
            + [(f"O{i}", "L", "2007-8-23") for i in range(6000)],
            "ordernumber string, locationid string, dateid string",
        ).repartition(8)
        lines = spark.createDataFrame(
            [("HOT", 1, "I", 1, 1.0, 1.0)] + [(f"O{i}", 1, "I", 1, 2.0, 2.0) for i in range(6000)],
            "ordernumber string, rownum int, itemid string, number int, price double, amount double",
        ).repartition(8)
        calendar = spark.createDataFrame([("2007-8-23", 2007)], "dateid string, theyear int")
        fact = sales.dated_sales_lines(headers, lines, calendar)
        rows = fact.collect()
        assert len(rows) == 3000 + 6000
        assert sum(r.amount for r in rows if r.ordernumber == "HOT") == 3000.0
        plan = physical(fact)
        assert "skew=true" in plan
        report = sales.annual_sales(headers, lines, calendar).collect()
        assert [(r.theyear, r.order_count, r.total_amount) for r in report] == [(2007, 6001, 3000.0 + 12000.0)]
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
