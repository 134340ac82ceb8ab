"""Jobs read tables stored as folders of part files, and odd inputs give defined results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from kestrel.operators.people import json_object
from kestrel.plans import streams, topics
from kestrel.sources.streams import line_stream
from kestrel.streaming import lines
from tests.conftest import data_dir
from tests.helpers import multiset

STREAM_JOBS = [
    streams.annual_sales_stream,
    streams.cdn_hourly_traffic_stream,
    streams.stream_custom_source,
    streams.stream_line_ingest,
    streams.stream_word_count_running,
    topics.topic_relay,
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables with three part files each."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("stock_orders", "stock_details", "stock_dates", "cdn_log", "word_lines", "topic_messages"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
def test_streams_read_part_files(spark, folders, job):
    rows = multiset(job(spark, folders).collect())
    assert rows and rows == multiset(job(spark, data_dir("sf0.001")).collect())


def test_custom_source_reads_each_file_once(spark, scratch):
    folder, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(folder)

    def land(name):
        with open(f"{folder}/{name}.txt", "w") as f:
            f.write(name)
        os.utime(f"{folder}/{name}.txt", (1_700_000_000, 1_700_000_000))

    def run():
        stream = line_stream(spark, "linefeed", path=folder, file_glob="*.txt")
        lines.start_line_ingest(stream, f"{out}/lines", f"{out}/checkpoint", available_now=True)
        return sorted(r.value for r in spark.read.parquet(f"{out}/lines").collect())

    land("b")
    assert run() == ["b"]
    land("a")
    assert run() == ["a", "b"]
    os.remove(f"{folder}/b.txt")
    land("c")
    assert run() == ["a", "b", "c"]


def test_only_one_whole_object_counts(spark):
    values = {'{"id":1}': True, ' {"a":[1,{}]} ': True, '{"id":1}{"id":2}': False, '{"id":5} x}': False, '{"a":1}],["x"': False, '{"a":1},{"b":2}': False, "[1]": False, "": False,
              '{"id":9},"end"] x': False, '{"id":9},"end":"x"} x': False, '{"id":1,"id":2,"age":30}': True, "{'id':1}": False, '{"id":NaN}': False}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", json_object(F.col("v")).isNotNull().alias("ok"))
    assert {r.v: r.ok for r in rows.collect()} == values
