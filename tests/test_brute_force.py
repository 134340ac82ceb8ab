"""Parsers agree with plain-Python readings of the same text."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import weblog
from kestrel.plans import people
from tests.conftest import data_dir

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
TIME = re.compile(r"\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})")


def python_log_row(log_file: str, line: str):
    fields = line.split(" ")
    if len(fields) < 10:
        return None
    m = TIME.fullmatch(fields[3])
    if not m or m.group(2) not in MONTHS:
        return None
    day, _, year, hour, minute, second = m.groups()
    try:
        ts = dt.datetime(int(year), MONTHS.index(m.group(2)) + 1, int(day), int(hour), int(minute), int(second))
    except ValueError:
        return None
    size = fields[9]
    if size == "-":
        value = None
    elif re.fullmatch("[0-9]+", size) and int(size) < 2**63:
        value = int(size)
    else:
        return None
    return (log_file, fields[0], ts, fields[6], value)


TIMES = st.sampled_from([
    "[05/Mar/2024:00:10:00", "[29/Feb/2024:23:59:59", "[30/Feb/2024:00:00:00", "[05/MAR/2024:01:00:00",
    "[05/Mar/2024:24:00:00", "[05/Mar/2024:00:60:00", "[5/Mar/2024:00:10:00", "2024-03-05T00:10:00",
    "05/Mar/2024:00:10:00", "[31/Apr/2024:10:00:00", "[01/Jan/1999:00:00:00",
])
BYTES = st.sampled_from(["-", "0", "17", "9223372036854775807", "9223372036854775808", "12x", "", "007"])
URLS = st.sampled_from(["/v/a_1.mp4", "/v/a.MP4", "/p.html?x=1", "/seg.ts", "/ü.mp4"])


@st.composite
def log_lines(draw):
    line = (
        f'{draw(st.sampled_from(["10.0.0.1", "192.0.2.7", "2001:db8::1"]))} - - {draw(TIMES)} +0800] '
        f'"GET {draw(URLS)} HTTP/1.1" 200 {draw(BYTES)} "-" "ua" 0.1 id'
    )
    if draw(st.booleans()):
        cut = draw(st.integers(min_value=0, max_value=len(line)))
        line = line[:cut]
    if draw(st.booleans()):
        at = draw(st.integers(min_value=0, max_value=len(line)))
        line = line[:at] + " " + line[at:]
    return line


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(log_lines(), min_size=1, max_size=30))
def test_log_parse_matches_python(spark, lines):
    df = spark.createDataFrame([("f.log", v) for v in lines], "log_file string, value string")
    got = sorted(tuple(r) for r in weblog.valid_log(weblog.parse_access_log(df)).collect())
    want = sorted(r for r in (python_log_row("f.log", v) for v in lines) if r is not None)
    assert got == want


def python_people(values):
    def integer(x):
        return x if type(x) is int and -(2**63) <= x < 2**63 else None

    rows = []
    for value in values:
        if value.strip() == "":
            continue
        try:
            doc = json.loads(value)
        except ValueError:
            continue
        if isinstance(doc, dict):
            name = doc.get("name")
            rows.append((integer(doc.get("id")), name if isinstance(name, str) else None, integer(doc.get("age"))))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_quarantine_matches_python_json(spark, folder):
    tables = data_dir(folder)
    values = pq.read_table(f"{tables}/people_json.parquet").column("value").to_pylist()

    def malformed(value):
        if value.strip() == "":
            return False
        try:
            return not isinstance(json.loads(value), dict)
        except ValueError:
            return True

    got = sorted(r.value for r in people.people_malformed_lines(spark, tables).collect())
    assert got == sorted(v for v in values if malformed(v))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_parse_matches_python_json(spark, folder):
    tables = data_dir(folder)
    values = pq.read_table(f"{tables}/people_json.parquet").column("value").to_pylist()
    got = sorted((tuple(r) for r in people.people_json_scan(spark, tables).collect()), key=repr)
    assert got == sorted(python_people(values), key=repr)


INT_TEXT = re.compile(r"-?[0-9]+")
DECIMAL_TEXT = re.compile(r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?")


def python_order_line(line: str):
    parts = line.split(",")
    if len(parts) < 6:
        return None
    order, rownum, item, number, price, amount = parts[:6]
    number, price, amount = number.strip(" "), price.strip(" "), amount.strip(" ")
    if not INT_TEXT.fullmatch(rownum) or not -(2**31) <= int(rownum) < 2**31:
        return None
    if not INT_TEXT.fullmatch(number) or not -(2**31) <= int(number) < 2**31:
        return None
    if not DECIMAL_TEXT.fullmatch(price) or not DECIMAL_TEXT.fullmatch(amount):
        return None
    return (order, int(rownum), item, int(number), float(price), float(amount))


NUMBERS = st.sampled_from(["1", "-2", " 3 ", "007", "2147483648", "", "x", "1.5", "+4", "1e3", ".5", "5.", " -0.25", "1,2"])


@st.composite
def order_lines(draw):
    fields = [draw(st.sampled_from(["A1", "B 2", ""])), draw(NUMBERS), "SKU1", draw(NUMBERS), draw(NUMBERS), draw(NUMBERS)]
    fields += draw(st.lists(st.sampled_from(["", "extra"]), max_size=2))
    line = ",".join(fields)
    if draw(st.booleans()):
        line = line[: draw(st.integers(min_value=0, max_value=len(line)))]
    return line


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(order_lines(), min_size=1, max_size=30))
def test_delimited_reader_matches_python(spark, lines):
    from kestrel.sources.delimited import ORDER_LINE_FIELDS, accepted_rows, parse_delimited

    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted((tuple(r) for r in accepted_rows(parse_delimited(df, ORDER_LINE_FIELDS), ORDER_LINE_FIELDS).collect()), key=repr)
    want = sorted((r for r in map(python_order_line, lines) if r is not None), key=repr)
    assert got == want
