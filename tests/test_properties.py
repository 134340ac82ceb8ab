"""Properties over generated inputs: Spark results equal plain-Python rules and do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import quality, text, weblog

# Lines built from a small alphabet that reaches every tokenizer case:
# spaces, tabs, digits, minus and plus signs, letters and an accented letter.
LINES = st.lists(st.text(alphabet=" \t-+0123456789aAé.", max_size=12), min_size=1, max_size=12)

SETTINGS = settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_tokens(line: str) -> list[str]:
    kept = line.rstrip(" ")
    if kept == "" and line != "":
        return []
    return kept.split(" ")


def python_integer(token: str):
    body = token[1:] if token.startswith("-") else token
    if body and all("0" <= c <= "9" for c in body):
        value = int(token)
        if -(2**63) <= value < 2**63:
            return value
    return None


def frame(spark, lines):
    rows = [(i, dt.datetime(2024, 3, 4), v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, received_at timestamp, value string")


@SETTINGS
@given(lines=LINES)
def test_word_counts_follow_the_split_rule(spark, lines):
    want = Counter(t for line in lines for t in python_tokens(line))
    got = {r.word: r.word_count for r in text.word_count(frame(spark, lines)).collect()}
    assert got == dict(want)


@SETTINGS
@given(lines=LINES)
def test_valid_and_rejected_tokens_add_up(spark, lines):
    tokens = [t for line in lines for t in python_tokens(line)]
    summary = quality.token_validation_summary(frame(spark, lines)).first()
    valid = [python_integer(t) for t in tokens if python_integer(t) is not None]
    assert summary.tokens == len(tokens)
    assert summary.valid_tokens == len(valid)
    assert summary.valid_tokens + summary.rejected_tokens == summary.tokens
    assert int(summary.total) == sum(valid)


@SETTINGS
@given(lines=LINES, parts=st.integers(min_value=1, max_value=7))
def test_partitioning_never_changes_results(spark, lines, parts):
    df = frame(spark, lines)
    spread = df.repartition(parts)
    assert sorted(text.word_count(df).collect()) == sorted(text.word_count(spread).collect())
    assert sorted(quality.rejected_tokens(df).collect()) == sorted(quality.rejected_tokens(spread).collect())


def test_log_reports_do_not_depend_on_partitioning(spark):
    rows = [
        ("f", f'10.0.0.{i % 7} - - [0{1 + i % 5}/Mar/2024:{i % 24:02d}:00:00 +0800] "GET /v/{i % 3}.mp4 HTTP/1.1" 200 {i} "-" "a" 0.1 x')
        for i in range(200)
    ]
    df = spark.createDataFrame(rows, "log_file string, value string")
    for parts in (1, 3, 8):
        log = weblog.valid_log(weblog.parse_access_log(df.repartition(parts)))
        assert sorted(weblog.hourly_traffic(log).collect()) == sorted(
            weblog.hourly_traffic(weblog.valid_log(weblog.parse_access_log(df))).collect()
        )
        assert sorted(weblog.video_unique_ips(log).collect()) == [("/v/0.mp4", 7), ("/v/1.mp4", 7), ("/v/2.mp4", 7)]
