"""Wire time parsing and formatting; labels and exact rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from posttone.functions.labels import classify_polarity, div_round_half_away, exact_mean
from posttone.functions.time import format_event_time, parse_event_time

TIME_CASES = [
    ("2024-01-01T00:00:07.179575Z", dt.datetime(2024, 1, 1, 0, 0, 7, 179575)),
    ("2024-01-01T00:00:07Z", dt.datetime(2024, 1, 1, 0, 0, 7)),
    ("2024-01-01T02:00:07.000001+02:00", dt.datetime(2024, 1, 1, 0, 0, 7, 1)),
    ("2024-01-01T00:00:07+00:00Z", dt.datetime(2024, 1, 1, 0, 0, 7)),
    ("2024-01-01T05:00:07-05:00", dt.datetime(2024, 1, 1, 10, 0, 7)),
    ("2024-01-01T00:00:07.123Z", None),
    ("2024-01-01T00:00:07", None),
    ("2024-13-01T00:00:07Z", None),
    ("junk", None),
    ("2024", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", TIME_CASES)
def test_parse_event_time(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    got = df.select(parse_event_time(F.col("s")).alias("ts")).first()["ts"]
    assert got == expected


def test_format_round_trip(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 1, 4, 5, 6),), (dt.datetime(2025, 3, 1, 4, 5, 6, 7),)], "ts timestamp"
    )
    rows = df.select(
        "ts",
        format_event_time(F.col("ts")).alias("f"),
    ).select("ts", "f", parse_event_time(F.col("f")).alias("back")).collect()
    assert [r["f"] for r in rows] == ["2025-03-01T04:05:06.000000Z", "2025-03-01T04:05:06.000007Z"]
    assert all(r["back"] == r["ts"] for r in rows)


def test_classify_thresholds(spark):
    values = [0.1, -0.1, 0.1001, -0.1001, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r["l"] for r in df.select(classify_polarity("p").alias("l")).collect()]
    assert got == ["neutral", "neutral", "positive", "negative", "neutral", "neutral"]


def test_exact_rounding(spark):
    # (sum of 1e-4 units, count) -> mean rounded half away from zero
    cases = [(1, 2, 0.0001), (-1, 2, -0.0001), (3, 2, 0.0002), (-3, 2, -0.0002), (10005, 10, 0.1001), (0, 5, 0.0)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s bigint, n bigint")
    got = [r["m"] for r in df.select(exact_mean(F.col("s"), F.col("n"), 4, 4).alias("m")).collect()]
    assert got == [e for _, _, e in cases]
    big = spark.createDataFrame([(9_000_000_000_000_001, 2)], "s bigint, n bigint")
    assert big.select(div_round_half_away(F.col("s"), F.col("n")).alias("q")).first()["q"] == 4_500_000_000_000_001
