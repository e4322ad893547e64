"""Scalar edge cases: first elements, optional fields, durations, play times,
release dates, progress rounding and percent-encoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore.functions import scalar


def test_release_dates(spark):
    rows = [("2020-05-17",), ("1999",), ("1987-03",), ("0000",), ("2021-02-30",), ("12345",),
            (None,), ("0000-01-01",), ("2020-02-29",), ("2019-02-29",), ("1999-13",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(scalar.parse_release_date(F.col("s"))).collect()]
    assert got == [dt.date(2020, 5, 17), dt.date(1999, 1, 1), dt.date(1987, 3, 1), None, None, None,
                   None, None, dt.date(2020, 2, 29), None, None]


def test_played_at_and_buckets(spark):
    df = spark.createDataFrame([("2024-01-01T23:59:59.999Z",), ("2026-11-03T18:22:05Z",),
                                ("2026-11-03T18:22:05.123456Z",), ("not a time",)], "s string")
    ts = scalar.parse_played_at(F.col("s"))
    minute, hour, day = scalar.time_buckets(ts)
    got = df.select(ts, minute, hour, day).collect()
    assert got[0] == (dt.datetime(2024, 1, 1, 23, 59, 59, 999000), dt.datetime(2024, 1, 1, 23, 59),
                      dt.datetime(2024, 1, 1, 23, 0), dt.date(2024, 1, 1))
    assert got[1][0] == dt.datetime(2026, 11, 3, 18, 22, 5)
    assert got[2][0] == dt.datetime(2026, 11, 3, 18, 22, 5, 123000)
    assert got[3] == (None, None, None, None)


def test_duration_minutes(spark):
    df = spark.createDataFrame([(210000,), (0,), (None,)], "ms long")
    assert [r[0] for r in df.select(scalar.duration_minutes(F.col("ms"))).collect()] == [3.5, 0.0, None]


def test_first_element_of_empty_and_null_arrays(spark):
    df = spark.createDataFrame([([{"url": "a"}, {"url": "b"}],), ([],), (None,)],
                               "imgs array<struct<url:string>>")
    assert [r[0] for r in df.select(scalar.first_element("imgs", "url")).collect()] == ["a", None, None]


def test_progress_percent_matches_python_round(spark):
    cases = [(p, d) for d in (200000, 185885, 3) for p in range(0, d + 1, max(1, d // 997))]
    cases += [(100, 200000), (300, 200000), (None, 1000), (5, 0), (5, None)]
    df = spark.createDataFrame(cases, "p long, d long")
    got = [r[0] for r in df.select(scalar.progress_percent(F.col("p"), F.col("d"))).collect()]
    want = [None if p is None or not d else round(p / d * 100, 1) for p, d in cases]
    assert got == want
    assert got[-5:-3] == [0.1, 0.1]


def test_percent_encode(spark):
    # Names made up for the test.
    df = spark.createDataFrame([("AC/DC & B*~é +",), ("Sigur Rós",), ("a_b.c-d",)], "s string")
    got = [r[0] for r in df.select(scalar.percent_encode(F.col("s"))).collect()]
    assert got == ["AC/DC%20%26%20B%2A~%C3%A9%20%2B", "Sigur%20R%C3%B3s", "a_b.c-d"]
