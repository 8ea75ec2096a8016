"""Scalar functions: ticker names, dates, numbers and risk figures."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from equity_engine.functions import (
    bullish_flag,
    direction_label,
    file_name_from_path,
    parse_bar_date,
    parse_double,
    parse_long,
    risk_score,
    ticker_from_path,
    volatility,
)


def test_ticker_from_path(spark):
    paths = [
        "file:/landing/feed1/2025-01-01/AAA_technicals.csv",
        "file:/landing/feed1/2025-01-01/AB%26CD_technicals.csv",
        "file:/landing/feed1/2025-01-01/UB%20IHA_technicals.csv",
        "file:/landing/feed1/2025-01-01/CYC%2BJA_technicals.csv",
        "file:/landing/feed1/2025-01-01/X+Y_technicals.csv",
        "C:\\data\\WIN_technicals.csv",
        "file:/landing/feed1/ABCDE.csv",
        "file:/landing/feed1/ABCDE_technicals%20(1).csv",
        "file:/landing/feed1/_technicals.csv",
        "file:/landing/feed1/abc_Technicals.csv",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select(file_name_from_path("p").alias("n"), ticker_from_path("p").alias("t")).collect()
    assert [r.t for r in got] == ["AAA", "AB&CD", "UB IHA", "CYC+JA", "X+Y", "WIN", None, None, None, None]
    assert got[7].n == "ABCDE_technicals (1).csv"


def test_parse_bar_date(spark):
    vals = ["2024-01-05", " 2024-01-08 ", "Ticker", "Date", None, "", "2024-02-30", "2024-1-5", "24-01-05", "2024-01-05x"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.d for r in df.select(parse_bar_date("v").alias("d")).collect()]
    assert got == [datetime.date(2024, 1, 5), datetime.date(2024, 1, 8)] + [None] * 8


def test_parse_numbers_never_give_nan(spark):
    vals = ["2640.800048828125", "nan", "NaN", "", None, "abc", "2735.0", "AAA.XS"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.x for r in df.select(parse_double("v").alias("x")).collect()]
    assert got == [2640.800048828125, None, None, None, None, None, 2735.0, None]
    longs = spark.createDataFrame([("1000",), ("0",), ("x",), (None,), ("12.5",)], "v string")
    assert [r.x for r in longs.select(parse_long("v").alias("x")).collect()] == [1000, 0, None, None, None]


def test_volatility_and_risk(spark):
    rows = [(104.0, 99.0, 100.0), (103.0, 103.0, 103.0), (10.0, 5.0, 0.0), (None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "h double, l double, o double")
    got = df.select(volatility("h", "l", "o").alias("v")).select("v", risk_score("v").alias("r")).collect()
    assert abs(got[0].v - 0.05) < 1e-12 and abs(got[0].r - 5.0) < 1e-9
    assert got[1].v == 0.0 and got[1].r == 0.0
    assert got[2].v is None and got[3].v is None and got[2].r is None


def test_labels(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (None, 1.0)], "a double, b double")
    got = df.select(direction_label("a", "b").alias("t"), bullish_flag("a", "b").alias("f")).collect()
    assert [r.t for r in got] == [1, 0, 0, None]
    assert [r.f for r in got] == [0, 0, 1, None]
    assert df.select(F.lit(1)).count() == 4


def test_numbers_are_parsed_once(spark):
    parsed = spark.range(1).select(F.col("id").cast("string").alias("c")).select(parse_double("c").alias("n"))
    assert parsed._jdf.queryExecution().analyzed().toString().count("try_cast(") == 1
