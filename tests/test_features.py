"""Bars to features, on small hand-made price series."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from equity_engine.operators import features as f
from equity_engine.operators.quotes import ingest_bars
from equity_engine.schemas import QUOTE_LINES

HEADER = "Price,Close,High,Low,Open,Volume,20_SMA,50_SMA"
TS = datetime.datetime(2024, 2, 1, 9, 0)


def lines_of(path, rows, header=HEADER, ts=TS, metadata=True):
    out = []
    n = 2
    if metadata:
        out.append((path, ts, 2, header, "Ticker", "AAA.XS", "AAA.XS", "AAA.XS", "AAA.XS", "AAA.XS", None, None, None))
        out.append((path, ts, 3, header, "Date", None, None, None, None, None, None, None, None))
        n = 4
    for i, r in enumerate(rows):
        r = list(r) + [None] * (9 - len(r))
        out.append((path, ts, n + i, header, *r))
    return out


GOLDEN = [
    ("2024-01-01", "101.0", "104.0", "99.0", "100.0", "1000", None, None),
    ("2024-01-02", "103.0", "105.0", "100.0", "100.0", "1200", None, None),
    ("2024-01-03", "103.0", "103.0", "103.0", "103.0", "0", "102.5", "101.0"),
    ("2024-01-05", "98.0", "104.0", "96.0", "100.0", "900", "102.0", "100.5"),
    ("2024-01-08", "99.0", "100.0", "97.0", "98.0", "800", "101.5", "100.0"),
]


@pytest.fixture
def golden(spark):
    return spark.createDataFrame(lines_of("file:/x/AAA_technicals.csv", GOLDEN), QUOTE_LINES)


def test_golden_reference_mode(golden):
    got = f.build_features(ingest_bars(golden), missing_sma="zero").orderBy("date").collect()
    assert [str(r.date) for r in got] == ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05"]
    assert [r.target for r in got] == [1, 0, 0, 1]
    assert [round(r.volatility, 12) for r in got] == [0.05, 0.05, 0.0, 0.08]
    assert [round(r.risk_score, 9) for r in got] == [5.0, 5.0, 0.0, 8.0]
    assert [r.bullish_ma for r in got] == [None, None, 1, 1]
    assert all(r.sma_200 == 0.0 for r in got)


def test_golden_computed_average(golden):
    got = f.build_features(ingest_bars(golden)).orderBy("date").collect()
    assert [r.bullish_ma for r in got] == [None] * 4
    assert all(r.sma_200 is None for r in got)


def test_null_close_drops_it_and_the_bar_before(spark):
    rows = [
        ("2024-01-01", "10", "11", "9", "10", "5"),
        ("2024-01-02", "11", "12", "10", "10", "5"),
        ("2024-01-03", "nan", "12", "10", "10", "5"),
        ("2024-01-04", "12", "13", "11", "12", "5"),
        ("2024-01-05", "13", "14", "12", "12", "5"),
    ]
    df = spark.createDataFrame(lines_of("file:/x/B_technicals.csv", rows), QUOTE_LINES)
    got = [str(r.date) for r in f.build_features(ingest_bars(df)).orderBy("date").collect()]
    assert got == ["2024-01-01", "2024-01-04"]


def test_zero_open_and_single_bar(spark):
    rows = [("2024-01-01", "10", "11", "9", "0.0", "5"), ("2024-01-02", "11", "12", "10", "10", "5")]
    one = [("2024-01-01", "10", "11", "9", "10", "5")]
    df = spark.createDataFrame(
        lines_of("file:/x/Z_technicals.csv", rows) + lines_of("file:/x/ONE_technicals.csv", one), QUOTE_LINES
    )
    assert f.build_features(ingest_bars(df)).count() == 0


def test_out_of_order_lines_and_200_column(spark):
    header = HEADER + ",200_SMA"
    rows = [
        ("2024-01-03", "12", "13", "11", "12", "5", None, "10", "11"),
        ("2024-01-01", "10", "11", "9", "10", "5", None, "10", "9"),
        ("2024-01-02", "11", "12", "10", "10", "5", None, "10", None),
    ]
    df = spark.createDataFrame(lines_of("file:/x/C_technicals.csv", rows, header=header), QUOTE_LINES)
    got = f.build_features(ingest_bars(df)).orderBy("date").collect()
    assert [r.target for r in got] == [1, 1]
    assert [r.sma_200 for r in got] == [9.0, None]
    assert [r.bullish_ma for r in got] == [1, None]


def test_moving_average_counts_bars_and_nulls(spark):
    closes = ["1", "2", "3", None, "5", "6", "7"]
    rows = [(f"2024-01-{i + 1:02d}", c, "9", "0", "1", "1") for i, c in enumerate(closes)]
    df = spark.createDataFrame(lines_of("file:/x/M_technicals.csv", rows), QUOTE_LINES)
    got = f.moving_average(ingest_bars(df), (3,)).orderBy("date").collect()
    assert [r.ma_3 for r in got] == [None, None, 2.0, None, None, None, 6.0]


def test_moving_average_after_leading_nulls_and_an_infinite_close(spark):
    closes = [None, "2", "3", "4", "Infinity", "6", "7", "8"]
    rows = [(f"2024-01-{i + 1:02d}", c, "9", "0", "1", "1") for i, c in enumerate(closes)]
    df = spark.createDataFrame(lines_of("file:/x/N_technicals.csv", rows), QUOTE_LINES)
    got = [r.ma_3 for r in f.moving_average(ingest_bars(df), (3,)).orderBy("date").collect()]
    assert got[:4] == [None, None, None, 3.0]
    assert got[4:7] == [float("inf")] * 3
    assert got[7] == 7.0


def test_labels_do_not_depend_on_partitioning(spark, golden):
    a = f.build_features(ingest_bars(golden)).orderBy("ticker", "date").collect()
    b = f.build_features(ingest_bars(golden.repartition(7))).orderBy("ticker", "date").collect()
    assert a == b


def test_crossings(spark):
    df = spark.createDataFrame(
        [("T", datetime.date(2024, 1, d), v) for d, v in [(1, None), (2, 0), (3, 1), (4, 1), (5, None), (6, 0), (7, 1)]],
        "ticker string, date date, bullish_ma int",
    )
    got = f.bullish_crossings(df).orderBy("date").collect()
    assert [(r.date.day, r.direction) for r in got] == [(3, "up"), (7, "up")]
    assert df.filter(F.col("bullish_ma").isNull()).count() == 2


def test_return_volatility_over_a_short_window(spark):
    rows = [("R", datetime.date(2024, 1, d), c) for d, c in [(1, 100.0), (2, 110.0), (3, 99.0), (4, None), (5, 50.0), (6, 55.0), (7, 60.5)]]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = f.return_volatility(bars, n=2, periods_per_year=4).orderBy("date").collect()
    returns = [r.daily_return for r in got]
    assert returns[0] is None and abs(returns[1] - 0.1) < 1e-12 and abs(returns[2] + 0.1) < 1e-12
    assert returns[3] is None and returns[4] is None and abs(returns[5] - 0.1) < 1e-12
    vols = [r.return_volatility for r in got]
    assert vols[:2] == [None, None] and abs(vols[2] - 0.02 ** 0.5) < 1e-12
    assert vols[3:6] == [None, None, None] and abs(vols[6]) < 1e-12
    assert abs(got[2].annualized_volatility - 2 * 0.02 ** 0.5) < 1e-12


def test_a_huge_close_leaves_later_means_alone(spark):
    closes = ["1e17", "14", "15", "16", "17", "18"]
    rows = [(f"2024-01-{i + 1:02d}", c, "9", "0", "1", "1") for i, c in enumerate(closes)]
    df = spark.createDataFrame(lines_of("file:/x/H_technicals.csv", rows), QUOTE_LINES)
    got = [r.ma_3 for r in f.moving_average(ingest_bars(df), (3,)).orderBy("date").collect()]
    assert got[3:] == [15.0, 16.0, 17.0]


def test_a_volatility_that_is_not_finite_is_null(spark):
    rows = [("2024-01-01", "10", "Infinity", "9", "10", "5"), ("2024-01-02", "10", "Infinity", "Infinity", "10", "5")]
    df = spark.createDataFrame(lines_of("file:/x/V_technicals.csv", rows), QUOTE_LINES)
    assert [r.volatility for r in f.bar_risk(ingest_bars(df)).collect()] == [None, None]
