"""Stored tables: overwrite, read back, and a missing path."""

from __future__ import annotations

import datetime
import os

import pytest

from equity_engine.schemas import FEATURES
from equity_engine.sources.tables import read_table, write_table


def test_missing_path(spark, tmp_dir):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_table(spark, f"{tmp_dir}/nowhere", FEATURES, missing="error")
    empty = read_table(spark, f"{tmp_dir}/nowhere", FEATURES, missing="empty")
    assert empty.count() == 0 and empty.schema == FEATURES
    os.makedirs(f"{tmp_dir}/hollow")
    assert read_table(spark, f"{tmp_dir}/hollow", FEATURES, missing="empty").count() == 0


def test_overwrite_leaves_nothing_behind(spark, tmp_dir):
    row = ("A", datetime.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 5, 0.0, None, 1, 0.0, None, None)
    path = f"{tmp_dir}/features"
    write_table(spark.createDataFrame([row] * 3, FEATURES), path, num_files=2, sort_by=["ticker", "date"])
    write_table(spark.createDataFrame([row], FEATURES), path)
    back = read_table(spark, path, FEATURES)
    assert back.count() == 1 and back.schema == FEATURES


def test_daily_merge_equals_ingest_and_reruns_change_nothing(spark, tmp_dir):
    from equity_engine.operators.quotes import BAR_COLUMNS, ingest_bars
    from equity_engine.plans.tables import merge_quote_deliveries
    from equity_engine.schemas import QUOTE_LINES

    header = "Price,Close,High,Low,Open,Volume,20_SMA,50_SMA"

    def delivery(path, ts, closes):
        return [(path, ts, i + 2, header, f"2024-01-{i + 1:02d}", c, "20", "1", "10", "5", None, None, None)
                for i, c in enumerate(closes)]

    # Made-up deliveries over three arrival days: a restated close, a late file
    # holding an older delivery, a second ticker and an unparsable close.
    rows = (
        delivery("file:/f/2024-02-01/A_technicals.csv", datetime.datetime(2024, 2, 1, 9), ["10", "11", "12"])
        + delivery("file:/f/2024-02-02/A_technicals.csv", datetime.datetime(2024, 2, 2, 9), ["10", "11.5", "12", "13"])
        + delivery("file:/f/2024-01-20/A_technicals.csv", datetime.datetime(2024, 1, 20, 9), ["9", "9"])
        + delivery("file:/f/2024-02-02/B_technicals.csv", datetime.datetime(2024, 2, 2, 18), ["1", "nan"])
    )
    lines = spark.createDataFrame(rows, QUOTE_LINES)
    lines.write.parquet(f"{tmp_dir}/landing/quote_lines.parquet")
    store = f"{tmp_dir}/store"
    merged = merge_quote_deliveries(spark, f"{tmp_dir}/landing", store)
    got = sorted(merged.select(*BAR_COLUMNS).collect())
    assert got == sorted(ingest_bars(lines).select(*BAR_COLUMNS).collect())
    a2 = merged.filter("ticker = 'A' AND date = '2024-01-02'").first()
    assert a2.close == 11.5 and a2.versions == 3
    assert a2.first_seen == datetime.datetime(2024, 1, 20, 9) and a2.updated_at == datetime.datetime(2024, 2, 2, 9)
    days = sorted(n for n in os.listdir(store) if n.startswith("batch_id="))
    assert days == ["batch_id=000020240120", "batch_id=000020240201", "batch_id=000020240202"]
    assert all(os.path.exists(f"{store}/{d}/_SUCCESS") for d in days)

    first_run = sorted(merged.collect())
    again = merge_quote_deliveries(spark, f"{tmp_dir}/landing", store)
    assert sorted(again.collect()) == first_run

    # A new day and an older one: only their change sets are written.
    before = {d: os.stat(f"{store}/{d}").st_mtime_ns for d in days}
    more = (
        delivery("file:/f/2024-02-03/A_technicals.csv", datetime.datetime(2024, 2, 3, 9), ["10", "11.75"])
        + delivery("file:/f/2024-01-10/C_technicals.csv", datetime.datetime(2024, 1, 10, 9), ["7"])
    )
    spark.createDataFrame(more, QUOTE_LINES).write.mode("append").parquet(f"{tmp_dir}/landing/quote_lines.parquet")
    grown = merge_quote_deliveries(spark, f"{tmp_dir}/landing", store)
    assert sorted(grown.select(*BAR_COLUMNS).collect()) == sorted(
        ingest_bars(spark.createDataFrame(rows + more, QUOTE_LINES)).select(*BAR_COLUMNS).collect()
    )
    assert {d: os.stat(f"{store}/{d}").st_mtime_ns for d in days} == before
    assert len([n for n in os.listdir(store) if n.startswith("batch_id=")]) == 5


def test_features_from_csv_files_equal_those_from_the_landing_table(spark, tmp_dir):
    from equity_engine.operators.features import build_features
    from equity_engine.operators.quotes import ingest_bars
    from equity_engine.plans.features import build_features_from_csv
    from equity_engine.sources.price_csv import read_price_files

    os.makedirs(f"{tmp_dir}/csv/feed")
    with open(f"{tmp_dir}/csv/feed/AB&C_technicals.csv", "w") as file:
        file.write("Price,Close,High,Low,Open,Volume,20_SMA,50_SMA\nTicker,AB&C.XS,,,,,,\nDate,,,,,,,\n")
        file.write("2024-01-02,11,12,10,10,5,,\n2024-01-01,10,11,9,10,5,,\n2024-01-03,9,12,8,10,5,,7\n")
    with open(f"{tmp_dir}/csv/D_technicals.csv", "w") as file:
        file.write("Date,Open,Close,High,Low,Volume\n2024-01-01,10,1,11,9,5\n2024-01-02,10,2,11,9,5\n")
    lines = read_price_files(spark, f"{tmp_dir}/csv")
    got = sorted(build_features_from_csv(spark, f"{tmp_dir}/csv").collect())
    assert got == sorted(build_features(ingest_bars(lines)).collect())
    assert [(r.ticker, r.date.day, r.close, r.target) for r in got] == [("AB&C", 1, 10.0, 1), ("AB&C", 2, 11.0, 0), ("D", 1, 1.0, 1)]


def test_a_day_that_returns_to_earlier_lines_is_merged_again(spark, tmp_dir):
    from equity_engine.plans.tables import merge_quote_deliveries
    from equity_engine.schemas import QUOTE_LINES

    # Made-up lines: one day is delivered with ticker A, then with A and B, then with A again.
    day, header = datetime.datetime(2024, 2, 1, 9), "Price,Close,High,Low,Open,Volume,20_SMA,50_SMA"
    lines = {t: (f"file:/f/{t}_technicals.csv", day, 2, header, "2024-01-01", "10", "20", "1", "10", "5", None, None, None) for t in "AB"}
    for sent in ("A", "AB", "A", "AB"):
        write_table(spark.createDataFrame([lines[t] for t in sent], QUOTE_LINES), f"{tmp_dir}/landing/quote_lines.parquet")
        merged = merge_quote_deliveries(spark, f"{tmp_dir}/landing", f"{tmp_dir}/store")
        assert sorted(r.ticker for r in merged.collect()) == list(sent)


def test_price_files_are_read_by_their_headers(spark, tmp_dir):
    from equity_engine.sources.price_csv import read_price_files

    plain = "Price,Close,High,Low,Open,Volume,20_SMA,50_SMA,200_SMA\n2024-01-01,10,11,9,8,5,,2,3\n"
    # An encoded name; the date last, a column the jobs don't know, and quoted fields.
    other = 'Close,"Note, free",200_SMA,High,Low,Open,Volume,50_SMA,20_SMA,Date\r\n10,"a ""b"", c",3,11,9,8,"5",2,,2024-01-01\r\n'
    for name, text in (("AB&CD+E", plain), ("AB%26CD%2BE", other)):
        os.makedirs(f"{tmp_dir}/{name}")
        with open(f"{tmp_dir}/{name}/{name}_technicals.csv", "w", newline="") as file:
            file.write(text)
    rows = read_price_files(spark, tmp_dir).collect()
    assert len(rows) == 2 and rows[0][4:] == rows[1][4:] == ("2024-01-01", "10", "11", "9", "8", "5", None, "2", "3")

    from equity_engine.functions import ticker_from_path

    assert {r[0] for r in read_price_files(spark, tmp_dir).select(ticker_from_path("file_path")).collect()} == {"AB&CD+E"}


def test_dashboard_from_saved_tables(spark, tmp_dir):
    from equity_engine.plans.dashboard import dashboard_from_saved_tables, overview_from_saved_table
    from equity_engine.schemas import PREDICTIONS

    row = (datetime.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 5, 0.0, None, 1, 0.0, None, None)
    write_table(spark.createDataFrame([(t, *row) for t in "ABCDEFG"], FEATURES), f"{tmp_dir}/features")
    shown = dashboard_from_saved_tables(spark, f"{tmp_dir}/features", f"{tmp_dir}/none", ["B"])
    assert [(r.ticker, r.prediction) for r in shown.collect()] == [("B", None)]
    plan = shown._jdf.queryExecution().toString()
    assert "PushedFilters: [In(ticker, [B])]" in plan or "EqualTo(ticker,B)" in plan
    assert "Window" not in plan
    assert dashboard_from_saved_tables(spark, f"{tmp_dir}/features", f"{tmp_dir}/none").count() == 5
    assert PREDICTIONS.fieldNames()[:2] == ["ticker", "date"]
    figures = [tuple(overview_from_saved_table(spark, f"{tmp_dir}/features", chosen).first()) for chosen in (None, [], ["B", "X"])]
    assert figures == [(5, 5, 0.0), (7, 7, 0.0), (1, 1, 0.0)]
    assert tuple(overview_from_saved_table(spark, f"{tmp_dir}/none").first()) == (0, 0, None)
