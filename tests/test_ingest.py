"""Price lines to bars: the winning rule, quarantine reasons and feed checks."""

from __future__ import annotations

import datetime

from equity_engine.operators import quotes as q
from equity_engine.schemas import QUOTE_LINES

H = "Price,Close,High,Low,Open,Volume,20_SMA,50_SMA"


def line(path, ts, no, price, close="10", high="11", low="9", open_="10", vol="5", header=H):
    return (path, ts, no, header, price, close, high, low, open_, vol, None, None, None)


T1 = datetime.datetime(2025, 1, 1, 8)
T2 = datetime.datetime(2025, 2, 1, 8)


def test_latest_delivery_wins(spark):
    rows = [
        line("file:/a/AAA_technicals.csv", T1, 2, "2024-01-02", close="10"),
        line("file:/b/AAA_technicals.csv", T2, 2, "2024-01-02", close="11"),
        line("file:/c/AAA_technicals.csv", T2, 5, "2024-01-02", close="12"),
        line("file:/c/AAA_technicals.csv", T2, 9, "2024-01-02", close="13"),
        line("file:/a/AAA_technicals.csv", T1, 3, "2024-01-03", close="20"),
        line("file:/z/AAA.csv", T2, 2, "2024-01-03", close="99"),
    ]
    bars = q.ingest_bars(spark.createDataFrame(rows, QUOTE_LINES)).orderBy("date").collect()
    assert [(str(b.date), b.close, b.source_file, b.source_line) for b in bars] == [
        ("2024-01-02", 13.0, "file:/c/AAA_technicals.csv", 9),
        ("2024-01-03", 20.0, "file:/a/AAA_technicals.csv", 3),
    ]


def test_late_batch_does_not_override(spark):
    rows = [line("file:/new/X_technicals.csv", T2, 2, "2024-01-02", close="2"),
            line("file:/old/X_technicals.csv", T1, 2, "2024-01-02", close="1")]
    bars = q.ingest_bars(spark.createDataFrame(rows[::-1], QUOTE_LINES)).collect()
    assert bars[0].close == 2.0


def test_quarantine_reasons_in_order(spark):
    p = "file:/a/Q_technicals.csv"
    rows = [
        line(p, T1, 2, "Ticker"),
        line(p, T1, 3, "Date", None, None, None, None, None),
        line("file:/a/junk.csv", T1, 2, "2024-01-02"),
        line(p, T1, 4, "2024-13-01"),
        line(p, T1, 5, "2024-01-03", close="nan"),
        line(p, T1, 6, "2024-01-04", open_="0.0"),
        line(p, T1, 7, "2024-01-05", high="8"),
        line(p, T1, 8, "2024-01-08", close="12"),
        line(p, T1, 9, "2024-01-09"),
        (p, T1, 10, H, None, None, None, None, None, None, None, None, None),
    ]
    got = {(r.line_no, r.reason) for r in q.quarantine_lines(spark.createDataFrame(rows, QUOTE_LINES)).collect()}
    assert got == {(2, "no_ticker"), (4, "bad_date"), (5, "no_close"), (6, "bad_open"), (7, "bad_range"), (8, "bad_range")}


def test_file_checks(spark):
    rows = [
        line("file:/a/A_technicals.csv", T1, 2, "Ticker"),
        line("file:/a/A_technicals.csv", T1, 3, "2024-01-02"),
        line("file:/a/A_technicals.csv", T1, 4, "2024-01-02", close="10"),
        line("file:/a/A_technicals.csv", T1, 5, "2024-01-03"),
        line("file:/a/B_technicals.csv", T2, 2, "2024-01-02", header="Date,Close,High,Low,Open,Volume,20_SMA,50_SMA"),
        line("file:/a/B_technicals.csv", T2, 3, "2024-01-02", close="11", header="Date,Close,High,Low,Open,Volume,20_SMA,50_SMA"),
    ]
    df = spark.createDataFrame(rows, QUOTE_LINES)
    heads = {r.file_path: r for r in q.file_headers(df).collect()}
    assert heads["file:/a/A_technicals.csv"].has_metadata and heads["file:/a/A_technicals.csv"].data_lines == 3
    assert heads["file:/a/B_technicals.csv"].first_field == "Date" and heads["file:/a/B_technicals.csv"].known
    dups = {(r.file_path, r.identical) for r in q.duplicate_bar_dates(df).collect()}
    assert dups == {("file:/a/A_technicals.csv", True), ("file:/a/B_technicals.csv", False)}
    late = q.late_files(df).collect()
    assert sorted((r.ticker, r.days_late) for r in late) == [("A", 364), ("B", 396)]
    revs = q.bar_revisions(q.typed_lines(df)).collect()
    assert [(r.ticker, r.n_values, r.n_lines, r.first_close, r.latest_close) for r in revs] == [("B", 2, 2, 10.0, 11.0)]
    share = {r.ticker: r for r in q.ticker_line_share(q.typed_lines(df)).collect()}
    assert share["A"].lines == 3 and share["A"].bars == 2 and abs(share["A"].share + share["B"].share - 1) < 1e-12


def test_file_headers_never_sort_the_lines(spark):
    df = spark.createDataFrame([line("file:/a/AAA_technicals.csv", T1, 2, "2024-01-02")], QUOTE_LINES)
    plan = q.file_headers(df)._jdf.queryExecution().executedPlan().toString()
    assert [word for word in plan.replace("(", " ").split() if word.endswith("Aggregate")][-1] == "HashAggregate"
