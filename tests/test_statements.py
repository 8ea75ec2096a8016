"""Statement files in both dialects give the same long rows."""

from __future__ import annotations

import datetime

import pytest

from equity_engine.operators import statements as st
from equity_engine.schemas import STATEMENT_LINES

LABELS = (
    ["Sales", "Raw Material Cost", "Change in Inventory", "Power and Fuel", "Other Mfr. Exp", "Employee Cost",
     "Selling and admin", "Other Expenses", "Other Income", "Depreciation", "Interest", "Profit before tax", "Tax",
     "Net profit", "Dividend Amount"]
    + ["Sales", "Expenses", "Other Income", "Depreciation", "Interest", "Profit before tax", "Tax", "Net profit",
       "Operating Profit"]
    + ["Equity Share Capital", "Reserves", "Borrowings", "Other Liabilities", "Total", "Net Block",
       "Capital Work in Progress", "Investments", "Other Assets", "Total", "Receivables", "Inventory", "Cash & Bank",
       "No. of Equity Shares", "New Bonus Shares", "Face value"]
    + ["Cash from Operating Activity", "Cash from Investing Activity", "Cash from Financing Activity", "Net Cash Flow"]
    + ["PRICE:", "Adjusted Equity Shares in Cr"]
)
YEARS = list(range(2016, 2026))


def value(line, period):
    if line == 3:
        return None
    if line == 30 or line == 35:
        return 1000.0 + period
    return round((line * 37 + period * 11) * 10.25 - 400, 2)


def plain(path, ts):
    rows = [(path, ts, 1, "Report Date", [f"{y}-03-31 00:00:00" for y in YEARS])]
    for i, label in enumerate(LABELS):
        n = i + 2
        rows.append((path, ts, n, label, ["" if value(n, p) is None else f"{value(n, p)}" for p in range(1, 11)]))
    return rows


def formatted(path, ts):
    rows = [(path, ts, 1, "Report Date", [f"Mar-{y % 100:02d}" for y in YEARS])]
    for i, label in enumerate(LABELS):
        n = i + 2
        cells = []
        for p in range(1, 11):
            v = value(n, p)
            cells.append("" if v is None else f" {v:,.2f} ")
        rows.append((path, ts, n, f"  {label}  ", cells))
    rows.append((path, ts, 48, "", [""] * 10))
    return rows


T1 = datetime.datetime(2026, 1, 1)
T2 = datetime.datetime(2026, 6, 1)


@pytest.fixture
def lines(spark):
    rows = plain("file:/landing/statements/Acme%20%26%20Co.csv", T1)
    rows += formatted("file:/landing/statements/resend/Acme%20%26%20Co.csv", T2)
    rows += plain("file:/landing/statements/%C3%98sterby.csv", T1)
    return spark.createDataFrame(rows, STATEMENT_LINES)


def test_dialects_give_identical_rows(lines):
    long_rows = st.statements_long(st.scan_statements(lines))
    a = long_rows.filter("file_path LIKE '%/statements/Acme%'").drop("file_path")
    b = long_rows.filter("file_path LIKE '%/resend/%'").drop("file_path")
    assert a.count() == 460 and sorted(a.collect()) == sorted(b.collect())
    row = a.filter("line_no = 2 AND period_no = 1").first()
    assert row.period_end == datetime.date(2016, 3, 31) and row.section == "annual_pl" and row.item == "Sales"
    assert a.filter("section = 'quarterly_pl' AND period_end IS NOT NULL").count() == 0
    assert a.filter("line_no = 3 AND value IS NULL").count() == 10


def test_load_keeps_latest_and_checks(lines):
    loaded = st.load_statements(lines)
    assert {r.company for r in loaded.select("company").distinct().collect()} == {"Acme & Co", "Østerby"}
    assert loaded.count() == 920
    bal = st.balance_check(loaded).collect()
    assert all(r.balanced for r in bal) and len(bal) == 20
    dia = st.dialect_check(st.scan_statements(lines)).collect()
    assert [(r.company, r.files, r.dialects, r.cells_compared, r.cells_differing) for r in dia] == [("Acme & Co", 2, 2, 460, 0)]
    dup = {(r.company, r.group_size, r.group_first) for r in st.copied_figures(loaded).collect()}
    assert dup == {("Acme & Co", 2, "Acme & Co"), ("Østerby", 2, "Acme & Co")}
    series = st.item_series(loaded).orderBy("period_end").first()
    assert float(series.margin) == pytest.approx(value(15, 1) / value(2, 1))


def test_statement_files_keep_quotes_line_breaks_and_line_numbers(spark, tmp_dir):
    from equity_engine.sources.statement_csv import read_statement_files

    # A made-up file: a quoted number, a line break and quotes inside fields, an empty line and a trailer.
    with open(f"{tmp_dir}/A%26B+C.csv", "w", newline="") as file:
        file.write('Report Date,Mar-16,,,,,,,,,\r\n Sales ," 1,234.50 ","a\nb","say ""hi""",,,,,,,\n\n,,,,,,,,,,\n')
    rows = read_statement_files(spark, tmp_dir).orderBy("line_no").collect()
    assert [(r.line_no, r.label) for r in rows] == [(1, "Report Date"), (2, " Sales "), (4, "")]
    assert rows[1].cells == [" 1,234.50 ", "a\nb", 'say "hi"', *[""] * 7]
    assert st.scan_statements(read_statement_files(spark, tmp_dir)).first().company == "A&B+C"
