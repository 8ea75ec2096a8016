"""Financial-statement files: scan, wide-to-long, and consistency checks.

A statement file is wide: line 1 holds ten period ends and lines 2-47 hold 46
items in a fixed order, one cell per period. Labels repeat ('Sales', 'Total'),
so an item is identified by its line number. Two dialects exist (plain
'2016-03-31 00:00:00' periods and bare numbers; formatted 'Mar-16' periods,
padded labels and '1,234.50' numbers); both give the same long rows.

Scale notes: a file's header cells reach its item lines through a window
partitioned by file (48 lines at most), never through a join, and the latest
delivery of a company is chosen by a window partitioned by company; both
windows share one exchange on the company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equity_engine.functions import file_name_from_path, strip_ws

PERIODS = 10

# Item line ranges of the five sections, in file order.
SECTIONS = [
    (2, 16, "annual_pl"),
    (17, 25, "quarterly_pl"),
    (26, 41, "balance_sheet"),
    (42, 45, "cash_flow"),
    (46, 47, "market"),
]

# Month abbreviations of the formatted dialect's period cells ('Mar-16').
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

PLAIN_PERIOD = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
FORMATTED_PERIOD = r"^([A-Za-z]{3})-(\d{2})$"

# Lines used by the checks, chosen by number because labels repeat.
SALES_LINE, NET_PROFIT_LINE = 2, 15
LIABILITIES_TOTAL_LINE, ASSETS_TOTAL_LINE = 30, 35


def scan_statements(lines: DataFrame) -> DataFrame:
    """Statement lines with the company taken from the file name, kept as delivered.

    The company is the decoded last path segment without a final '.csv';
    several files may name the same company.
    """
    company = F.regexp_replace(file_name_from_path("file_path"), r"\.csv$", "")
    return lines.select(company.alias("company"), "file_path", "file_modified", "line_no", "label", "cells")


def section_of(line_no: str | Column) -> Column:
    c = F.col(line_no) if isinstance(line_no, str) else line_no
    expr = None
    for lo, hi, name in SECTIONS:
        cond = c.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def parse_period_end(cell: str | Column) -> Column:
    """A period header cell to its date: 'yyyy-MM-dd HH:mm:ss' or 'Mon-yy' (the month's last day, 20yy)."""
    s = strip_ws(cell)
    month_no = F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m.lower()), F.lit(i))])
    mon = F.lower(F.regexp_extract(s, FORMATTED_PERIOD, 1))
    yy = F.regexp_extract(s, FORMATTED_PERIOD, 2)
    formatted = F.last_day(F.make_date(F.lit(2000) + yy.try_cast("int"), F.try_element_at(month_no, mon), F.lit(1)))
    plain = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    return F.when(s.rlike(PLAIN_PERIOD), plain).when(s.rlike(FORMATTED_PERIOD), formatted)


def parse_amount(cell: str | Column) -> Column:
    """A figure cell to decimal(20,2): white space and thousands commas removed; empty is null."""
    c = F.col(cell) if isinstance(cell, str) else cell
    cleaned = F.regexp_replace(c, r"[\s,]", "")
    return F.when(cleaned != "", cleaned.try_cast("decimal(20,2)"))


def dialect_of(header_cells: str | Column) -> Column:
    """'plain' when the first period cell looks like 'yyyy-MM-dd HH:mm:ss', else 'formatted'."""
    c = F.col(header_cells) if isinstance(header_cells, str) else header_cells
    first = strip_ws(F.try_element_at(c, F.lit(1)))
    return F.when(F.coalesce(first.rlike(PLAIN_PERIOD), F.lit(False)), "plain").otherwise("formatted")


def _with_header(scanned: DataFrame, by: list[str]) -> DataFrame:
    header = F.max(F.when(F.col("line_no") == 1, F.col("cells"))).over(Window.partitionBy(*by))
    return scanned.withColumn("header_cells", header)


def _long(items: DataFrame) -> DataFrame:
    """Item lines (with `header_cells`) to one row per period."""
    kept = items.filter(F.col("line_no").between(2, 47) & (strip_ws("label") != ""))
    per = kept.withColumn("period_no", F.explode(F.sequence(F.lit(1), F.lit(PERIODS))))
    section = section_of("line_no")
    period_end = F.when(section != "quarterly_pl", parse_period_end(F.try_element_at("header_cells", F.col("period_no"))))
    return per.select(
        "*",
        section.alias("section"),
        strip_ws("label").alias("item"),
        period_end.alias("period_end"),
        parse_amount(F.try_element_at("cells", F.col("period_no"))).alias("value"),
    )


LONG_COLUMNS = ["company", "line_no", "period_no", "section", "item", "period_end", "value"]


def statements_long(scanned: DataFrame) -> DataFrame:
    """Every delivered file in long form: one row per item line and period."""
    rows = _long(_with_header(scanned, ["file_path"]))
    return rows.select("file_path", *LONG_COLUMNS)


def latest_statement_files(scanned: DataFrame) -> DataFrame:
    """Lines of each company's latest delivery (latest arrival, then greatest path).

    The winning file is found by an aggregation per company, reduced
    map-side to one row per company and task, and its lines are kept by a
    semi join on the file path. A company delivered many times is thus spread
    over its files rather than gathered in one task.
    """
    best = F.max(F.struct("file_modified", "file_path"))
    winners = scanned.groupBy("company").agg(best.alias("best")).select(F.col("best.file_path").alias("file_path"))
    return scanned.join(winners, "file_path", "left_semi")


def load_statements(lines: DataFrame) -> DataFrame:
    """Each company's latest statement in long form: 460 rows per company, nulls kept."""
    latest = latest_statement_files(scan_statements(lines))
    return _long(_with_header(latest, ["company", "file_path"])).select(*LONG_COLUMNS)


def item_series(long_rows: DataFrame) -> DataFrame:
    """Annual sales, net profit and net margin per company and period end."""
    annual = long_rows.filter((F.col("section") == "annual_pl") & F.col("period_end").isNotNull())
    per = annual.groupBy("company", "period_end").agg(
        F.max(F.when(F.col("line_no") == SALES_LINE, F.col("value"))).alias("sales"),
        F.max(F.when(F.col("line_no") == NET_PROFIT_LINE, F.col("value"))).alias("net_profit"),
    )
    margin = F.when(F.col("sales") != 0, F.col("net_profit").cast("double") / F.col("sales").cast("double"))
    return per.withColumn("margin", margin)


def balance_check(long_rows: DataFrame) -> DataFrame:
    """Per company and period: total liabilities against total assets."""
    bs = long_rows.filter(F.col("line_no").isin(LIABILITIES_TOTAL_LINE, ASSETS_TOTAL_LINE))
    per = bs.groupBy("company", "period_no").agg(
        F.max("period_end").alias("period_end"),
        F.max(F.when(F.col("line_no") == LIABILITIES_TOTAL_LINE, F.col("value"))).alias("liabilities"),
        F.max(F.when(F.col("line_no") == ASSETS_TOTAL_LINE, F.col("value"))).alias("assets"),
    )
    diff = F.col("liabilities") - F.col("assets")
    return per.select(
        "company", "period_no", "period_end", "liabilities", "assets",
        diff.alias("difference"), (diff == 0).alias("balanced"),
    )


def dialect_check(scanned: DataFrame) -> DataFrame:
    """For companies delivered more than once: do all deliveries carry the same figures?"""
    with_header = _with_header(scanned, ["file_path"]).withColumn("dialect", dialect_of("header_cells"))
    files = (
        with_header.groupBy("company")
        .agg(F.count_distinct("file_path").alias("files"), F.count_distinct("dialect").alias("dialects"))
        .filter(F.col("files") >= 2)
    )
    rows = _long(with_header.join(files.select("company"), "company", "left_semi"))
    cell = F.to_json(F.struct(F.col("value").cast("string").alias("v"), F.col("period_end").alias("d")))
    per_cell = rows.groupBy("company", "line_no", "period_no").agg(
        F.count_distinct(cell).alias("versions"), F.count_distinct("file_path").alias("carriers")
    )
    per_company = per_cell.join(files, "company").groupBy("company", "files", "dialects").agg(
        F.count(F.lit(1)).alias("cells_compared"),
        F.count_if((F.col("versions") > 1) | (F.col("carriers") < F.col("files"))).alias("cells_differing"),
    )
    return per_company.select("company", "files", "dialects", "cells_compared", "cells_differing")


def copied_figures(long_rows: DataFrame) -> DataFrame:
    """Companies whose figures equal another company's on every line and period.

    Each company's figures become one sorted array (460 entries); companies
    are grouped by its SHA-256 digest, so equal statements meet in one group
    without comparing pairs.
    """
    sig = long_rows.groupBy("company").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "period_no", F.col("value").cast("string").alias("v")))).alias("all")
    ).select("company", F.sha2(F.to_json("all"), 256).alias("sig"))
    groups = sig.groupBy("sig").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("company").alias("group_first")
    ).filter(F.col("group_size") >= 2)
    return sig.join(groups, "sig").select("company", "group_size", "group_first")
