"""Jobs over the delivered price-file lines: ingest, checks and bar-level views.

Each job takes the session and the folder holding the landing tables and
returns a DataFrame; jobs that store a table also take its path (a fresh
folder under the session's checkpoint root when none is given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.operators import history
from equity_engine.operators import quotes as q
from equity_engine.session import run_dir
from equity_engine.sources.tables import read_quote_lines

BARS_STORED = q.BAR_COLUMNS + ["sma_200_supplied"]


def landing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated bars of the landing table, computed (not stored)."""
    return q.ingest_bars(read_quote_lines(spark, data_dir)).select(*BARS_STORED)


def ingest_quote_files(
    spark: SparkSession,
    data_dir: str,
    bars_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Ingest every delivered price line into the bars table.

    Writes the rejected lines with their reason to `quarantine_path`, replaces
    the bars table at `bars_path`, and returns the stored bars. Bars are
    sorted by `(ticker, date)` within each file, so per-ticker reads prune
    row groups.
    """
    lines = read_quote_lines(spark, data_dir)
    bars_path = bars_path or run_dir(spark, "bars")
    quarantine_path = quarantine_path or run_dir(spark, "quarantine")
    q.quarantine_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    bars = q.ingest_bars(lines).select(*BARS_STORED)
    bars.sortWithinPartitions("ticker", "date").write.mode("overwrite").parquet(bars_path)
    return spark.read.parquet(bars_path).select(*q.BAR_COLUMNS)


def quarantine_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price lines that cannot give a usable bar, with the first failing reason."""
    return q.quarantine_lines(read_quote_lines(spark, data_dir))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's header checked against the known layouts."""
    return q.file_headers(read_quote_lines(spark, data_dir))


def ticker_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's decoded name and ticker."""
    return q.price_file_tickers(read_quote_lines(spark, data_dir))


def strip_metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with a valid bar date, and that date."""
    return q.strip_metadata_rows(read_quote_lines(spark, data_dir)).select("file_path", "line_no", "date")


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated line of every delivery, typed, before de-duplication."""
    typed = q.typed_lines(read_quote_lines(spark, data_dir))
    return typed.select(
        "file_path", "line_no", "file_modified", "ticker", "date",
        "open", "high", "low", "close", "volume", "sma_20", "sma_50", "sma_200",
    )


def late_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived more than a week after their last bar."""
    return q.late_files(read_quote_lines(spark, data_dir))


def duplicate_bar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files listing one bar date more than once, and whether the lines agree."""
    return q.duplicate_bar_dates(read_quote_lines(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose close was restated by a later delivery."""
    return q.bar_revisions(q.typed_lines(read_quote_lines(spark, data_dir)))


def hot_ticker_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's share of the delivered lines, against its distinct bars."""
    return q.ticker_line_share(q.typed_lines(read_quote_lines(spark, data_dir)))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every bar and when it was current, to look up the prices known at any moment."""
    return history.bar_versions(q.typed_lines(read_quote_lines(spark, data_dir)))
