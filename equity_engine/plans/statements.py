"""Jobs over the delivered financial-statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equity_engine.operators import statements as st
from equity_engine.session import run_dir
from equity_engine.sources.statement_csv import read_statement_files
from equity_engine.sources.tables import read_statement_lines


def scan_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement line with its company, as delivered."""
    scanned = st.scan_statements(read_statement_lines(spark, data_dir))
    return scanned.select("company", "file_path", "line_no", "label", "cells")


def statements_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered statement file in long form."""
    return st.statements_long(st.scan_statements(read_statement_lines(spark, data_dir)))


def long_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's latest statement in long form (computed, not stored)."""
    return st.load_statements(read_statement_lines(spark, data_dir))


def load_statements(spark: SparkSession, data_dir: str, statements_path: str | None = None) -> DataFrame:
    """Load each company's latest statement, store the long table and read it back."""
    return _store(long_statements(spark, data_dir), statements_path)


def load_statements_from_csv(spark: SparkSession, root: str, statements_path: str | None = None) -> DataFrame:
    """Load each company's latest statement from the CSV files below `root`, in either dialect."""
    return _store(st.load_statements(read_statement_files(spark, root)), statements_path)


def _store(long: DataFrame, statements_path: str | None) -> DataFrame:
    path = statements_path or run_dir(long.sparkSession, "statements")
    long.sortWithinPartitions("company", "line_no", "period_no").write.mode("overwrite").parquet(path)
    return long.sparkSession.read.parquet(path).select(*st.LONG_COLUMNS)


def statement_item_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual sales, net profit and margin per company and fiscal year."""
    return st.item_series(long_statements(spark, data_dir))


def statement_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each balance sheet balances in every period."""
    return st.balance_check(long_statements(spark, data_dir))


def statement_dialect_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether repeated deliveries of a company carry the same figures."""
    return st.dialect_check(st.scan_statements(read_statement_lines(spark, data_dir)))


def duplicate_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose figures are copies of another company's."""
    return st.copied_figures(long_statements(spark, data_dir))
