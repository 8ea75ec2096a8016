"""Scalar column functions: parsing, ticker names, labels and risk figures."""

from equity_engine.functions.columns import (
    BAR_DATE_PATTERN,
    PRICE_FILE_SUFFIX,
    bullish_flag,
    direction_label,
    file_name_from_path,
    parse_bar_date,
    parse_double,
    parse_long,
    risk_score,
    strip_ws,
    ticker_from_file_name,
    ticker_from_path,
    volatility,
)

__all__ = [
    "BAR_DATE_PATTERN",
    "PRICE_FILE_SUFFIX",
    "bullish_flag",
    "direction_label",
    "file_name_from_path",
    "parse_bar_date",
    "parse_double",
    "parse_long",
    "risk_score",
    "strip_ws",
    "ticker_from_file_name",
    "ticker_from_path",
    "volatility",
]
