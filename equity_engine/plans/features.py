"""Jobs from bars to features: labels, averages, risk and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equity_engine.operators import features as f
from equity_engine.operators.quotes import ingest_bars
from equity_engine.plans.quotes import landing_bars
from equity_engine.schemas import FEATURES
from equity_engine.session import run_dir
from equity_engine.sources.price_csv import read_price_files
from equity_engine.sources.tables import read_table, write_table


def next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar with the close of the ticker's next bar."""
    return f.next_close(landing_bars(spark, data_dir)).select("ticker", "date", "close", "next_close")


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar labelled 1 when the next close is strictly higher, else 0."""
    return f.label_bars(landing_bars(spark, data_dir)).select("ticker", "date", "target")


def bullish_ma_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's 50- and 200-bar averages and the trend flag."""
    return f.bullish_ma_flag(landing_bars(spark, data_dir)).select("ticker", "date", "sma_50", "sma_200", "bullish_ma")


def bar_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's range ratio and risk score."""
    return f.bar_risk(landing_bars(spark, data_dir)).select("ticker", "date", "volatility", "risk_score")


def moving_average(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (20, 50, 200)) -> DataFrame:
    """Mean close over each ticker's last 20, 50 and 200 bars, recomputed."""
    out = f.moving_average(landing_bars(spark, data_dir), lengths)
    return out.select("ticker", "date", *[f"ma_{n}" for n in lengths])


def bullish_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a ticker's trend flag turns up or down."""
    return f.bullish_crossings(f.bullish_ma_flag(landing_bars(spark, data_dir)))


def features_frame(spark: SparkSession, data_dir: str, missing_sma: str = "compute") -> DataFrame:
    """The feature table computed from the landing lines (not stored)."""
    return f.build_features(landing_bars(spark, data_dir), missing_sma)


def build_features(spark: SparkSession, data_dir: str, features_path: str | None = None) -> DataFrame:
    """Build the feature table, store it at its own path and return it read back."""
    return write_feature_table(spark, data_dir, features_path)


def build_features_reference_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with an absent 200-bar average counted as 0.0."""
    return features_frame(spark, data_dir, missing_sma="zero")


def write_feature_table(
    spark: SparkSession, data_dir: str, features_path: str | None = None, num_files: int | None = None
) -> DataFrame:
    """Replace the stored feature table with a fresh build and read it back.

    The feature table has its own path, so rewriting it never touches the
    prediction table.
    """
    path = features_path or run_dir(spark, "features")
    write_table(features_frame(spark, data_dir), path, num_files=num_files, sort_by=["ticker", "date"])
    return read_table(spark, path, FEATURES, missing="error")


def return_volatility(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Every bar's daily return and the volatility of the ticker's last `n` returns."""
    out = f.return_volatility(landing_bars(spark, data_dir), n)
    return out.select("ticker", "date", "close", "daily_return", "return_volatility", "annualized_volatility")


def build_features_from_csv(spark: SparkSession, root: str, features_path: str | None = None) -> DataFrame:
    """Turn a folder of per-ticker price CSV files, at any depth, into the stored feature table."""
    path = features_path or run_dir(spark, "features")
    bars = ingest_bars(read_price_files(spark, root))
    write_table(f.build_features(bars), path, sort_by=["ticker", "date"])
    return read_table(spark, path, FEATURES, missing="error")
