"""Jobs behind the dashboard and the market summaries, over the feature table.

Jobs that take a ticker selection default to the empty selection (every
row) unless the dashboard defines another default: the overview defaults to
its first five tickers and the trend chart to the first of them. Defaults are
planned as subqueries, so no ticker list passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.operators import dashboard as d
from equity_engine.operators import features as f
from equity_engine.operators import market as m
from equity_engine.plans.features import features_frame
from equity_engine.plans.quotes import landing_bars
from equity_engine.schemas import FEATURES, PREDICTIONS
from equity_engine.sources.tables import read_table


def _first_ticker(features: DataFrame):
    return features.select(F.min("ticker")).scalar()


def _one_ticker(features: DataFrame, ticker: str | None) -> DataFrame:
    if ticker is None:
        return features.filter(F.col("ticker") == _first_ticker(features))
    return features.filter(F.col("ticker") == ticker)


def filter_tickers(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Feature rows of the chosen tickers; no choice keeps every row."""
    return d.filter_tickers(features_frame(spark, data_dir), tickers)


def total_rows(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Number of feature rows in the selection."""
    return d.total_rows(d.filter_tickers(features_frame(spark, data_dir), tickers))


def avg_market_risk(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Mean risk score of the selection, to two decimals."""
    return d.avg_market_risk(d.filter_tickers(features_frame(spark, data_dir), tickers))


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers offered for selection."""
    return d.distinct_tickers(features_frame(spark, data_dir))


def default_tickers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The dashboard's default selection, ranked."""
    return d.default_tickers(features_frame(spark, data_dir), n)


def preview(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None, n: int = 100) -> DataFrame:
    """The first `n` feature rows of the selection by ticker, then date."""
    return d.preview(d.filter_tickers(features_frame(spark, data_dir), tickers), n)


def ticker_history(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """One ticker's feature rows by date (default: the first ticker)."""
    return _one_ticker(features_frame(spark, data_dir), ticker).orderBy("date")


def trend_series(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """One ticker's close and averages as three long series (default: the first ticker)."""
    one = _one_ticker(features_frame(spark, data_dir), ticker)
    return one.select("date", "close", "sma_50", "sma_200").unpivot("date", ["close", "sma_50", "sma_200"], "series", "value")


def dashboard_overview(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Overview figures; without a selection, the dashboard's first five tickers."""
    feats = features_frame(spark, data_dir)
    if tickers is None:
        chosen = feats.join(d.default_tickers(feats, 5).select("ticker"), "ticker", "left_semi")
        return d.dashboard_overview(chosen, [])
    return d.dashboard_overview(feats, tickers)


def dashboard_trend(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """The trend chart's rows; without a ticker, the dashboard's first ticker."""
    return _one_ticker(features_frame(spark, data_dir), ticker).select("date", "close", "sma_50", "sma_200").orderBy("date")


def daily_market_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadth per trading day."""
    return m.daily_market_risk(features_frame(spark, data_dir))


def riskiest_tickers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top `k` tickers by mean risk score."""
    return m.riskiest_tickers(features_frame(spark, data_dir), k)


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers with bars per year."""
    return m.approx_distinct_tickers(landing_bars(spark, data_dir))


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile risk score."""
    return m.approx_risk_quantiles(features_frame(spark, data_dir))


def latest_bar_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's most recent bar."""
    return m.latest_bar_per_ticker(landing_bars(spark, data_dir))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and completeness of each ticker's history."""
    return m.ticker_coverage(landing_bars(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market days missing inside each ticker's history."""
    return m.missing_trading_days(landing_bars(spark, data_dir))


def vendor_sma_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied 20- and 50-bar averages checked against recomputed ones."""
    return m.vendor_sma_check(f.moving_average(landing_bars(spark, data_dir), (20, 50)))


def ticker_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's largest peak-to-trough fall of the close, with its dates."""
    return m.max_drawdown(landing_bars(spark, data_dir))


def _saved_selection(spark: SparkSession, features_path: str, tickers: Sequence[str] | None) -> DataFrame:
    """The saved feature rows of the selected tickers; none if the table is missing."""
    features = read_table(spark, features_path, FEATURES, missing="empty")
    if tickers is None:
        return features.join(d.default_tickers(features).select("ticker"), "ticker", "left_semi")
    return d.filter_tickers(features, tickers)


def overview_from_saved_table(spark: SparkSession, features_path: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """The overview figures of the selected tickers, from the saved feature table alone.

    Tickers are chosen as in `dashboard_from_saved_tables`, so both show the same rows.
    """
    return d.dashboard_overview(_saved_selection(spark, features_path, tickers), [])


def dashboard_from_saved_tables(
    spark: SparkSession, features_path: str, predictions_path: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Trend, risk and forecast of the selected tickers' days, from the saved tables alone.

    No choice means the first five tickers; an empty list selects every row. A
    missing feature table gives no rows, a missing prediction table no forecasts.
    """
    chosen = _saved_selection(spark, features_path, tickers)
    saved = read_table(spark, predictions_path, PREDICTIONS, missing="empty").select(
        "ticker", "date", F.col("prediction").cast("int"), "probability"
    )
    shown = chosen.select("ticker", "date", "close", "sma_50", "sma_200", "risk_score")
    return shown.join(saved, ["ticker", "date"], "left").orderBy("ticker", "date")
