"""Per-ticker time-series features: next close, labels, moving averages and risk.

All window work shares one specification, `(ticker)` ordered by `date`, so the
lead, the moving averages and the crossing flags are computed by one exchange,
one sort and one window node. A ticker's bars are daily, at most one per
calendar day, so the largest window partition is bounded by the calendar, not
by the data volume: the scale comes from the number of tickers, which hash
partitioning spreads over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equity_engine.functions import bullish_flag, direction_label, risk_score, volatility


def by_ticker() -> Window:
    """Bars of one ticker in date order: the window every per-ticker feature uses."""
    return Window.partitionBy("ticker").orderBy("date")


FEATURE_COLUMNS = [
    "ticker", "date", "close", "open", "high", "low", "volume",
    "risk_score", "bullish_ma", "target", "volatility", "sma_50", "sma_200",
]


def next_close(bars: DataFrame) -> DataFrame:
    """Add `next_close`: the close of the ticker's next bar by date, whatever the gap."""
    return bars.withColumn("next_close", F.lead("close", 1).over(by_ticker()))


#: A moving sum is put together from sums over this many times fewer bars.
STRIDE = 8


def with_moving_means(df: DataFrame, value: str, outputs: dict[str, int]) -> DataFrame:
    """Add, for each `name: n`, the mean of `value` over the ticker's last n bars, this one included.

    Null until n bars exist and whenever one of them is null. Sums over the last 8 bars are
    added up to sums over 64 and so on, and each mean takes the few that cover its own n bars.
    So a bar's cost hardly grows with n, and no earlier bar can touch a mean, however
    large its value.
    """

    def covering(n: int, widths: list[int]) -> str:
        """SQL for the sum over the last n bars; null as soon as a part is."""
        parts, at = [], 0
        for width in reversed(widths):
            while n - at >= width:
                parts.append(f"lag(_sum_{width}, {at}) OVER (PARTITION BY ticker ORDER BY date)" if at else f"_sum_{width}")
                at += width
        return " + ".join(parts)

    widths, out = [1], df.withColumn("_sum_1", F.col(value).cast("double"))
    while widths[-1] * STRIDE <= max(outputs.values()):
        wider = widths[-1] * STRIDE
        out = out.withColumn(f"_sum_{wider}", F.expr(covering(wider, widths[-1:])))
        widths.append(wider)
    means = {name: F.expr(f"({covering(n, widths)}) / {n}D") for name, n in outputs.items()}
    return out.withColumns(means).drop(*[f"_sum_{width}" for width in widths])


def moving_average(bars: DataFrame, lengths: Sequence[int] = (20, 50, 200)) -> DataFrame:
    """Add `ma_<n>` for each length: the mean close over the ticker's last n bars."""
    return with_moving_means(bars, "close", {f"ma_{n}": n for n in lengths})


# Trading days in a year, the usual factor for annualising daily volatility.
TRADING_DAYS_PER_YEAR = 252


def return_volatility(bars: DataFrame, n: int = 20, periods_per_year: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Add `daily_return` and the volatility of the last `n` returns.

    `daily_return` is close / previous bar's close - 1 (null when either is
    null or the previous close is 0). `return_volatility` is the sample
    standard deviation of the last n returns, this bar's included, null until
    n returns exist and whenever one of them is null; `annualized_volatility`
    scales it by the square root of `periods_per_year`. This is the textbook
    volatility that the bar-range ratio stands in for. The frame is short and
    fixed, so each bar reads n rows, within the ticker's one sorted window.
    """
    prev = F.lag("close", 1).over(by_ticker())
    with_return = bars.withColumn("daily_return", F.when(prev != 0, F.col("close") / prev - F.lit(1.0)))
    frame = by_ticker().rowsBetween(1 - n, 0)
    full = F.count("daily_return").over(frame) == n
    vol = with_return.withColumn("return_volatility", F.when(full, F.stddev_samp("daily_return").over(frame)))
    return vol.withColumn("annualized_volatility", F.col("return_volatility") * F.sqrt(F.lit(float(periods_per_year))))


def bar_risk(bars: DataFrame) -> DataFrame:
    """Add `volatility`, the bar's range over its open, and `risk_score`, that in percent."""
    return bars.withColumn("volatility", volatility("high", "low", "open")).withColumn(
        "risk_score", risk_score("volatility")
    )


def with_long_average(bars: DataFrame, missing_sma: str = "compute") -> DataFrame:
    """Fill `sma_200` where the source file has no 200-bar column.

    'compute' uses the mean close of the last 200 bars; 'zero' uses 0.0, as
    the original job did. A supplied value, null included, is kept as is.
    """
    supplied = F.col("sma_200_supplied") if "sma_200_supplied" in bars.columns else F.col("sma_200").isNotNull()
    if missing_sma == "compute":
        filled = with_moving_means(bars, "close", {"__close_mean_200": 200})
        return filled.withColumn("sma_200", F.when(supplied, F.col("sma_200")).otherwise(F.col("__close_mean_200"))).drop(
            "__close_mean_200"
        )
    if missing_sma == "zero":
        return bars.withColumn("sma_200", F.when(supplied, F.col("sma_200")).otherwise(F.lit(0.0)))
    raise ValueError("missing_sma must be 'compute' or 'zero'")


def bullish_ma_flag(bars: DataFrame, missing_sma: str = "compute") -> DataFrame:
    """Add `bullish_ma`: 1 while the 50-bar average is above the 200-bar one (a state)."""
    return with_long_average(bars, missing_sma).withColumn("bullish_ma", bullish_flag("sma_50", "sma_200"))


def label_bars(bars: DataFrame, missing_sma: str = "compute") -> DataFrame:
    """All per-bar features before any row is dropped."""
    labelled = bullish_ma_flag(next_close(bars), missing_sma)
    labelled = labelled.withColumn("target", direction_label("close", "next_close"))
    return bar_risk(labelled)


def build_features(bars: DataFrame, missing_sma: str = "compute") -> DataFrame:
    """Bars to the labelled feature table.

    Labels come first; only then are rows with a null target, risk score or
    close dropped, so each ticker's last bar and the bar before a null close
    disappear, and no label points past a dropped bar.
    """
    return complete_rows(label_bars(bars, missing_sma))


def complete_rows(labelled: DataFrame) -> DataFrame:
    """The labelled bars that have a target, a risk score and a close, in the feature table's columns."""
    kept = labelled.filter(
        F.col("target").isNotNull() & F.col("risk_score").isNotNull() & F.col("close").isNotNull()
    )
    return kept.select(*FEATURE_COLUMNS)


def bullish_crossings(flags: DataFrame) -> DataFrame:
    """Bars where the trend flag turns: 'up' from 0 to 1, 'down' from 1 to 0."""
    prev = F.lag("bullish_ma", 1).over(by_ticker())
    turned = flags.withColumn("prev_flag", prev).filter(
        F.col("prev_flag").isNotNull() & F.col("bullish_ma").isNotNull() & (F.col("prev_flag") != F.col("bullish_ma"))
    )
    return turned.select("ticker", "date", F.when(F.col("bullish_ma") == 1, "up").otherwise("down").alias("direction"))
