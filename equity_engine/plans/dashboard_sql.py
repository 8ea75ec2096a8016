"""Reference SQL (DuckDB dialect) for the dashboard and market-summary jobs.

Each statement builds on the feature definitions of `quotes_sql` and uses the
jobs' default parameters: no ticker selection (every row), the overview's
first five tickers and the first ticker for one-ticker charts.
"""

from equity_engine.plans.quotes_sql import FEATURES_CTE

FILTER_TICKERS_SQL = FEATURES_CTE + "SELECT * FROM features"

TOTAL_ROWS_SQL = FEATURES_CTE + "SELECT count(*) AS total_rows FROM features"

AVG_MARKET_RISK_SQL = FEATURES_CTE + "SELECT round(avg(risk_score), 2) AS avg_risk FROM features"

DISTINCT_TICKERS_SQL = FEATURES_CTE + "SELECT DISTINCT ticker FROM features"

DEFAULT_TICKERS_SQL = FEATURES_CTE + """,
t AS (SELECT DISTINCT ticker FROM features)
SELECT CAST(row_number() OVER (ORDER BY ticker COLLATE "C") AS INTEGER) AS rank, ticker
FROM t ORDER BY ticker COLLATE "C" LIMIT 5
"""

PREVIEW_SQL = FEATURES_CTE + """
SELECT * FROM features ORDER BY ticker COLLATE "C", date LIMIT 100
"""

TICKER_HISTORY_SQL = FEATURES_CTE + """
SELECT * FROM features WHERE ticker = (SELECT min(ticker COLLATE "C") FROM features) ORDER BY date
"""

TREND_SERIES_SQL = FEATURES_CTE + """,
one AS (SELECT * FROM features WHERE ticker = (SELECT min(ticker COLLATE "C") FROM features))
SELECT date, 'close' AS series, close AS value FROM one
UNION ALL SELECT date, 'sma_50', sma_50 FROM one
UNION ALL SELECT date, 'sma_200', sma_200 FROM one
"""

DASHBOARD_OVERVIEW_SQL = FEATURES_CTE + """,
chosen AS (SELECT DISTINCT ticker FROM features ORDER BY ticker COLLATE "C" LIMIT 5)
SELECT count(DISTINCT ticker) AS tickers_shown, count(*) AS total_rows,
       round(avg(risk_score), 2) AS avg_risk
FROM features WHERE ticker IN (SELECT ticker FROM chosen)
"""

DASHBOARD_TREND_SQL = FEATURES_CTE + """
SELECT date, close, sma_50, sma_200 FROM features
WHERE ticker = (SELECT min(ticker COLLATE "C") FROM features) ORDER BY date
"""

DAILY_MARKET_RISK_SQL = FEATURES_CTE + """
SELECT date, count(*) AS n_tickers, avg(risk_score) AS avg_risk, avg(target) AS up_share
FROM features GROUP BY date
"""

RISKIEST_TICKERS_SQL = FEATURES_CTE + """,
per AS (SELECT ticker, avg(risk_score) AS avg_risk, count(*) AS n_rows FROM features GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY avg_risk DESC, ticker COLLATE "C") AS INTEGER) AS rank,
       ticker, avg_risk, n_rows
FROM per ORDER BY avg_risk DESC, ticker COLLATE "C" LIMIT 10
"""

APPROX_DISTINCT_TICKERS_SQL = FEATURES_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT ticker) AS tickers FROM bars GROUP BY 1
"""

LATEST_BAR_PER_TICKER_SQL = FEATURES_CTE + """
SELECT ticker, date, close, volume, source_file FROM bars
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""

TICKER_COVERAGE_SQL = FEATURES_CTE + """,
g AS (SELECT *, date_diff('day', lag(date) OVER (PARTITION BY ticker ORDER BY date), date) AS gap FROM bars)
SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE close IS NULL) AS null_closes, count(DISTINCT source_file) AS files,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY ticker
"""

MISSING_TRADING_DAYS_SQL = FEATURES_CTE + """,
days AS (SELECT DISTINCT date FROM bars),
spans AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM bars GROUP BY ticker)
SELECT s.ticker, d.date FROM spans s JOIN days d ON d.date > s.lo AND d.date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = s.ticker AND b.date = d.date)
"""

VENDOR_SMA_CHECK_SQL = FEATURES_CTE + """
SELECT ticker,
       count(*) FILTER (WHERE sma_20 IS NOT NULL AND ma_20 IS NOT NULL) AS checked_20,
       count(*) FILTER (WHERE sma_20 IS NOT NULL AND ma_20 IS NOT NULL
                        AND abs(sma_20 - ma_20) > 0.0001 * abs(ma_20)) AS mismatched_20,
       count(*) FILTER (WHERE sma_50 IS NOT NULL AND ma_50 IS NOT NULL) AS checked_50,
       count(*) FILTER (WHERE sma_50 IS NOT NULL AND ma_50 IS NOT NULL
                        AND abs(sma_50 - ma_50) > 0.0001 * abs(ma_50)) AS mismatched_50
FROM win GROUP BY ticker
"""

TICKER_DRAWDOWN_SQL = FEATURES_CTE + """,
priced AS (SELECT ticker, date, close FROM bars WHERE close IS NOT NULL),
peaks AS (
  SELECT ticker, date, close,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close
  FROM priced),
dd AS (
  SELECT p.ticker, p.date, p.close, p.peak_close,
         (SELECT min(q.date) FROM priced q WHERE q.ticker = p.ticker AND q.date <= p.date AND q.close = p.peak_close) AS peak_date,
         CASE WHEN p.peak_close > 0 THEN p.close / p.peak_close - 1 END AS drawdown
  FROM peaks p),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY drawdown, date) AS rn,
         count(*) OVER (PARTITION BY ticker) AS bars
  FROM dd WHERE drawdown IS NOT NULL)
SELECT ticker, peak_date, peak_close, date AS trough_date, close AS trough_close, drawdown AS max_drawdown, bars
FROM ranked WHERE rn = 1
"""
