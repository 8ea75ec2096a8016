"""Reference SQL (DuckDB dialect) for the jobs that relate tickers to the market and to statements."""

from equity_engine.plans.quotes_sql import BARS_CTE
from equity_engine.plans.statements_sql import SCANNED_CTE

MARKET_BETA_SQL = BARS_CTE + """,
usable AS (SELECT ticker, date, close FROM bars WHERE isfinite(close) AND close > 0),
moves AS (
  SELECT ticker, date, lag(date) OVER w AS prev_date, close / lag(close) OVER w - 1 AS own
  FROM usable WHERE ticker <> 'ZENTQ' WINDOW w AS (PARTITION BY ticker ORDER BY date)),
matched AS (
  SELECT m.ticker, m.own, b.close / a.close - 1 AS market
  FROM moves m
  LEFT JOIN usable b ON b.ticker = 'ZENTQ' AND b.date = m.date
  LEFT JOIN usable a ON a.ticker = 'ZENTQ' AND a.date = m.prev_date),
pairs AS (SELECT * FROM matched WHERE market IS NOT NULL),
figures AS (
  SELECT ticker, count(*) AS n,
         CASE WHEN max(market) > min(market) THEN covar_pop(own, market) / var_pop(market) END AS beta,
         CASE WHEN max(market) > min(market) AND max(own) > min(own) THEN corr(own, market) END AS correlation
  FROM pairs GROUP BY ticker)
SELECT t.ticker, coalesce(n, 0) AS n_returns, beta, correlation
FROM (SELECT DISTINCT ticker FROM moves) t LEFT JOIN figures USING (ticker)
"""

STATEMENT_PRICE_RATIOS_SQL = BARS_CTE + "," + SCANNED_CTE.strip().removeprefix("WITH") + """,
profit AS (SELECT DISTINCT company, period_no, period_end, value FROM loaded WHERE line_no = 15 AND period_end IS NOT NULL),
issued AS (SELECT DISTINCT company, period_no, value FROM loaded WHERE line_no = 47),
years AS (
  SELECT l.company, l.ticker, p.period_no, p.period_end, p.value AS net_profit, i.value AS shares
  FROM (SELECT DISTINCT ticker, company FROM ticker_companies) l
  JOIN profit p USING (company) LEFT JOIN issued i ON i.company = p.company AND i.period_no = p.period_no),
priced AS (
  SELECT y.company, y.ticker, y.period_no, y.period_end, b.date AS close_date, b.close, y.net_profit, y.shares,
         CASE WHEN shares <> 0 THEN CAST(net_profit AS DOUBLE) / CAST(shares AS DOUBLE) END AS eps
  FROM years y LEFT JOIN bars b
    ON b.ticker = y.ticker AND b.close IS NOT NULL AND b.date <= y.period_end
   AND b.date >= y.period_end + INTERVAL 1 DAY - INTERVAL 12 MONTH
  QUALIFY row_number() OVER (PARTITION BY y.ticker, y.period_no ORDER BY b.date DESC NULLS LAST) = 1)
SELECT *, CASE WHEN eps <> 0 THEN close / eps END AS pe FROM priced
"""

DAILY_VALUATION_SQL = BARS_CTE + "," + SCANNED_CTE.strip().removeprefix("WITH") + """,
periods AS (
  SELECT company, period_no, max(CASE WHEN line_no = 15 THEN period_end END) AS period_end,
         CAST(max(CASE WHEN line_no = 15 THEN value END) AS DOUBLE) AS net_profit,
         CAST(max(CASE WHEN line_no = 47 THEN value END) AS DOUBLE) AS shares,
         CAST(max(CASE WHEN line_no = 26 THEN value END) + max(CASE WHEN line_no = 27 THEN value END) AS DOUBLE) AS equity
  FROM loaded GROUP BY company, period_no),
listed AS (
  SELECT DISTINCT ticker, company FROM ticker_companies WHERE company IN (SELECT company FROM loaded)),
valued AS (
  SELECT b.ticker, b.date, l.company, b.close, p.period_end, b.close * p.shares AS market_value, p.shares, p.net_profit, p.equity
  FROM bars b JOIN listed l USING (ticker)
  LEFT JOIN periods p ON p.company = l.company AND p.period_end + INTERVAL 60 DAY <= b.date
  QUALIFY row_number() OVER (PARTITION BY b.ticker, b.date, l.company ORDER BY p.period_end DESC NULLS LAST, p.period_no DESC) = 1)
SELECT ticker, date, company, close, period_end, market_value,
       CASE WHEN shares <> 0 AND net_profit <> 0 THEN market_value / net_profit END AS pe,
       CASE WHEN shares <> 0 AND equity <> 0 THEN market_value / equity END AS pb
FROM valued
"""

SIMILAR_TICKERS_SQL = BARS_CTE + """,
usable AS (SELECT ticker, date, close FROM bars WHERE isfinite(close) AND close > 0),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM usable)),
moves AS (
  SELECT ticker, day, close / lag(close) OVER w - 1 AS ret, day - lag(day) OVER w AS gap
  FROM usable JOIN days USING (date) WINDOW w AS (PARTITION BY ticker ORDER BY day)),
returns AS (SELECT ticker, day, ret FROM moves WHERE gap = 1),
pairs AS (
  SELECT a.ticker, b.ticker AS other_ticker, count(*) AS n_returns, corr(a.ret, b.ret) AS correlation
  FROM returns a JOIN returns b ON a.day = b.day AND a.ticker <> b.ticker
  GROUP BY ALL HAVING count(*) >= 60 AND max(a.ret) > min(a.ret) AND max(b.ret) > min(b.ret))
SELECT ticker,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, other_ticker) AS INTEGER) AS rank,
       other_ticker, n_returns, correlation
FROM pairs QUALIFY rank <= 10
"""
