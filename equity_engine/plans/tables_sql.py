"""Reference SQL (DuckDB dialect) for the merged bars table."""

from equity_engine.plans.quotes_sql import BARS_CTE

MERGE_QUOTE_DELIVERIES_SQL = BARS_CTE + """,
carriers AS (
  SELECT ticker, date, min(file_modified) AS first_seen, CAST(count(DISTINCT file_path) AS INTEGER) AS versions
  FROM typed WHERE ticker IS NOT NULL GROUP BY ticker, date),
winners AS (
  SELECT ticker, date, file_modified AS updated_at FROM typed WHERE ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_modified DESC, file_path DESC, line_no DESC) = 1)
SELECT b.ticker, b.date, open, high, low, close, volume, sma_20, sma_50, sma_200, source_file, source_line,
       c.first_seen, w.updated_at, c.versions
FROM bars b JOIN carriers c USING (ticker, date) JOIN winners w USING (ticker, date)
"""
