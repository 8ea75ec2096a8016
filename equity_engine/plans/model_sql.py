"""Reference SQL (DuckDB dialect) for the split and model-input jobs."""

from equity_engine.plans.quotes_sql import FEATURES_CTE

SPLIT_TRAIN_TEST_SQL = FEATURES_CTE + """
SELECT ticker, date,
       substr(md5(concat_ws('|', '42', ticker, strftime(date, '%Y-%m-%d'))), 1, 8) < '4ccccccd' AS is_test
FROM features
"""

SELECT_MODEL_INPUTS_SQL = FEATURES_CTE + """
SELECT ticker, date, open, high, low, volume, risk_score, CAST(coalesce(bullish_ma, -1) AS INTEGER) AS bullish_ma,
       volatility, target
FROM features WHERE volume IS NOT NULL
"""
