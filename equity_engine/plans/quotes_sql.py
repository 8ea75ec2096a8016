"""Reference SQL (DuckDB dialect) for the price-line and bar jobs.

Each constant states in plain SQL what one job returns, over the landing
table registered as the view `quote_lines`. The tests run them in DuckDB and
compare with the Spark jobs.
"""

# Typed dated lines and de-duplicated bars, shared by the statements below.
BARS_CTE = r"""
WITH named AS (
  SELECT q.*,
         coalesce(url_decode(replace(regexp_extract(file_path, '([^/\\]*)$', 1), '+', '%2B')),
                  regexp_extract(file_path, '([^/\\]*)$', 1)) AS file_name
  FROM quote_lines q),
ticked AS (
  SELECT *, nullif(regexp_extract(file_name, '(?s)^(.+)_technicals\.csv$', 1), '') AS ticker FROM named),
dated AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(price), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(trim(price), '%Y-%m-%d') AS DATE) END AS date
  FROM ticked),
typed AS (
  SELECT file_path, line_no, file_modified, header, ticker, date,
         CASE WHEN NOT isnan(try_cast(open AS DOUBLE)) THEN try_cast(open AS DOUBLE) END AS open,
         CASE WHEN NOT isnan(try_cast(high AS DOUBLE)) THEN try_cast(high AS DOUBLE) END AS high,
         CASE WHEN NOT isnan(try_cast(low AS DOUBLE)) THEN try_cast(low AS DOUBLE) END AS low,
         CASE WHEN NOT isnan(try_cast(close AS DOUBLE)) THEN try_cast(close AS DOUBLE) END AS close,
         try_cast(volume AS BIGINT) AS volume,
         CASE WHEN NOT isnan(try_cast(sma_20 AS DOUBLE)) THEN try_cast(sma_20 AS DOUBLE) END AS sma_20,
         CASE WHEN NOT isnan(try_cast(sma_50 AS DOUBLE)) THEN try_cast(sma_50 AS DOUBLE) END AS sma_50,
         CASE WHEN NOT isnan(try_cast(sma_200 AS DOUBLE)) THEN try_cast(sma_200 AS DOUBLE) END AS sma_200,
         ends_with(header, ',200_SMA') AS sma_200_supplied
  FROM dated WHERE date IS NOT NULL),
bars AS (
  SELECT ticker, date, open, high, low, close, volume, sma_20, sma_50, sma_200,
         file_path AS source_file, line_no AS source_line, sma_200_supplied
  FROM typed WHERE ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date
                             ORDER BY file_modified DESC, file_path DESC, line_no DESC) = 1)
"""

INGEST_QUOTE_FILES_SQL = BARS_CTE + """
SELECT ticker, date, open, high, low, close, volume, sma_20, sma_50, sma_200, source_file, source_line
FROM bars
"""

STRIP_METADATA_ROWS_SQL = BARS_CTE + """
SELECT file_path, line_no, date FROM dated WHERE date IS NOT NULL
"""

CAST_NUMERIC_SQL = BARS_CTE + """
SELECT file_path, line_no, file_modified, ticker, date, open, high, low, close, volume,
       sma_20, sma_50, sma_200
FROM typed
"""

TICKER_FROM_PATH_SQL = BARS_CTE + """
SELECT DISTINCT file_path, file_name, ticker FROM ticked
"""

CHECK_FILE_HEADERS_SQL = BARS_CTE + """
SELECT file_path,
       any_value(header) AS header,
       split_part(any_value(header), ',', 1) AS first_field,
       ends_with(any_value(header), ',200_SMA') AS has_200,
       any_value(header) IN ('Price,Close,High,Low,Open,Volume,20_SMA,50_SMA',
                             'Date,Close,High,Low,Open,Volume,20_SMA,50_SMA',
                             'Price,Close,High,Low,Open,Volume,20_SMA,50_SMA,200_SMA',
                             'Date,Close,High,Low,Open,Volume,20_SMA,50_SMA,200_SMA') AS known,
       coalesce(bool_or(line_no = 2 AND price = 'Ticker'), false) AS has_metadata,
       count(date) AS data_lines
FROM dated GROUP BY file_path
"""

QUARANTINE_QUOTE_LINES_SQL = BARS_CTE + """,
parsed AS (
  SELECT file_path, line_no, ticker, date, price,
         CASE WHEN NOT isnan(try_cast(close AS DOUBLE)) THEN try_cast(close AS DOUBLE) END AS c,
         CASE WHEN NOT isnan(try_cast(high AS DOUBLE)) THEN try_cast(high AS DOUBLE) END AS h,
         CASE WHEN NOT isnan(try_cast(low AS DOUBLE)) THEN try_cast(low AS DOUBLE) END AS l,
         CASE WHEN NOT isnan(try_cast(open AS DOUBLE)) THEN try_cast(open AS DOUBLE) END AS o
  FROM dated
  WHERE coalesce(price NOT IN ('Ticker', 'Date'), true)
    AND NOT (price IS NULL AND close IS NULL AND high IS NULL AND low IS NULL AND open IS NULL
             AND volume IS NULL AND sma_20 IS NULL AND sma_50 IS NULL AND sma_200 IS NULL)),
reasons AS (
  SELECT file_path, line_no,
         CASE WHEN ticker IS NULL THEN 'no_ticker'
              WHEN date IS NULL THEN 'bad_date'
              WHEN c IS NULL THEN 'no_close'
              WHEN o IS NULL OR o <= 0 THEN 'bad_open'
              WHEN h IS NULL OR l IS NULL OR h < l OR o < l OR o > h OR c < l OR c > h THEN 'bad_range'
         END AS reason
  FROM parsed)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

LATE_QUOTE_FILES_SQL = BARS_CTE + """
SELECT file_path, any_value(ticker) AS ticker, max(date) AS last_bar, max(file_modified) AS file_modified,
       CAST(date_diff('day', max(date), CAST(max(file_modified) AS DATE)) AS INTEGER) AS days_late
FROM dated WHERE date IS NOT NULL
GROUP BY file_path
HAVING date_diff('day', max(date), CAST(max(file_modified) AS DATE)) > 7
"""

DUPLICATE_BAR_DATES_SQL = BARS_CTE + """
SELECT file_path, date, count(*) AS n_lines,
       count(DISTINCT (close, high, low, open, volume, sma_20, sma_50, sma_200)) = 1 AS identical
FROM dated WHERE date IS NOT NULL
GROUP BY file_path, date HAVING count(*) >= 2
"""

BAR_REVISIONS_SQL = BARS_CTE + """,
ranked AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker, date ORDER BY file_modified, file_path, line_no) AS first_rank,
         row_number() OVER (PARTITION BY ticker, date ORDER BY file_modified DESC, file_path DESC, line_no DESC) AS last_rank
  FROM typed WHERE ticker IS NOT NULL AND close IS NOT NULL)
SELECT ticker, date, count(DISTINCT close) AS n_values, count(*) AS n_lines,
       max(CASE WHEN first_rank = 1 THEN close END) AS first_close,
       max(CASE WHEN last_rank = 1 THEN close END) AS latest_close,
       max(CASE WHEN last_rank = 1 THEN close END) - max(CASE WHEN first_rank = 1 THEN close END) AS change
FROM ranked GROUP BY ticker, date HAVING count(DISTINCT close) >= 2
"""

HOT_TICKER_SHARE_SQL = BARS_CTE + """,
per AS (
  SELECT ticker, count(*) AS lines, count(DISTINCT file_path) AS files, count(DISTINCT date) AS bars
  FROM typed WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT ticker, lines, files, bars, lines / bars AS resend_ratio, lines / sum(lines) OVER () AS share
FROM per
"""

# Features over the bars: lead, recomputed averages, labels and risk.
FEATURES_CTE = BARS_CTE + """,
win AS (
  SELECT *,
         lead(close) OVER (PARTITION BY ticker ORDER BY date) AS next_close,
         CASE WHEN count(close) OVER w20 = 20 THEN sum(close) OVER w20 / 20 END AS ma_20,
         CASE WHEN count(close) OVER w50 = 50 THEN sum(close) OVER w50 / 50 END AS ma_50,
         CASE WHEN count(close) OVER w200 = 200 THEN sum(close) OVER w200 / 200 END AS ma_200
  FROM bars
  WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)),
labelled AS (
  SELECT *,
         CASE WHEN sma_200_supplied THEN sma_200 ELSE ma_200 END AS sma_200_c,
         CASE WHEN sma_200_supplied THEN sma_200 ELSE 0.0 END AS sma_200_z,
         CAST(next_close > close AS INTEGER) AS target,
         CASE WHEN open <> 0 THEN (high - low) / open END AS volatility
  FROM win),
all_feat AS (
  SELECT ticker, date, close, open, high, low, volume, volatility * 100 AS risk_score,
         CAST(sma_50 > sma_200_c AS INTEGER) AS bullish_ma, target, volatility,
         sma_50, sma_200_c AS sma_200,
         CAST(sma_50 > sma_200_z AS INTEGER) AS bullish_ma_z, sma_200_z
  FROM labelled),
features AS (
  SELECT ticker, date, close, open, high, low, volume, risk_score, bullish_ma, target, volatility,
         sma_50, sma_200
  FROM all_feat WHERE target IS NOT NULL AND risk_score IS NOT NULL AND close IS NOT NULL)
"""

NEXT_CLOSE_SQL = FEATURES_CTE + "SELECT ticker, date, close, next_close FROM win"

DIRECTION_LABEL_SQL = FEATURES_CTE + "SELECT ticker, date, target FROM labelled"

BULLISH_MA_FLAG_SQL = FEATURES_CTE + """
SELECT ticker, date, sma_50, sma_200_c AS sma_200, CAST(sma_50 > sma_200_c AS INTEGER) AS bullish_ma
FROM labelled
"""

BAR_RISK_SQL = FEATURES_CTE + "SELECT ticker, date, volatility, volatility * 100 AS risk_score FROM labelled"

MOVING_AVERAGE_SQL = FEATURES_CTE + "SELECT ticker, date, ma_20, ma_50, ma_200 FROM win"

BULLISH_CROSSINGS_SQL = FEATURES_CTE + """,
flags AS (
  SELECT ticker, date, CAST(sma_50 > sma_200_c AS INTEGER) AS f FROM labelled),
turns AS (
  SELECT ticker, date, f, lag(f) OVER (PARTITION BY ticker ORDER BY date) AS p FROM flags)
SELECT ticker, date, CASE WHEN f = 1 THEN 'up' ELSE 'down' END AS direction
FROM turns WHERE p IS NOT NULL AND f IS NOT NULL AND p <> f
"""

BUILD_FEATURES_SQL = FEATURES_CTE + "SELECT * FROM features"

BUILD_FEATURES_REFERENCE_MODE_SQL = FEATURES_CTE + """
SELECT ticker, date, close, open, high, low, volume, risk_score, bullish_ma_z AS bullish_ma, target,
       volatility, sma_50, sma_200_z AS sma_200
FROM all_feat WHERE target IS NOT NULL AND risk_score IS NOT NULL AND close IS NOT NULL
"""

RETURN_VOLATILITY_SQL = BARS_CTE + """,
r AS (
  SELECT ticker, date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date)),
v AS (
  SELECT *, stddev_samp(daily_return) OVER f AS sd, count(daily_return) OVER f AS n
  FROM r WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, date, close, daily_return,
       CASE WHEN n = 20 THEN sd END AS return_volatility,
       CASE WHEN n = 20 THEN sd * sqrt(252) END AS annualized_volatility
FROM v
"""

BAR_VERSION_HISTORY_SQL = BARS_CTE + """,
arrived AS (
  SELECT ticker, date, file_modified, open, high, low, close, volume FROM typed WHERE ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date, file_modified ORDER BY file_path DESC, line_no DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(open) OVER w AS o, lag(high) OVER w AS h, lag(low) OVER w AS l,
         lag(close) OVER w AS c, lag(volume) OVER w AS v
  FROM arrived WINDOW w AS (PARTITION BY ticker, date ORDER BY file_modified)),
changed AS (
  SELECT * FROM marked
  WHERE n = 1 OR open IS DISTINCT FROM o OR high IS DISTINCT FROM h OR low IS DISTINCT FROM l
     OR close IS DISTINCT FROM c OR volume IS DISTINCT FROM v)
SELECT ticker, date, CAST(row_number() OVER w AS INTEGER) AS version, open, high, low, close, volume,
       file_modified AS valid_from, lead(file_modified) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY ticker, date ORDER BY file_modified)
"""
