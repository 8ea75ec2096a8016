"""Reference SQL (DuckDB dialect) for the statement jobs, over the view `statement_lines`."""

SCANNED_CTE = r"""
WITH scanned AS (
  SELECT regexp_replace(coalesce(url_decode(replace(regexp_extract(file_path, '([^/\\]*)$', 1), '+', '%2B')),
                                 regexp_extract(file_path, '([^/\\]*)$', 1)), '\.csv$', '') AS company,
         file_path, file_modified, line_no, label, cells
  FROM statement_lines),
headers AS (SELECT file_path, cells AS header_cells FROM scanned WHERE line_no = 1),
items AS (
  SELECT s.*, h.header_cells, p.period_no
  FROM scanned s LEFT JOIN headers h USING (file_path), range(1, 11) p(period_no)
  WHERE s.line_no BETWEEN 2 AND 47 AND trim(s.label) <> ''),
long_all AS (
  SELECT file_path, file_modified, company, CAST(line_no AS INTEGER) AS line_no, CAST(period_no AS INTEGER) AS period_no,
         CASE WHEN line_no <= 16 THEN 'annual_pl' WHEN line_no <= 25 THEN 'quarterly_pl'
              WHEN line_no <= 41 THEN 'balance_sheet' WHEN line_no <= 45 THEN 'cash_flow' ELSE 'market' END AS section,
         trim(label) AS item,
         CASE WHEN line_no BETWEEN 17 AND 25 THEN NULL
              WHEN regexp_matches(trim(header_cells[period_no]), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN CAST(try_strptime(substr(trim(header_cells[period_no]), 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_matches(trim(header_cells[period_no]), '^[A-Za-z]{3}-[0-9]{2}$')
                THEN last_day(make_date(2000 + CAST(substr(trim(header_cells[period_no]), 5, 2) AS INTEGER),
                     list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   lower(substr(trim(header_cells[period_no]), 1, 3))), 1))
         END AS period_end,
         CASE WHEN regexp_replace(cells[period_no], '[\s,]', '', 'g') <> ''
              THEN try_cast(regexp_replace(cells[period_no], '[\s,]', '', 'g') AS DECIMAL(20,2)) END AS value,
         CASE WHEN regexp_matches(trim(header_cells[1]), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN 'plain' ELSE 'formatted' END AS dialect
  FROM items),
latest AS (
  SELECT company, file_path FROM (SELECT DISTINCT company, file_path, file_modified FROM scanned)
  QUALIFY row_number() OVER (PARTITION BY company ORDER BY file_modified DESC, file_path DESC) = 1),
loaded AS (
  SELECT company, line_no, period_no, section, item, period_end, value
  FROM long_all WHERE file_path IN (SELECT file_path FROM latest))
"""

SCAN_STATEMENTS_SQL = SCANNED_CTE + "SELECT company, file_path, line_no, label, cells FROM scanned"

STATEMENTS_LONG_SQL = SCANNED_CTE + """
SELECT file_path, company, line_no, period_no, section, item, period_end, value FROM long_all
"""

LOAD_STATEMENTS_SQL = SCANNED_CTE + "SELECT * FROM loaded"

STATEMENT_ITEM_SERIES_SQL = SCANNED_CTE + """
SELECT company, period_end,
       max(CASE WHEN line_no = 2 THEN value END) AS sales,
       max(CASE WHEN line_no = 15 THEN value END) AS net_profit,
       CASE WHEN max(CASE WHEN line_no = 2 THEN value END) <> 0
            THEN CAST(max(CASE WHEN line_no = 15 THEN value END) AS DOUBLE)
                 / CAST(max(CASE WHEN line_no = 2 THEN value END) AS DOUBLE) END AS margin
FROM loaded WHERE section = 'annual_pl' AND period_end IS NOT NULL
GROUP BY company, period_end
"""

STATEMENT_BALANCE_CHECK_SQL = SCANNED_CTE + """,
b AS (
  SELECT company, period_no, max(period_end) AS period_end,
         max(CASE WHEN line_no = 30 THEN value END) AS liabilities,
         max(CASE WHEN line_no = 35 THEN value END) AS assets
  FROM loaded WHERE line_no IN (30, 35) GROUP BY company, period_no)
SELECT company, period_no, period_end, liabilities, assets,
       CAST(liabilities - assets AS DECIMAL(21,2)) AS difference, liabilities - assets = 0 AS balanced
FROM b
"""

STATEMENT_DIALECT_CHECK_SQL = SCANNED_CTE + """,
multi AS (
  SELECT company, count(DISTINCT file_path) AS files FROM scanned GROUP BY company HAVING count(DISTINCT file_path) >= 2),
dial AS (
  SELECT s.company,
         count(DISTINCT CASE WHEN regexp_matches(trim(s.cells[1]), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                             THEN 'plain' ELSE 'formatted' END) AS dialects
  FROM scanned s WHERE s.line_no = 1 GROUP BY s.company),
per_cell AS (
  SELECT company, line_no, period_no,
         count(DISTINCT (CAST(value AS VARCHAR), period_end)) AS versions, count(DISTINCT file_path) AS carriers
  FROM long_all WHERE company IN (SELECT company FROM multi) GROUP BY ALL)
SELECT m.company, m.files, d.dialects, count(*) AS cells_compared,
       count(*) FILTER (WHERE versions > 1 OR carriers < m.files) AS cells_differing
FROM per_cell p JOIN multi m USING (company) JOIN dial d USING (company)
GROUP BY m.company, m.files, d.dialects
"""

DUPLICATE_STATEMENT_FILES_SQL = SCANNED_CTE + """,
sig AS (
  SELECT company, list(CAST(value AS VARCHAR) ORDER BY line_no, period_no) AS s,
         list(line_no * 100 + period_no ORDER BY line_no, period_no) AS k
  FROM loaded GROUP BY company),
g AS (SELECT s, k, count(*) AS group_size, min(company COLLATE "C") AS group_first FROM sig GROUP BY s, k HAVING count(*) >= 2)
SELECT sig.company, g.group_size, g.group_first FROM sig JOIN g ON sig.s IS NOT DISTINCT FROM g.s AND sig.k = g.k
"""
