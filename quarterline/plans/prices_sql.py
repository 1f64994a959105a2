"""DuckDB SQL stating the results of the price jobs over the input tables.

The tables are visible as views named ``filings``, ``facts``, ``securities``,
``prices``, ``market`` and ``quotes``.  Each constant is a complete query;
shared steps are written once as common table expressions.
"""

# clean_prices (start 2008-09-30), refresh_prices (as_of 2018-12-31),
# clean_securities and the quarter-end rows over the refreshed prices.
CLEAN_PRICES_CTE = """
clean_prices AS (
  SELECT date, open, high, low, close, volume, ticker
  FROM prices WHERE date >= DATE '2008-09-30'
)"""

REFRESH_PRICES_CTE = CLEAN_PRICES_CTE + """,
refresh_prices AS (
  SELECT DISTINCT * FROM (
    SELECT date, open, high, low, close, volume, ticker FROM clean_prices
    UNION ALL
    SELECT q.date, round_even(q.open * 100, 0) / 100, round_even(q.high * 100, 0) / 100,
           round_even(q.low * 100, 0) / 100, round_even(q.close * 100, 0) / 100,
           q.volume, q.ticker
    FROM quotes q
    WHERE q.ticker IN (SELECT ticker FROM clean_prices)
      AND q.date >= (SELECT max(date) FROM clean_prices)
      AND q.date <= DATE '2018-12-31'
  )
)"""

CLEAN_SECURITIES_CTE = """
clean_securities AS (
  SELECT ticker, replace(name, '&#39;', '''') AS name, sector FROM (
    SELECT ticker, name, sector,
           row_number() OVER (PARTITION BY name ORDER BY line_no, ticker) AS rn
    FROM securities WHERE ticker IS DISTINCT FROM 'Symbol'
  ) WHERE rn = 1
)"""


def quarter_end_ctes(prices_view: str) -> str:
    """Quarter-end rows and their next-quarter close over ``prices_view``."""
    return f"""
month_end AS (
  SELECT max(date) AS date FROM {prices_view}
  GROUP BY year(date), month(date)
  HAVING month(max(date)) IN (3, 6, 9, 12)
),
qe_rows AS (
  SELECT ticker, date, close,
         last_day((date_trunc('quarter', date) + INTERVAL 2 MONTH)::DATE) AS period
  FROM {prices_view} WHERE date IN (SELECT date FROM month_end)
),
qe_paired AS (
  SELECT a.ticker, a.period, a.close,
         last_day((a.period + INTERVAL 3 MONTH)::DATE) AS next_period,
         b.close AS next_close
  FROM qe_rows a LEFT JOIN qe_rows b
    ON b.ticker = a.ticker
   AND b.period = last_day((a.period + INTERVAL 3 MONTH)::DATE)
),
quarter_end_prices AS (
  SELECT s.ticker, s.name, s.sector, p.period,
         round_even(p.close * 1000, 0) / 1000 AS stock_price, p.next_period,
         round_even(p.next_close * 1000, 0) / 1000 AS next_period_price
  FROM clean_securities s JOIN qe_paired p ON p.ticker = s.ticker
)"""


QUARTER_END_PRICES_CTES = ("WITH " + REFRESH_PRICES_CTE + "," + CLEAN_SECURITIES_CTE
                           + "," + quarter_end_ctes("refresh_prices"))

RETURN_CLASS_CASE = """CASE
      WHEN r <= -0.1 THEN 'high_negative'
      WHEN r < -0.0075 THEN 'negative'
      WHEN r < 0.0075 THEN 'no_return'
      WHEN r < 0.1 THEN 'positive'
      WHEN r >= 0.1 THEN 'high_positive' END"""

CLASSED_QUARTERS_CTE = f"""
classed_quarters AS (
  SELECT *, {RETURN_CLASS_CASE} AS return_type FROM (
    SELECT *, CASE WHEN stock_price > 0 AND next_period_price > 0
                   THEN ln(next_period_price) - ln(stock_price) END AS r
    FROM quarter_end_prices
  )
)"""

CLEAN_SECURITIES_SQL = "WITH " + CLEAN_SECURITIES_CTE + " SELECT * FROM clean_securities"

CLEAN_PRICES_SQL = "WITH " + CLEAN_PRICES_CTE + " SELECT * FROM clean_prices"

REFRESH_PRICES_SQL = "WITH " + REFRESH_PRICES_CTE + " SELECT * FROM refresh_prices"

QUARTER_END_PRICES_SQL = QUARTER_END_PRICES_CTES + " SELECT * FROM quarter_end_prices"

QUARTER_RETURN_CLASSES_SQL = QUARTER_END_PRICES_CTES + "," + CLASSED_QUARTERS_CTE + """
SELECT ticker, sector, period, stock_price, next_period_price,
       r AS log_return, return_type
FROM classed_quarters"""

SECTOR_RETURN_CLASS_COUNTS_SQL = QUARTER_END_PRICES_CTES + "," + CLASSED_QUARTERS_CTE + """
SELECT sector, return_type, count(*) AS n
FROM classed_quarters WHERE return_type IS NOT NULL
GROUP BY sector, return_type"""

PRICE_QUALITY_REPORT_SQL = """
WITH per_ticker AS (
  SELECT ticker, count(*) AS rows,
         count(*) FILTER (WHERE close IS NULL) AS null_close,
         min(date) AS first_date, max(date) AS last_date,
         count(DISTINCT date) AS days
  FROM prices GROUP BY ticker
),
distinct_rows AS (
  SELECT DISTINCT date, open, high, low, close, adj_close, volume, ticker FROM prices
),
per_ticker_distinct AS (
  SELECT ticker, count(*) AS distinct_rows FROM distinct_rows GROUP BY ticker
),
revised AS (
  SELECT ticker, count(*) AS revised_days FROM (
    SELECT ticker, date FROM distinct_rows GROUP BY ticker, date HAVING count(*) >= 2
  ) GROUP BY ticker
)
SELECT p.ticker, p.rows, p.rows - d.distinct_rows AS repeated_rows,
       coalesce(r.revised_days, 0) AS revised_days, p.null_close,
       p.first_date, p.last_date, p.days,
       p.ticker IN (SELECT ticker FROM securities WHERE ticker IS NOT NULL) AS in_master
FROM per_ticker p
JOIN per_ticker_distinct d ON d.ticker IS NOT DISTINCT FROM p.ticker
LEFT JOIN revised r ON r.ticker IS NOT DISTINCT FROM p.ticker"""

TICKER_QUARTER_COVERAGE_SQL = "WITH " + REFRESH_PRICES_CTE + "," + CLEAN_SECURITIES_CTE + "," \
    + quarter_end_ctes("refresh_prices") + """,
per_period AS (
  SELECT ticker, period, max(CASE WHEN next_close IS NULL THEN 1 ELSE 0 END) AS null_next
  FROM qe_paired GROUP BY ticker, period
)
SELECT ticker, min(period) AS first_period, max(period) AS last_period,
       count(*) AS quarters,
       (year(max(period)) - year(min(period))) * 4
         + quarter(max(period)) - quarter(min(period)) + 1 - count(*) AS missing,
       sum(null_next) AS null_next
FROM per_period GROUP BY ticker"""

LATE_QUOTE_REPORT_SQL = "WITH " + CLEAN_PRICES_CTE + """,
late AS (
  SELECT q.ticker, q.date, round_even(q.close * 100, 0) / 100 AS close2
  FROM quotes q
  WHERE q.ticker IN (SELECT ticker FROM clean_prices)
    AND q.date < (SELECT max(date) FROM clean_prices)
)
SELECT l.ticker, count(*) AS late_rows, min(l.date) AS first_date, max(l.date) AS last_date,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM clean_prices h
         WHERE h.ticker = l.ticker AND h.date = l.date AND h.close = l.close2)) AS differing_rows
FROM late l GROUP BY l.ticker"""
