"""DuckDB SQL stating the beta jobs over the input tables.

The SQL builds the explicit ticker-by-calendar-day grid with carried-forward
closes and uses the engine's own covariance, so it checks the job's one-pass
moments independently.
"""

from quarterline.plans.prices_sql import CLEAN_SECURITIES_CTE, REFRESH_PRICES_CTE


def beta_ctes(prices_view: str) -> str:
    return f"""
daily AS (
  SELECT ticker, date, avg(close) AS close FROM {prices_view}
  WHERE close IS NOT NULL GROUP BY ticker, date
),
calendar AS (
  SELECT date, close AS m,
         last_day((date_trunc('quarter', date) + INTERVAL 2 MONTH)::DATE) AS period
  FROM market WHERE date >= DATE '2008-10-01' AND date IN (SELECT date FROM daily)
),
cal_ret AS (
  SELECT date, period, m / lag(m) OVER (PARTITION BY period ORDER BY date) - 1 AS mret
  FROM calendar
),
tq AS (
  SELECT d.ticker, c.period, min(d.date) AS d1
  FROM daily d JOIN calendar c ON c.date = d.date GROUP BY d.ticker, c.period
),
grid AS (
  SELECT tq.ticker, tq.period, c.date, c.mret
  FROM tq JOIN cal_ret c ON c.period = tq.period AND c.date >= tq.d1
),
filled AS (
  SELECT g.ticker, g.period, g.date, g.mret,
         last_value(d.close IGNORE NULLS) OVER (
           PARTITION BY g.ticker, g.period ORDER BY g.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff
  FROM grid g LEFT JOIN daily d ON d.ticker = g.ticker AND d.date = g.date
),
rets AS (
  SELECT *, ff / lag(ff) OVER (PARTITION BY ticker, period ORDER BY date) - 1 AS r FROM filled
),
stats AS (
  SELECT ticker, period,
         count(*) FILTER (WHERE r IS NOT NULL AND mret IS NOT NULL) AS n_paired,
         covar_samp(r, mret) AS cov_market, var_samp(r) AS var_ticker
  FROM rets GROUP BY ticker, period
),
mvar AS (SELECT period, var_samp(mret) AS var_market FROM cal_ret GROUP BY period),
beta_tickers AS (SELECT DISTINCT ticker FROM daily),
beta_quarters AS (SELECT DISTINCT period FROM calendar),
return_covariance AS (
  SELECT q.period, t.ticker, coalesce(s.n_paired, 0) AS n_paired, s.cov_market,
         s.var_ticker, v.var_market
  FROM beta_tickers t CROSS JOIN beta_quarters q
  LEFT JOIN stats s ON s.ticker = t.ticker AND s.period = q.period
  LEFT JOIN mvar v ON v.period = q.period
),
beta_table AS (
  SELECT period, ticker, cov_market / var_market AS beta,
         last_day((period + INTERVAL 3 MONTH)::DATE) AS next_period
  FROM return_covariance
)"""


RISK_CTES = "WITH " + REFRESH_PRICES_CTE + "," + beta_ctes("refresh_prices")

BETA_TABLE_SQL = RISK_CTES + " SELECT * FROM beta_table"

RETURN_COVARIANCE_SQL = RISK_CTES + " SELECT * FROM return_covariance"

BETA_BY_SECTOR_SQL = RISK_CTES + "," + CLEAN_SECURITIES_CTE + """
SELECT s.sector, b.period, count(*) AS tickers, count(b.beta) AS with_beta,
       avg(b.beta) AS mean_beta, min(b.beta) AS min_beta, max(b.beta) AS max_beta
FROM beta_table b JOIN clean_securities s ON s.ticker = b.ticker
GROUP BY s.sector, b.period"""
