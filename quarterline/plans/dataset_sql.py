"""DuckDB SQL stating the panel, feature and exploration jobs."""

from quarterline.plans.filings_sql import BUILD_FILINGS_CTE
from quarterline.plans.prices_sql import (
    CLEAN_PRICES_CTE, CLEAN_SECURITIES_CTE, REFRESH_PRICES_CTE, RETURN_CLASS_CASE,
    quarter_end_ctes)
from quarterline.plans.risk_sql import beta_ctes

FEATURES = ["beta", "price_to_earnings", "price_to_book", "return_on_assets",
            "return_on_equity", "debt_to_equity"]
VALUES = ["assets", "earnings_per_share_basic", "liabilities", "net_income_loss",
          "stockholders_equity", "weighted_shares_outstanding_basic"]
PANEL = ["adsh", "cik", "name", "ticker", "sector", "period", "stock_price", "next_period",
         "next_period_price", "beta", *VALUES]


def ieee_div(a: str, b: str) -> str:
    """x/0 is +-infinity, 0/0 is null."""
    return (f"(CASE WHEN ({b}) = 0 THEN CASE WHEN ({a}) > 0 THEN 'inf'::DOUBLE "
            f"WHEN ({a}) < 0 THEN '-inf'::DOUBLE END ELSE ({a}) / ({b}) END)")


def panel_ctes(prices_view: str) -> str:
    return (quarter_end_ctes(prices_view) + "," + beta_ctes(prices_view) + ","
            + BUILD_FILINGS_CTE + """,
build_dataset AS (
  SELECT f.adsh, f.cik, f.name, q.ticker, q.sector, f.period, q.stock_price, q.next_period,
         q.next_period_price, b.beta, f.assets, f.earnings_per_share_basic, f.liabilities,
         f.net_income_loss, f.stockholders_equity, f.weighted_shares_outstanding_basic
  FROM build_filings f
  JOIN quarter_end_prices q ON q.name = f.name AND q.period = f.period
  JOIN beta_table b ON b.period = q.period AND b.ticker = q.ticker
)""")


PANEL_CTES = ("WITH " + REFRESH_PRICES_CTE + "," + CLEAN_SECURITIES_CTE + ","
              + panel_ctes("refresh_prices"))

HISTORY_PANEL_CTES = ("WITH " + CLEAN_PRICES_CTE + "," + CLEAN_SECURITIES_CTE + ","
                      + panel_ctes("clean_prices"))

_A = "coalesce(assets, liabilities + stockholders_equity)"
COMPLETE_CTE = f"""
imputed1 AS (
  SELECT * REPLACE ({_A} AS assets) FROM build_dataset
),
imputed2 AS (
  SELECT * REPLACE (coalesce(liabilities, assets - stockholders_equity) AS liabilities)
  FROM imputed1
),
complete AS (
  SELECT * FROM (
    SELECT * REPLACE (coalesce(stockholders_equity, assets - liabilities)
                      AS stockholders_equity) FROM imputed2
  ) WHERE {" AND ".join(f"{c} IS NOT NULL" for c in PANEL)}
)"""

_BOOK = "(assets - liabilities)"
FEATURES_CTE = COMPLETE_CTE + f""",
features AS (
  SELECT adsh, {RETURN_CLASS_CASE} AS return_type, sector, beta,
         CASE WHEN isinf(pe) THEN 0 ELSE pe END AS price_to_earnings,
         {ieee_div("stock_price", ieee_div(_BOOK, "weighted_shares_outstanding_basic"))}
           AS price_to_book,
         {ieee_div("net_income_loss", "assets")} AS return_on_assets,
         {ieee_div("net_income_loss", _BOOK)} AS return_on_equity,
         {ieee_div("liabilities", _BOOK)} AS debt_to_equity
  FROM (
    SELECT *, CASE WHEN stock_price > 0 AND next_period_price > 0
                   THEN ln(next_period_price) - ln(stock_price) END AS r,
           {ieee_div("stock_price", "earnings_per_share_basic")} AS pe
    FROM complete
  )
)"""

FEATURE_CTES = PANEL_CTES + "," + FEATURES_CTE

BUILD_DATASET_SQL = PANEL_CTES + " SELECT * FROM build_dataset"

BUILD_DATASET_FROM_HISTORY_SQL = HISTORY_PANEL_CTES + " SELECT * FROM build_dataset"

BUILD_FEATURES_SQL = FEATURE_CTES + " SELECT * FROM features"

UNMATCHED_FILINGS_SQL = PANEL_CTES + """
SELECT f.adsh, f.name, f.period,
       CASE WHEN f.name NOT IN (SELECT name FROM clean_securities WHERE name IS NOT NULL)
              OR f.name IS NULL THEN 'no_security'
            WHEN NOT EXISTS (SELECT 1 FROM quarter_end_prices q
                             WHERE q.name = f.name AND q.period = f.period)
              THEN 'no_quarter_price'
            ELSE 'no_beta_row' END AS reason
FROM build_filings f
WHERE NOT EXISTS (
  SELECT 1 FROM quarter_end_prices q JOIN beta_table b ON b.period = q.period AND b.ticker = q.ticker
  WHERE q.name = f.name AND q.period = f.period)"""

SECTOR_QUARTER_RETURNS_SQL = PANEL_CTES + """
SELECT sector, period, count(*) AS filings, avg(r) AS mean_log_return,
       avg(CASE WHEN r >= 0.0075 THEN 1.0 ELSE 0.0 END) AS share_positive,
       avg(CASE WHEN r < -0.0075 THEN 1.0 ELSE 0.0 END) AS share_negative
FROM (
  SELECT sector, period, ln(next_period_price) - ln(stock_price) AS r FROM build_dataset
  WHERE stock_price > 0 AND next_period_price > 0
) GROUP BY sector, period"""

_TYPES = {"period": "date", "next_period": "date", "adsh": "string", "cik": "string",
          "name": "string", "ticker": "string", "sector": "string"}
COLUMN_PROFILE_SQL = PANEL_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{_TYPES.get(c, 'double')}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS rows FROM build_dataset"
    for i, c in enumerate(PANEL))


def describe_sql(source: str, cols: list[str], by: list[str] | None = None) -> str:
    """Describe statistics of ``cols`` in the relation ``source``."""
    by = by or []
    keys = "".join(f"{b}, " for b in by)
    parts = "\nUNION ALL\n".join(
        f"SELECT {keys}'{c}' AS variable, {c}::DOUBLE AS value FROM {source}" for c in cols)
    return f"""
SELECT {keys}variable, count(value) AS count,
       CASE WHEN isnan(avg(value)) THEN NULL ELSE avg(value) END AS mean,
       CASE WHEN count(*) FILTER (WHERE isinf(value)) = 0 THEN stddev_samp(value) END AS std,
       min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({parts}) WHERE value IS NOT NULL
GROUP BY {keys}variable"""


DESCRIBE_PANEL_SQL = PANEL_CTES + "," + COMPLETE_CTE + """,
panel_rows AS (
  SELECT *, CASE WHEN stock_price > 0 AND next_period_price > 0
                 THEN ln(next_period_price) - ln(stock_price) END AS log_rate_of_return
  FROM complete
)""" + describe_sql("panel_rows", ["stock_price", "next_period_price", "beta", *VALUES,
                                   "log_rate_of_return"])

HEAD_ROWS_SQL = PANEL_CTES + " SELECT * FROM build_dataset ORDER BY " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in ["adsh", "ticker"] + [p for p in PANEL
                                                         if p not in ("adsh", "ticker")]) \
    + " LIMIT 5"

SELECT_NUMERIC_FEATURES_SQL = FEATURE_CTES + " SELECT " + ", ".join(FEATURES) + " FROM features"

DESCRIBE_FEATURES_SQL = FEATURE_CTES + describe_sql("features", FEATURES)

DESCRIBE_FEATURES_BY_CLASS_SQL = FEATURE_CTES + describe_sql("features", FEATURES,
                                                             ["return_type"])

LONG_FEATURES = "\nUNION ALL\n".join(
    f"SELECT adsh, return_type, '{c}' AS variable, {c} AS value FROM features" for c in FEATURES)

FENCES_CTE = f""",
feature_long AS ({LONG_FEATURES}),
fences AS (
  SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
         quantile_cont(value, 0.25) - 3 * (quantile_cont(value, 0.75)
           - quantile_cont(value, 0.25)) AS lower,
         quantile_cont(value, 0.75) + 3 * (quantile_cont(value, 0.75)
           - quantile_cont(value, 0.25)) AS upper
  FROM feature_long WHERE value IS NOT NULL GROUP BY variable
),
filtered AS (
  SELECT * FROM features WHERE """ + " AND ".join(
    f"coalesce({c} BETWEEN (SELECT lower FROM fences WHERE variable = '{c}') "
    f"AND (SELECT upper FROM fences WHERE variable = '{c}'), false)" for c in FEATURES) + """
)"""

IQR_FENCES_SQL = FEATURE_CTES + FENCES_CTE + " SELECT * FROM fences"

FILTER_IQR_OUTLIERS_SQL = FEATURE_CTES + FENCES_CTE + " SELECT * FROM filtered"

MELT_FEATURES_SQL = FEATURE_CTES + " " + LONG_FEATURES

CLASS_COUNTS_SQL = FEATURE_CTES + """
SELECT return_type, count(*) AS n FROM features GROUP BY return_type
ORDER BY n DESC, return_type ASC"""


def box_stats_sql(source: str) -> str:
    long = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS variable, {c} AS value FROM {source}" for c in FEATURES)
    return f""",
box_long AS (SELECT * FROM ({long}) WHERE value IS NOT NULL),
box_q AS (
  SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM box_long GROUP BY variable
)
SELECT q.variable, q.q1, q.median, q.q3,
       min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1)) AS n_low,
       count(*) FILTER (WHERE l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_high
FROM box_q q JOIN box_long l ON l.variable = q.variable
GROUP BY q.variable, q.q1, q.median, q.q3"""


BOX_STATS_SQL = FEATURE_CTES + box_stats_sql("features")

FILTERED_LONG = "\nUNION ALL\n".join(
    f"SELECT return_type, '{c}' AS variable, {c} AS value FROM filtered" for c in FEATURES)

CLASS_DENSITY_SQL = FEATURE_CTES + FENCES_CTE + f""",
dens_long AS (SELECT * FROM ({FILTERED_LONG}) WHERE value IS NOT NULL),
ranges AS (SELECT variable, min(value) AS lo, max(value) AS hi FROM dens_long GROUP BY variable),
cls AS (
  SELECT variable, return_type, count(*) AS n, stddev_samp(value) AS s
  FROM dens_long GROUP BY variable, return_type
),
dens_grid AS (
  SELECT c.variable, c.return_type, c.n,
         CASE WHEN c.n >= 2 AND c.s > 0 THEN c.s * pow(c.n::DOUBLE, -0.2) END AS h,
         g.j::INTEGER AS grid_index, r.lo + g.j * (r.hi - r.lo) / 99.0 AS x
  FROM cls c JOIN ranges r ON r.variable = c.variable CROSS JOIN range(0, 100) g(j)
)
SELECT g.variable, g.return_type, g.grid_index, g.x,
       CASE WHEN g.h IS NOT NULL THEN
         sum(exp(-0.5 * ((g.x - l.value) / g.h) * ((g.x - l.value) / g.h)) / sqrt(2 * pi()))
         / (g.n * g.h) END AS density
FROM dens_grid g JOIN dens_long l ON l.variable = g.variable AND l.return_type = g.return_type
GROUP BY g.variable, g.return_type, g.grid_index, g.x, g.h, g.n"""


def _bin(c: str) -> str:
    lo, hi = f"(SELECT min({c}) FROM filtered)", f"(SELECT max({c}) FROM filtered)"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0 "
            f"ELSE least(floor(20.0 * ({c} - {lo}) / ({hi} - {lo}))::INTEGER, 19) END")


PAIR_BINS_SQL = FEATURE_CTES + FENCES_CTE + """,
binned AS (SELECT return_type, """ + ", ".join(f"{_bin(c)} AS {c}" for c in FEATURES) + """
  FROM filtered),
pairs AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x_variable, '{y}' AS y_variable, return_type, {x} AS x_bin, {y} AS y_bin "
    f"FROM binned" for i, x in enumerate(FEATURES) for y in FEATURES[i + 1:]) + """)
SELECT x_variable, y_variable, return_type, x_bin, y_bin, count(*) AS n
FROM pairs WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL
GROUP BY x_variable, y_variable, return_type, x_bin, y_bin"""
