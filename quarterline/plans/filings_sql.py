"""DuckDB SQL stating the results of the filing jobs over the input tables."""

DEFAULT_TAG_LIST = ("'Assets', 'EarningsPerShareBasic', 'Liabilities', 'NetIncomeLoss', "
                    "'StockholdersEquity', 'WeightedAverageNumberOfSharesOutstandingBasic'")

CLEAN_SUBMISSIONS_CTE = """
subs AS (
  SELECT adsh, archive, cik, name, countryinc, form,
         try_strptime(filed, '%Y%m%d')::DATE AS filed,
         try_strptime(period, '%Y%m%d')::DATE AS period, fy
  FROM filings
),
sub_counts AS (
  SELECT archive, period, count(*) AS n FROM subs WHERE period IS NOT NULL
  GROUP BY archive, period
),
sub_modes AS (
  SELECT archive, period FROM sub_counts c
  WHERE n = (SELECT max(n) FROM sub_counts d WHERE d.archive = c.archive)
),
clean_submissions AS (
  SELECT s.* FROM subs s
  WHERE (s.archive, s.period) IN (SELECT (archive, period) FROM sub_modes)
    AND s.form IN ('10-Q', '10-K') AND s.countryinc = 'US'
)"""

CLEAN_FACTS_CTE = f"""
fact_counts AS (
  SELECT archive, ddate, count(*) AS n FROM facts WHERE ddate IS NOT NULL
  GROUP BY archive, ddate
),
fact_modes AS (
  SELECT archive, ddate FROM fact_counts c
  WHERE n = (SELECT max(n) FROM fact_counts d WHERE d.archive = c.archive)
),
fact_distinct AS (
  SELECT DISTINCT archive, adsh, tag, uom, value, ddate, qtrs FROM facts
  WHERE (archive, ddate) IN (SELECT (archive, ddate) FROM fact_modes)
    AND value IS NOT NULL AND qtrs <= '1' AND uom IN ('USD', 'shares')
    AND dimh = '0x00000000' AND iprx = '0' AND tag IN ({DEFAULT_TAG_LIST})
),
fact_cells AS (
  SELECT *, count(*) OVER (PARTITION BY archive, adsh, tag) AS n_cell FROM fact_distinct
),
fact_survivors AS (
  SELECT * FROM fact_cells WHERE NOT (n_cell > 1 AND qtrs = '0')
),
clean_facts AS (
  SELECT archive, adsh,
    max(value) FILTER (WHERE tag = 'Assets') AS assets,
    max(value) FILTER (WHERE tag = 'EarningsPerShareBasic') AS earnings_per_share_basic,
    max(value) FILTER (WHERE tag = 'Liabilities') AS liabilities,
    max(value) FILTER (WHERE tag = 'NetIncomeLoss') AS net_income_loss,
    max(value) FILTER (WHERE tag = 'StockholdersEquity') AS stockholders_equity,
    max(value) FILTER (WHERE tag = 'WeightedAverageNumberOfSharesOutstandingBasic')
      AS weighted_shares_outstanding_basic
  FROM fact_survivors GROUP BY archive, adsh
)"""

BUILD_FILINGS_CTE = CLEAN_SUBMISSIONS_CTE + "," + CLEAN_FACTS_CTE + """,
build_filings AS (
  SELECT s.adsh, s.archive, s.cik, s.name, s.countryinc, s.form, s.filed, s.period, s.fy,
         f.assets, f.earnings_per_share_basic, f.liabilities, f.net_income_loss,
         f.stockholders_equity, f.weighted_shares_outstanding_basic
  FROM clean_submissions s JOIN clean_facts f ON f.adsh = s.adsh
)"""

CLEAN_SUBMISSIONS_SQL = "WITH " + CLEAN_SUBMISSIONS_CTE + " SELECT * FROM clean_submissions"

CLEAN_FACTS_SQL = "WITH " + CLEAN_FACTS_CTE + " SELECT * FROM clean_facts"

BUILD_FILINGS_SQL = "WITH " + BUILD_FILINGS_CTE + " SELECT * FROM build_filings"

DROPPED_SUBMISSIONS_SQL = "WITH " + CLEAN_SUBMISSIONS_CTE + """
SELECT adsh, archive, form, countryinc, period, reason FROM (
  SELECT s.*, CASE
      WHEN s.period IS NULL
        OR (s.archive, s.period) NOT IN (SELECT (archive, period) FROM sub_modes) THEN 'period'
      WHEN s.form IS NULL OR s.form NOT IN ('10-Q', '10-K') THEN 'form'
      WHEN s.countryinc IS NULL OR s.countryinc <> 'US' THEN 'country' END AS reason
  FROM subs s
) WHERE reason IS NOT NULL"""

DUPLICATE_FACT_CELLS_SQL = "WITH " + CLEAN_FACTS_CTE + """
SELECT archive, adsh, tag, count(*) AS n_rows,
       count(*) FILTER (WHERE qtrs = '0') AS n_instant,
       CASE WHEN count(*) FILTER (WHERE qtrs <> '0') = 1 THEN 'kept'
            WHEN count(*) FILTER (WHERE qtrs <> '0') = 0 THEN 'vanished'
            ELSE 'conflict' END AS outcome,
       CASE WHEN count(*) FILTER (WHERE qtrs <> '0') = 1
            THEN max(value) FILTER (WHERE qtrs <> '0') END AS value
FROM fact_distinct GROUP BY archive, adsh, tag HAVING count(*) >= 2"""

FILING_FUNNEL_SQL = "WITH " + BUILD_FILINGS_CTE + f""",
archives AS (SELECT archive FROM filings UNION SELECT archive FROM facts),
s AS (
  SELECT archive, count(*) AS sub_rows,
         count(*) FILTER (WHERE (archive, period) IN (SELECT (archive, period) FROM sub_modes))
           AS sub_modal,
         count(*) FILTER (WHERE (archive, period) IN (SELECT (archive, period) FROM sub_modes)
                          AND form IN ('10-Q', '10-K') AND countryinc = 'US') AS sub_kept
  FROM subs GROUP BY archive
),
f AS (
  SELECT archive, count(*) AS fact_rows,
         count(*) FILTER (WHERE (archive, ddate) IN (SELECT (archive, ddate) FROM fact_modes))
           AS fact_modal,
         count(*) FILTER (WHERE (archive, ddate) IN (SELECT (archive, ddate) FROM fact_modes)
           AND value IS NOT NULL AND qtrs <= '1' AND uom IN ('USD', 'shares')
           AND dimh = '0x00000000' AND iprx = '0' AND tag IN ({DEFAULT_TAG_LIST})) AS fact_kept
  FROM facts GROUP BY archive
),
w AS (SELECT archive, count(DISTINCT adsh) AS fact_filings FROM clean_facts GROUP BY archive),
j AS (SELECT archive, count(*) AS joined FROM build_filings GROUP BY archive)
SELECT a.archive, coalesce(sub_rows, 0) AS sub_rows, coalesce(sub_modal, 0) AS sub_modal,
       coalesce(sub_kept, 0) AS sub_kept, coalesce(fact_rows, 0) AS fact_rows,
       coalesce(fact_modal, 0) AS fact_modal, coalesce(fact_kept, 0) AS fact_kept,
       coalesce(fact_filings, 0) AS fact_filings, coalesce(joined, 0) AS joined
FROM archives a
LEFT JOIN s ON s.archive IS NOT DISTINCT FROM a.archive
LEFT JOIN f ON f.archive IS NOT DISTINCT FROM a.archive
LEFT JOIN w ON w.archive IS NOT DISTINCT FROM a.archive
LEFT JOIN j ON j.archive IS NOT DISTINCT FROM a.archive"""

REPORTED_TAGS_CTE = CLEAN_SUBMISSIONS_CTE + """,
reported AS (
  SELECT DISTINCT f.archive, f.adsh, f.tag FROM facts f
  WHERE f.value IS NOT NULL AND f.qtrs IN ('0', '1') AND f.uom IN ('USD', 'shares')
    AND f.dimh = '0x00000000' AND f.iprx = '0' AND f.version IS DISTINCT FROM f.adsh
    AND (f.archive, f.adsh) IN (SELECT (archive, adsh) FROM clean_submissions)
),
kept AS (SELECT archive, count(*) AS kept FROM clean_submissions GROUP BY archive)"""

TAG_AVAILABILITY_SQL = "WITH " + REPORTED_TAGS_CTE + """
SELECT r.archive, r.tag, count(*) AS filings, k.kept, count(*) / k.kept AS share
FROM reported r JOIN kept k ON k.archive = r.archive
GROUP BY r.archive, r.tag, k.kept"""

RATIO_AVAILABILITY_SQL = "WITH " + REPORTED_TAGS_CTE + """,
ratio_inputs(ratio, tag) AS (VALUES
  ('price_to_earnings', 'EarningsPerShareBasic'),
  ('price_to_book', 'StockholdersEquity'),
  ('price_to_book', 'WeightedAverageNumberOfSharesOutstandingBasic'),
  ('return_on_assets', 'NetIncomeLoss'), ('return_on_assets', 'Assets'),
  ('return_on_equity', 'NetIncomeLoss'), ('return_on_equity', 'StockholdersEquity'),
  ('debt_to_equity', 'Liabilities'), ('debt_to_equity', 'StockholdersEquity'),
  ('profit_margin', 'NetIncomeLoss'), ('profit_margin', 'Revenues'),
  ('current_ratio', 'AssetsCurrent'), ('current_ratio', 'LiabilitiesCurrent'),
  ('quick_ratio', 'AssetsCurrent'), ('quick_ratio', 'InventoryNet'),
  ('quick_ratio', 'LiabilitiesCurrent'),
  ('asset_turnover', 'Revenues'), ('asset_turnover', 'Assets'),
  ('operating_cash_flow_ratio', 'NetCashProvidedByUsedInOperatingActivities'),
  ('operating_cash_flow_ratio', 'LiabilitiesCurrent'),
  ('price_cash_flow_ratio', 'NetCashProvidedByUsedInOperatingActivities'),
  ('price_cash_flow_ratio', 'WeightedAverageNumberOfSharesOutstandingBasic')
),
needs AS (SELECT ratio, count(*) AS n_inputs FROM ratio_inputs GROUP BY ratio),
has AS (
  SELECT r.archive, i.ratio, r.adsh FROM reported r JOIN ratio_inputs i ON i.tag = r.tag
  GROUP BY r.archive, i.ratio, r.adsh
  HAVING count(*) = (SELECT n_inputs FROM needs WHERE needs.ratio = i.ratio)
)
SELECT k.archive, n.ratio,
       (SELECT count(*) FROM has h WHERE h.archive = k.archive AND h.ratio = n.ratio) AS filings,
       k.kept,
       (SELECT count(*) FROM has h WHERE h.archive = k.archive AND h.ratio = n.ratio) / k.kept
         AS share
FROM kept k, needs n"""
