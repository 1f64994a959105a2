"""DuckDB SQL stating the persistence-forecast results over the input tables.

The learned models depend on a seeded split and on training, which SQL does
not state; their jobs are checked by laws and by brute-force comparisons in
the tests instead.
"""

from quarterline.plans.prices_sql import CLASSED_QUARTERS_CTE, QUARTER_END_PRICES_CTES

# Classed (ticker, period) rows, each paired with the same ticker's
# row whose next_period is its period: (true class, predicted class).
PERSISTENCE_PAIRS_CTES = QUARTER_END_PRICES_CTES + "," + CLASSED_QUARTERS_CTE + """,
classed AS (
  SELECT ticker, period, next_period, return_type AS cls
  FROM classed_quarters WHERE return_type IS NOT NULL
),
pairs AS (
  SELECT a.cls AS true_label, b.cls AS predicted_label
  FROM classed a JOIN classed b ON a.ticker = b.ticker AND b.next_period = a.period
),
labels(label, i) AS (
  VALUES ('high_negative', 0), ('negative', 1), ('no_return', 2), ('positive', 3),
         ('high_positive', 4)
)"""

PERSISTENCE_CONFUSION_SQL = PERSISTENCE_PAIRS_CTES + """,
cells AS (
  SELECT t.label AS true_label, p.label AS predicted_label, t.i AS ti, p.i AS pi,
         (SELECT count(*) FROM pairs WHERE true_label = t.label
                                      AND predicted_label = p.label) AS n
  FROM labels t CROSS JOIN labels p
)
SELECT true_label, predicted_label, n,
       n / CASE WHEN sum(n) OVER (PARTITION BY true_label) = 0 THEN 1
                ELSE sum(n) OVER (PARTITION BY true_label) END AS by_true,
       n / CASE WHEN sum(n) OVER (PARTITION BY predicted_label) = 0 THEN 1
                ELSE sum(n) OVER (PARTITION BY predicted_label) END AS by_predicted
FROM cells ORDER BY ti, pi"""

PERSISTENCE_SCORES_SQL = PERSISTENCE_PAIRS_CTES + """,
per_label AS (
  SELECT l.label,
         (SELECT count(*) FROM pairs WHERE true_label = l.label) AS true_n,
         (SELECT count(*) FROM pairs WHERE predicted_label = l.label) AS pred_n,
         (SELECT count(*) FROM pairs WHERE predicted_label = l.label
                                      AND true_label = l.label) AS hit_n
  FROM labels l
)
SELECT (SELECT count(*) FROM pairs) AS pairs,
       (SELECT avg(CASE WHEN true_label = predicted_label THEN 1.0 ELSE 0.0 END)
        FROM pairs) AS accuracy,
       sum(true_n * CASE WHEN pred_n > 0 THEN hit_n / pred_n ELSE 0 END) / sum(true_n)
         AS weighted_precision
FROM per_label"""
