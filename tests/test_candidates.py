import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarterline import jobs
from quarterline.plans.candidates import CANDIDATE_RATIOS, feature_separation
from quarterline.plans.dataset import FEATURE_COLUMNS
from quarterline.plans.models import weighted_confusion
from quarterline.plans.recovery import recover_figures
from quarterline.plans.risk import predict_betas


def test_separation_is_the_largest_gap_of_cumulative_shares(spark):
    def table(columns):
        rows = [("high_positive", 1.0), ("high_positive", 2.0), ("high_negative", 2.0),
                ("high_negative", float("inf")), ("negative", 0.0), ("high_negative", None)]
        df = spark.createDataFrame(rows, "return_type string, x double")
        return df.select("return_type", *[(F.col("x") if c == columns[0] else F.lit(None).cast("double")).alias(c)
                                          for c in columns])

    rows = {r.feature: r for r in feature_separation(table(FEATURE_COLUMNS), table(CANDIDATE_RATIOS)).collect()}
    assert len(rows) == 12
    assert tuple(rows["beta"]) == ("beta", 2, 2, 0.5, 1)
    assert rows["profit_margin"]["rank"] == 2 and rows["asset_turnover"].gap is None


def test_candidate_ratios_keep_the_panel_rows(spark, sf001):
    ratios = jobs.build_candidate_ratios(spark, sf001)
    panel = jobs.build_dataset_from_history(spark, sf001)
    keys = ["adsh", "ticker", "period"]
    assert {tuple(r) for r in panel.select(keys).collect()} <= {tuple(r) for r in ratios.select(keys).collect()}
    assert ratios.where("current_ratio is not null").count() > 0


def test_predicted_betas_use_earlier_quarters_and_beat_the_last_one(spark, sf001):
    betas = jobs.beta_table(spark, sf001).checkpoint()
    rows = predict_betas(betas).checkpoint()
    assert rows.where("predicted_beta is null").count() == 0
    errors = rows.dropna().agg(F.avg(F.pow(F.col("predicted_beta") - F.col("beta"), 2)),
                               F.avg(F.pow(F.col("previous_beta") - F.col("beta"), 2))).first()
    assert errors[0] < errors[1]
    cut = dt.date(2015, 3, 31)
    changed = predict_betas(betas.withColumn("beta", F.when(F.col("period") >= F.lit(cut), 9.0).otherwise(F.col("beta"))))

    def until(df):
        return {(r.ticker, r.period): pytest.approx(r.predicted_beta) for r in df.where(F.col("period") <= F.lit(cut)).collect()}
    assert until(changed) == {k: v.expected for k, v in until(rows).items()}


def test_missing_figures_come_from_other_numbers(spark):
    def filing(adsh, form, period):
        return (adsh, "2017q1", "1", "ACME", "US", form, period, "2016", "20170201")

    filings = spark.createDataFrame(
        [filing("k", "10-K", "20161231"), filing("q", "10-Q", "20160930"), filing("o", "10-Q", "20161231")],
        "adsh string, archive string, cik string, name string, countryinc string, form string, "
        "period string, fy string, filed string")
    numbers = [("k", "NetIncomeLoss", "20161231", "4", "USD", 100.0), ("q", "NetIncomeLoss", "20160930", "3", "USD", 60.0),
               ("k", "StockholdersEquity", "20161231", "0", "USD", 30.0),
               ("k", "LiabilitiesAndStockholdersEquity", "20161231", "0", "USD", 80.0),
               ("k", "WeightedAverageNumberOfSharesOutstandingBasic", "20161231", "4", "shares", 10.0),
               ("o", "LiabilitiesAndStockholdersEquity", "20161231", "0", "USD", 1.0),
               ("o", "LiabilitiesAndStockholdersEquity", "20161231", "0", "USD", 2.0)]
    facts = spark.createDataFrame([("2017q1", *n, "0x00000000", "0") for n in numbers],
                                  "archive string, adsh string, tag string, ddate string, qtrs string, "
                                  "uom string, value double, dimh string, iprx string")
    rows = {r.adsh: r for r in recover_figures(filings, facts).collect()}
    assert set(rows) == {"k", "o"}
    k = rows["k"]
    assert (k.assets, k.net_income_loss, k.earnings_per_share_basic, k.liabilities, k.recovered) == (80, 40, 4, 50, 5)
    assert rows["o"].assets is None and rows["o"].recovered == 0


def test_weighted_confusion_laws(spark, sf001):
    quarters = jobs.quarter_end_prices(spark, sf001).checkpoint()
    by_move = weighted_confusion(quarters).collect()
    assert len(by_move) == 25
    assert sum(r.share for r in by_move) == pytest.approx(len({r.predicted_label for r in by_move if r.weight > 0}))
    plain = jobs.persistence_confusion(spark, sf001).collect()
    raw = weighted_confusion(quarters, normalize=None).collect()
    assert [(r.true_label, r.predicted_label) for r in raw] == [(r.true_label, r.predicted_label) for r in plain]
    assert all((r.weight > 0) <= (p.n > 0) and r.share == r.weight for r, p in zip(raw, plain))
