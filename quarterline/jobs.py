"""One entry point per job: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the input tables (``filings``, ``facts``,
``securities``, ``prices``, ``market``, ``quotes``) as Parquet.  Each entry
point reads the tables it needs and returns the job's result lazily; jobs
whose purpose is to store stages write them under the session's shared folder
(``spark.checkpoint.dir``) and return the stored result.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions import parse_compact_date
from quarterline.plans import filings as FL
from quarterline.plans import forecast
from quarterline.plans import prices as P
from quarterline.plans import risk as R
from quarterline.plans import dataset as D
from quarterline.plans import explore as X
from quarterline.plans import models as M
from quarterline.plans.candidates import (
    CANDIDATE_TAGS, FURTHER_TAGS, candidate_ratios, feature_separation as separation)
from quarterline.plans.recovery import recover_figures
from quarterline.plans.staged import build_dataset_stages, refresh_stored_prices, store_merged_filings
from quarterline.session import run_dir, stored
from quarterline.sources import InputTables, TableStore


def _tables(spark: SparkSession, root: str) -> InputTables:
    return InputTables(spark, root)


# ---------------------------------------------------------------- prices

def refreshed_prices(t: InputTables) -> DataFrame:
    return P.refresh_prices(P.clean_prices(t.prices), t.quotes)


def merged_prices(t: InputTables) -> DataFrame:
    """Refreshed prices, unsorted.  They aren't stored: quarter ends need only a few
    days of them and betas one pass, so reading the history again costs less."""
    history = P.clean_prices(t.prices)
    return P.merge_price_history(P.pull_new_quotes(history, t.quotes), history)


def quarter_prices(t: InputTables, prices: DataFrame | None = None) -> DataFrame:
    prices = merged_prices(t) if prices is None else prices
    return P.quarter_end_prices(prices, P.clean_securities(t.securities))


def clean_securities(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_securities(_tables(spark, root).securities)


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_prices(_tables(spark, root).prices)


def refresh_prices(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Add the new quotes to the price table stored in ``store_dir``, or to the
    cleaned history where none is stored yet, and return the stored result.  By
    default the table goes to a fresh folder under the shared one."""
    t = _tables(spark, root)
    store = TableStore(spark, store_dir or run_dir(spark, "refresh_prices"))
    return refresh_stored_prices(store, t.prices, t.quotes)


def quarter_end_prices(spark: SparkSession, root: str) -> DataFrame:
    return quarter_prices(_tables(spark, root))


def quarter_return_classes(spark: SparkSession, root: str) -> DataFrame:
    return P.quarter_return_classes(quarter_prices(_tables(spark, root)))


def sector_return_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.sector_return_class_counts(quarter_prices(_tables(spark, root)))


def price_quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return P.price_quality_report(t.prices, t.securities)


def ticker_quarter_coverage(spark: SparkSession, root: str) -> DataFrame:
    return P.ticker_quarter_coverage(merged_prices(_tables(spark, root)))


def late_quote_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return P.late_quote_report(P.clean_prices(t.prices), t.quotes)


# --------------------------------------------------------------- filings

def clean_submissions(spark: SparkSession, root: str) -> DataFrame:
    return FL.clean_submissions(_tables(spark, root).filings)


def clean_facts(spark: SparkSession, root: str) -> DataFrame:
    return FL.clean_facts(_tables(spark, root).facts)


def build_filings(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Merge all archives and return the stored result, which replaces the merged
    table in ``store_dir``; by default it goes to a fresh folder."""
    t = _tables(spark, root)
    store = TableStore(spark, store_dir or run_dir(spark, "build_filings"))
    return store_merged_filings(store, t.filings, t.facts)


def dropped_submissions(spark: SparkSession, root: str) -> DataFrame:
    return FL.dropped_submissions(_tables(spark, root).filings)


def duplicate_fact_cells(spark: SparkSession, root: str) -> DataFrame:
    return FL.duplicate_fact_cells(_tables(spark, root).facts)


def filing_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return FL.filing_funnel(t.filings, t.facts)


def tag_availability(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return FL.tag_availability(t.filings, t.facts)


def ratio_availability(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return FL.ratio_availability(t.filings, t.facts)


def recover_filing_figures(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return recover_figures(t.filings, t.facts)


# ------------------------------------------------------------------ risk

def betas(t: InputTables, prices: DataFrame | None = None) -> DataFrame:
    prices = merged_prices(t) if prices is None else prices
    return R.beta_table(prices, t.market)


def beta_table(spark: SparkSession, root: str) -> DataFrame:
    return betas(_tables(spark, root))


def return_covariance(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return R.return_covariance(merged_prices(t), t.market)


def beta_by_sector(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return R.beta_by_sector(betas(t), P.clean_securities(t.securities))


def predict_beta(spark: SparkSession, root: str) -> DataFrame:
    return R.predict_betas(stored(betas(_tables(spark, root)), "betas"))


# ------------------------------------------------------------- dataset

def panel(t: InputTables) -> DataFrame:
    """The 16-column panel over refreshed prices."""
    prices = merged_prices(t)
    return D.build_dataset(FL.build_filings(t.filings, t.facts), quarter_prices(t, prices),
                           betas(t, prices))


def history_panel(t: InputTables) -> DataFrame:
    """The panel over the stored price history alone (no quote feed)."""
    prices = P.clean_prices(t.prices)
    securities = P.clean_securities(t.securities)
    return D.build_dataset(FL.build_filings(t.filings, t.facts),
                           P.quarter_end_prices(prices, securities),
                           R.beta_table(prices, t.market))


def features(t: InputTables) -> DataFrame:
    """The feature table, written once: its readers need it several times."""
    return stored(D.build_features(panel(t)), "features")


def build_dataset(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Run every stage in order, store each and return the stored panel.  The
    stages replace those in ``store_dir``; by default they go to a fresh folder
    under the shared one."""
    store = TableStore(spark, store_dir or run_dir(spark, "build_dataset"))
    return build_dataset_stages(_tables(spark, root), store)


def build_dataset_from_history(spark: SparkSession, root: str) -> DataFrame:
    return history_panel(_tables(spark, root))


def build_features(spark: SparkSession, root: str) -> DataFrame:
    return D.build_features(panel(_tables(spark, root)))


def unmatched_filings(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    prices = merged_prices(t)
    securities = P.clean_securities(t.securities)
    return D.unmatched_filings(FL.build_filings(t.filings, t.facts), securities,
                               P.quarter_end_prices(prices, securities),
                               R.beta_table(prices, t.market))


def sector_quarter_returns(spark: SparkSession, root: str) -> DataFrame:
    return D.sector_quarter_returns(panel(_tables(spark, root)))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return D.column_profile(panel(_tables(spark, root)))


def describe_panel(spark: SparkSession, root: str) -> DataFrame:
    return D.describe_panel(stored(panel(_tables(spark, root)), "panel"))


def head_rows(spark: SparkSession, root: str) -> DataFrame:
    return D.head_rows(panel(_tables(spark, root)))


def _candidate_ratios(t: InputTables, prices: DataFrame) -> DataFrame:
    filings = FL.build_filings(t.filings, t.facts, CANDIDATE_TAGS)
    return candidate_ratios(D.build_dataset(filings, quarter_prices(t, prices), betas(t, prices),
                                            tuple(FURTHER_TAGS.values())))


def build_candidate_ratios(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return _candidate_ratios(t, merged_prices(t))


def feature_separation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return separation(features(t), stored(_candidate_ratios(t, merged_prices(t)), "ratios"))


# ------------------------------------------------------------- explore

def select_numeric_features(spark: SparkSession, root: str) -> DataFrame:
    return X.select_numeric(features(_tables(spark, root)))


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    return X.describe_features(features(_tables(spark, root)))


def describe_features_by_class(spark: SparkSession, root: str) -> DataFrame:
    return X.describe_features_by_class(features(_tables(spark, root)))


def approx_describe_features(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_describe_features(features(_tables(spark, root)))


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    return X.iqr_fences(features(_tables(spark, root)))


def filter_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return X.filter_iqr_outliers(features(_tables(spark, root)))


def approx_iqr_outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_iqr_outlier_filter(features(_tables(spark, root)))


def melt_features(spark: SparkSession, root: str) -> DataFrame:
    return X.melt_features(features(_tables(spark, root)))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    return X.class_counts(features(_tables(spark, root)))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return X.box_stats(features(_tables(spark, root)))


def class_density(spark: SparkSession, root: str) -> DataFrame:
    return X.class_density(features(_tables(spark, root)))


def pair_bins(spark: SparkSession, root: str) -> DataFrame:
    return X.pair_bins(features(_tables(spark, root)))


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    return X.sample_rows(features(_tables(spark, root)))


# ---------------------------------------------------------------- models

def persistence_confusion(spark: SparkSession, root: str) -> DataFrame:
    return M.persistence_confusion(quarter_prices(_tables(spark, root)))


def persistence_scores(spark: SparkSession, root: str) -> DataFrame:
    return M.persistence_scores(quarter_prices(_tables(spark, root)))


def weighted_confusion(spark: SparkSession, root: str) -> DataFrame:
    return M.weighted_confusion(quarter_prices(_tables(spark, root)))


def model_matrix(spark: SparkSession, root: str) -> "M.ModelMatrix":
    return M.model_matrix(features(_tables(spark, root)))


def prepare_model_matrix(spark: SparkSession, root: str) -> DataFrame:
    return model_matrix(spark, root).frame.select("adsh", "return_type", "split", "features")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return M.fold_counts(M.stratified_folds(model_matrix(spark, root).train()))


def majority_baseline_eval(spark: SparkSession, root: str) -> DataFrame:
    return M.majority_eval(model_matrix(spark, root))


def knn_eval(spark: SparkSession, root: str) -> DataFrame:
    return M.knn_eval(model_matrix(spark, root))


def random_forest_eval(spark: SparkSession, root: str) -> DataFrame:
    return M.random_forest_eval(model_matrix(spark, root))


def svm_eval(spark: SparkSession, root: str) -> DataFrame:
    return M.svm_eval(model_matrix(spark, root))


def evaluate_any_classifier(spark: SparkSession, root: str, classifier=None,
                            name: str = "logistic_regression") -> DataFrame:
    """Test scores of ``classifier``, any Spark ML classifier; by default a
    logistic regression."""
    from pyspark.ml.classification import LogisticRegression
    return M.classifier_eval(model_matrix(spark, root), classifier or LogisticRegression(), name)


def knn_neighbour_table(spark: SparkSession, root: str) -> DataFrame:
    return M.neighbour_table(model_matrix(spark, root))


def knn_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Every k-NN setting by its rank.  The best one is fitted on all training
    rows and stored under the shared folder."""
    mm = model_matrix(spark, root)
    grid = M.knn_grid_search(mm.train()).checkpoint()
    M.save_model(spark, mm, M.refit_knn(mm, M.best_candidate(grid)), run_dir(spark, "best_knn"))
    return grid


def tune_any_classifier(spark: SparkSession, root: str, candidates: list[tuple] | None = None,
                        scoring: str = "accuracy") -> DataFrame:
    """Rank ``candidates``, pairs of a Spark ML classifier and its settings, store
    the best and score the test rows with the stored copy.  By default, logistic
    regressions with three penalties and a wide k-NN."""
    from pyspark.ml.classification import LogisticRegression
    from quarterline.operators.nearest_classifier import NearestNeighbours
    regression, knn = LogisticRegression(maxIter=50), NearestNeighbours()
    candidates = candidates or [*((regression, {regression.regParam: r}) for r in (0.0, 0.01, 0.1)),
                                (knn, {knn.k: 31})]
    return M.tune_classifier(model_matrix(spark, root), candidates, run_dir(spark, "tuned_model"),
                             scoring=scoring)


def tuned_knn_report(spark: SparkSession, root: str) -> DataFrame:
    return M.tuned_knn_report(model_matrix(spark, root))


def save_and_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Tune, store the model under the shared folder, then score every
    feature row with the model as read back from storage."""
    rows = features(_tables(spark, root))
    mm = M.model_matrix(rows)
    best = M.best_candidate(M.knn_grid_search(mm.train()))
    path = M.save_model(spark, mm, M.refit_knn(mm, best), run_dir(spark, "knn_model"))
    return M.score_with_saved_model(spark, path, rows)


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    return M.compare_models(model_matrix(spark, root))


def _known_by(t: InputTables, as_of: dt.date) -> SimpleNamespace:
    """The input tables as they were on ``as_of``: no later filing, none of its
    facts, and no later price."""
    day, filed = F.lit(as_of), parse_compact_date("filed")
    later = t.filings.where(filed > day).select("adsh").distinct()
    return SimpleNamespace(
        filings=t.filings.where(F.coalesce(filed <= day, F.lit(True))),
        facts=t.facts.join(later, "adsh", "left_anti"), securities=t.securities,
        **{name: getattr(t, name).where(F.col("date") <= day)
           for name in ("prices", "quotes", "market")})


def forecast_open_quarter(spark: SparkSession, root: str,
                          as_of: dt.date = forecast.AS_OF) -> DataFrame:
    """Return classes forecast for the quarter that is running on ``as_of``."""
    return forecast.forecast_open_quarter(panel(_known_by(_tables(spark, root), as_of)), as_of)


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well each quarter is predicted from the quarters before it."""
    return forecast.walk_forward_backtest(panel(_tables(spark, root)))


# ------------------------------------------------------------- streaming

def stream_filing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The merged filings table after every archive has been streamed into it."""
    from quarterline.sources.tables import table_path
    from quarterline.streaming import FilingStream
    stream = FilingStream(spark, run_dir(spark, "stream_filing_ingest"),
                          _tables(spark, root).deliveries)
    stream.run(table_path(root, "filings"), table_path(root, "facts"))
    return stream.table()


def _price_stream(spark: SparkSession, root: str, job: str, derive: tuple[str, ...]):
    from quarterline.sources.tables import table_path
    from quarterline.streaming import PriceStream
    t = _tables(spark, root)
    stream = PriceStream(spark, run_dir(spark, job), derive=derive)
    stream.start(P.clean_prices(t.prices), securities=P.clean_securities(t.securities),
                 market=t.market)
    stream.run(table_path(root, "quotes"))
    return stream


def stream_price_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The price table after the quote feed has been streamed into it."""
    return _price_stream(spark, root, "stream_price_refresh", ()).table("prices")


def stream_quarter_end_prices(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-end prices maintained batch by batch while quotes stream in."""
    stream = _price_stream(spark, root, "stream_quarter_end_prices", ("quarter_end_prices",))
    return stream.table("quarter_end_prices")


def stream_beta_table(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly betas maintained batch by batch while quotes stream in."""
    return _price_stream(spark, root, "stream_beta_table", ("beta_table",)).table("beta_table")
