"""Candidate model features: further ratios, and how well each feature tells
high gains from high losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions import ieee_div, log_return, return_class
from quarterline.operators import stats
from quarterline.operators.quantiles import running_counts
from quarterline.plans.dataset import FEATURE_COLUMNS
from quarterline.plans.filings import DEFAULT_TAGS

FURTHER_TAGS = {
    "Revenues": "revenues",
    "AssetsCurrent": "current_assets",
    "LiabilitiesCurrent": "current_liabilities",
    "InventoryNet": "inventory",
    "NetCashProvidedByUsedInOperatingActivities": "operating_cash_flow",
}
CANDIDATE_TAGS = {**DEFAULT_TAGS, **FURTHER_TAGS}
CANDIDATE_RATIOS = ["profit_margin", "current_ratio", "quick_ratio", "asset_turnover",
                    "operating_cash_flow_ratio", "price_cash_flow_ratio"]


def candidate_ratios(panel: DataFrame) -> DataFrame:
    """Margin, liquidity, turnover and cash-flow ratios of every panel row.

    ``panel`` also holds the columns of ``FURTHER_TAGS``.  Values are used as
    reported: a ratio with a missing input is null and its row stays.
    """
    quick_assets = F.col("current_assets") - F.col("inventory")
    cash_per_share = ieee_div("operating_cash_flow", "weighted_shares_outstanding_basic")
    return panel.select(
        "adsh", "ticker", "period",
        return_class(log_return("stock_price", "next_period_price")).alias("return_type"),
        ieee_div("net_income_loss", "revenues").alias("profit_margin"),
        ieee_div("current_assets", "current_liabilities").alias("current_ratio"),
        ieee_div(quick_assets, "current_liabilities").alias("quick_ratio"),
        ieee_div("revenues", "assets").alias("asset_turnover"),
        ieee_div("operating_cash_flow", "current_liabilities").alias("operating_cash_flow_ratio"),
        ieee_div("stock_price", cash_per_share).alias("price_cash_flow_ratio"))


def feature_separation(features: DataFrame, ratios: DataFrame) -> DataFrame:
    """Each feature's largest gap between the cumulative shares of high gains
    and of high losses (the two-sample Kolmogorov-Smirnov distance), with its
    rank.  Missing values are left out for their feature only."""
    def values(df: DataFrame, columns: list[str]) -> DataFrame:
        return stats.melt(df, ["return_type"], columns, variable="feature")

    rows = (values(features, FEATURE_COLUMNS).unionByName(values(ratios, CANDIDATE_RATIOS))
            .where(F.col("value").isNotNull()
                   & F.col("return_type").isin("high_positive", "high_negative")))
    running = running_counts(rows, ["feature"], {
        "gains": F.count_if(F.col("return_type") == "high_positive"),
        "losses": F.count_if(F.col("return_type") == "high_negative")})
    totals = rows.groupBy("feature").agg(
        F.count_if(F.col("return_type") == "high_positive").alias("n_high_positive"),
        F.count_if(F.col("return_type") == "high_negative").alias("n_high_negative"))
    gap = F.abs(F.try_divide("upto_gains", "n_high_positive")
                - F.try_divide("upto_losses", "n_high_negative"))
    gaps = running.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.max(gap).alias("gap"))
    names = features.sparkSession.createDataFrame(
        [(c,) for c in [*FEATURE_COLUMNS, *CANDIDATE_RATIOS]], "feature string")
    # One row per feature.
    order = Window.orderBy(F.desc_nulls_last("gap"), "feature")
    return names.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", F.coalesce("n_high_positive", F.lit(0)).cast("bigint").alias("n_high_positive"),
        F.coalesce("n_high_negative", F.lit(0)).cast("bigint").alias("n_high_negative"), "gap",
        F.row_number().over(order).cast("int").alias("rank"))
