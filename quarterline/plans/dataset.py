"""The company-by-quarter panel and the model features built from it.

The panel joins three independent branches: cleaned filings, quarter-end
prices and betas.  Filings meet prices on exact company name and period, then
betas on period and ticker.  Both joins are equi-joins whose keys have one
row per company and quarter on the price side, so they shuffle evenly;
adaptive execution splits any hot key it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.functions import (
    FLAT_RETURN, ieee_div, log_return, replace_infinite, return_class)
from quarterline.operators import stats
from quarterline.plans.filings import DEFAULT_TAGS

VALUE_COLUMNS = list(DEFAULT_TAGS.values())
PANEL_COLUMNS = ["adsh", "cik", "name", "ticker", "sector", "period", "stock_price",
                 "next_period", "next_period_price", "beta", *VALUE_COLUMNS]
FEATURE_COLUMNS = ["beta", "price_to_earnings", "price_to_book", "return_on_assets",
                   "return_on_equity", "debt_to_equity"]
PANEL_SCHEMA = ("adsh string, cik string, name string, ticker string, sector string, "
                "period date, stock_price double, next_period date, "
                "next_period_price double, beta double, "
                + ", ".join(f"{c} double" for c in VALUE_COLUMNS))


def build_dataset(filings: DataFrame, qprices: DataFrame, betas: DataFrame,
                  further: tuple[str, ...] = ()) -> DataFrame:
    """Join wide filings to quarter-end prices (name, period) and betas
    (period, ticker); both inner, every matching combination a row.
    ``further`` names more filing columns to keep."""
    q = qprices.select("name", "period", "ticker", "sector", "stock_price", "next_period",
                       "next_period_price")
    b = betas.select("period", "ticker", "beta")
    joined = filings.join(q, ["name", "period"]).join(b, ["period", "ticker"])
    return joined.select(*PANEL_COLUMNS, *further)


def impute_balance_sheet(df: DataFrame) -> DataFrame:
    """Fill one missing term of assets = liabilities + equity, in order:
    assets, then liabilities, then equity; reported values never change."""
    a, li, e = "assets", "liabilities", "stockholders_equity"
    df = df.withColumn(a, F.coalesce(F.col(a), F.col(li) + F.col(e)))
    df = df.withColumn(li, F.coalesce(F.col(li), F.col(a) - F.col(e)))
    return df.withColumn(e, F.coalesce(F.col(e), F.col(a) - F.col(li)))


def complete_rows(dataset: DataFrame, optional: tuple[str, ...] = ()) -> DataFrame:
    """Imputed panel rows with no missing value in any column but the
    ``optional`` ones."""
    needed = [c for c in PANEL_COLUMNS if c not in optional]
    return impute_balance_sheet(dataset).dropna("any", subset=needed)


def build_features(dataset: DataFrame, further: tuple[str, ...] = (),
                   optional: tuple[str, ...] = ()) -> DataFrame:
    """Return class, sector, beta and the five ratios of complete rows.

    Ratios divide as IEEE doubles; price-to-earnings has its infinities set
    to 0, the others keep them.  Book value is assets minus liabilities, not
    reported equity.  ``further`` names more panel columns to keep, and
    ``optional`` those that may be missing.
    """
    rows = complete_rows(dataset, optional)
    r = log_return("stock_price", "next_period_price")
    book = F.col("assets") - F.col("liabilities")
    return rows.select(
        "adsh",
        return_class(r).alias("return_type"),
        "sector", "beta",
        replace_infinite(ieee_div("stock_price", "earnings_per_share_basic"))
        .alias("price_to_earnings"),
        ieee_div(F.col("stock_price"), ieee_div(book, F.col("weighted_shares_outstanding_basic")))
        .alias("price_to_book"),
        ieee_div("net_income_loss", "assets").alias("return_on_assets"),
        ieee_div(F.col("net_income_loss"), book).alias("return_on_equity"),
        ieee_div(F.col("liabilities"), book).alias("debt_to_equity"),
        *further)


def unmatched_filings(filings: DataFrame, securities: DataFrame, qprices: DataFrame,
                      betas: DataFrame) -> DataFrame:
    """Wide filings that reach no panel row, with the first missing link."""
    names = securities.select("name").where(F.col("name").isNotNull()).distinct() \
        .withColumn("_sec", F.lit(True))
    priced = qprices.select("name", "period").distinct().withColumn("_q", F.lit(True))
    matched = (qprices.select("name", "period", "ticker")
               .join(betas.select("period", "ticker"), ["period", "ticker"], "left_semi")
               .select("name", "period").distinct().withColumn("_m", F.lit(True)))
    flagged = (filings.select("adsh", "name", "period")
               .join(names, "name", "left")
               .join(priced, ["name", "period"], "left")
               .join(matched, ["name", "period"], "left"))
    reason = (F.when(F.col("_sec").isNull(), F.lit("no_security"))
              .when(F.col("_q").isNull(), F.lit("no_quarter_price"))
              .otherwise(F.lit("no_beta_row")))
    return flagged.where(F.col("_m").isNull()).select(
        "adsh", "name", "period", reason.alias("reason"))


def sector_quarter_returns(dataset: DataFrame) -> DataFrame:
    """Mean next-quarter log return and up/down shares per sector and quarter."""
    r = log_return("stock_price", "next_period_price")
    rows = dataset.select("sector", "period", r.alias("r")).where(F.col("r").isNotNull())
    return rows.groupBy("sector", "period").agg(
        F.count(F.lit(1)).alias("filings"),
        F.avg("r").alias("mean_log_return"),
        F.avg((F.col("r") >= F.lit(FLAT_RETURN)).cast("double")).alias("share_positive"),
        F.avg((F.col("r") < F.lit(-FLAT_RETURN)).cast("double")).alias("share_negative"))


def column_profile(dataset: DataFrame) -> DataFrame:
    return stats.column_profile(dataset.select(*PANEL_COLUMNS))


PANEL_VARIABLES = ["stock_price", "next_period_price", "beta", *VALUE_COLUMNS,
                   "log_rate_of_return"]


def describe_panel(dataset: DataFrame) -> DataFrame:
    """Summary statistics of the complete panel rows models start from."""
    rows = complete_rows(dataset).withColumn(
        "log_rate_of_return", log_return("stock_price", "next_period_price"))
    return stats.describe(rows, PANEL_VARIABLES)


def head_rows(dataset: DataFrame, n: int = 5) -> DataFrame:
    """First rows by adsh, ticker, then the other panel columns."""
    order = ["adsh", "ticker"] + [c for c in PANEL_COLUMNS if c not in ("adsh", "ticker")]
    return stats.head(dataset.select(*PANEL_COLUMNS), order, n)
