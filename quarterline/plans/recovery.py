"""Fill missing figures of kept filings from other numbers in the archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.functions import ieee_div, parse_compact_date
from quarterline.plans.filings import (
    DEFAULT_TAGS, NO_DIMENSION, clean_facts, clean_submissions, parse_submissions)

# Figures to fill from: tag, quarters covered and unit.
SOURCES = {
    "total": ("LiabilitiesAndStockholdersEquity", "0", "USD"),
    "year_income": ("NetIncomeLoss", "4", "USD"),
    "nine_month_income": ("NetIncomeLoss", "3", "USD"),
    "year_shares": ("WeightedAverageNumberOfSharesOutstandingBasic", "4", "shares"),
}


def source_figures(facts: DataFrame) -> DataFrame:
    """Smallest and largest value of each source figure per archive, filing and
    date; they differ where a filing reports several values."""
    tests = {name: (F.col("tag") == tag) & (F.col("qtrs") == quarters) & (F.col("uom") == unit)
             for name, (tag, quarters, unit) in SOURCES.items()}
    plain = facts.where(F.col("tag").isin(*{tag for tag, _, _ in SOURCES.values()})
                        & F.col("value").isNotNull() & (F.col("dimh") == NO_DIMENSION)
                        & (F.col("iprx") == "0"))
    return plain.groupBy("archive", "adsh", parse_compact_date("ddate").alias("period")).agg(
        *[f(F.when(test, F.col("value"))).alias(f"{name}_{end}")
          for name, test in tests.items() for end, f in (("min", F.min), ("max", F.max))])


def _single(name: str) -> Column:
    return F.when(F.col(f"{name}_min") == F.col(f"{name}_max"), F.col(f"{name}_min"))


def recover_figures(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per kept filing with its six values, missing ones filled.

    Annual reports often lack fourth-quarter income: it is the year's minus the
    nine months' in the same company's report three months earlier.  Reported
    values never change, and a figure found with several values fills nothing.
    ``recovered`` counts the values filled.
    """
    figures = source_figures(facts)
    interim = (parse_submissions(filings).where(F.col("form") == "10-Q")
               .select("archive", "adsh", "cik", "period")
               .join(figures, ["archive", "adsh", "period"])
               .groupBy("cik", F.col("period").alias("_before"))
               .agg(F.min("nine_month_income_min").alias("before_min"),
                    F.max("nine_month_income_max").alias("before_max")))
    rows = (clean_submissions(filings)
            .withColumn("_before", F.last_day(F.add_months("period", -3)))
            .join(clean_facts(facts), ["archive", "adsh"], "left")
            .join(figures, ["archive", "adsh", "period"], "left")
            .join(interim, ["cik", "_before"], "left"))
    annual = F.col("form") == "10-K"
    a, li, e = F.col("assets"), F.col("liabilities"), F.col("stockholders_equity")
    income, shares = F.col("net_income_loss"), F.col("weighted_shares_outstanding_basic")
    fills = [
        ("assets", F.coalesce(_single("total"), li + e)),
        ("net_income_loss", F.when(annual, _single("year_income") - _single("before"))),
        ("weighted_shares_outstanding_basic", F.when(annual, _single("year_shares"))),
        ("earnings_per_share_basic", F.when(shares != 0, ieee_div(income, shares))),
        ("liabilities", a - e),
        ("stockholders_equity", a - li),
    ]
    values = list(DEFAULT_TAGS.values())

    def missing() -> Column:
        return sum((F.col(c).isNull().cast("int") for c in values), F.lit(0))

    rows = rows.withColumn("_missing", missing())
    for column, fill in fills:
        rows = rows.withColumn(column, F.coalesce(F.col(column), fill))
    return rows.select("adsh", "archive", "form", "period", *values,
                       (F.col("_missing") - missing()).alias("recovered"))
