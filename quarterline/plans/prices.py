"""Security master, daily price history, quote refresh and quarter-end prices.

Scale notes.  Every step here is a scan, a partial aggregation or an
equi-join on ``(ticker, period)``, whose groups hold one row per quarter, so a
ticker with a third of all price rows still spreads across tasks.  The only
broadcast is the month-end calendar, whose size is bounded by the number of
months covered (twelve a year), not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.functions import (
    decode_apostrophes, log_return, next_quarter_end, normalize_column_names,
    quarter_end, return_class, round_half_even)

PRICE_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker"]
PRICE_START = dt.date(2008, 9, 30)
REFRESH_AS_OF = dt.date(2018, 12, 31)
QUARTER_END_MONTHS = (3, 6, 9, 12)


def clean_securities(securities: DataFrame) -> DataFrame:
    """One security per company name, in master-file order.

    Header rows (ticker exactly ``Symbol``) go first; a null ticker stays.
    Per exact name (null names form one group) the row with the smallest
    ``line_no`` wins.  Apostrophe entities are decoded only afterwards, so two
    names that differ only by the entity both survive.  The first row per name
    is a partial aggregation, so a name shared by many rows does not gather
    them in one task.
    """
    kept = securities.where(~F.col("ticker").eqNullSafe(F.lit("Symbol")))
    first = (kept.groupBy("name")
             .agg(F.min(F.struct("line_no", "ticker", "sector")).alias("first")))
    return first.select(
        F.col("first.ticker").alias("ticker"),
        decode_apostrophes("name").alias("name"),
        F.col("first.sector").alias("sector"))


def clean_prices(prices: DataFrame, start: dt.date = PRICE_START) -> DataFrame:
    """Seven vendor columns from ``start`` on (inclusive); values unchanged."""
    named = normalize_column_names(prices)
    return named.select(*PRICE_COLUMNS).where(F.col("date") >= F.lit(start))


def latest_date(prices: DataFrame) -> DataFrame:
    """One-row table with the newest date over all tickers."""
    return prices.agg(F.max("date").alias("date"))


def pull_new_quotes(history: DataFrame, quotes: DataFrame,
                    as_of: dt.date = REFRESH_AS_OF) -> DataFrame:
    """Quotes of tickers known to ``history``, dated from its newest date to
    ``as_of`` (both inclusive), rounded to cents with ties to even."""
    high_water = latest_date(history).scalar()
    return select_new_quotes(quotes, high_water, history.select("ticker").distinct(), as_of)


def select_new_quotes(quotes: DataFrame, high_water: dt.date, known: DataFrame,
                      as_of: dt.date = REFRESH_AS_OF) -> DataFrame:
    """Quotes of ``known`` tickers dated ``high_water`` through ``as_of``,
    rounded to cents with ties to even, in the price-history columns."""
    new = (quotes.where((F.col("date") >= F.lit(high_water)) & (F.col("date") <= F.lit(as_of)))
           .join(known, "ticker", "left_semi"))
    return new.select(
        "date",
        *[round_half_even(c, 2).alias(c) for c in ("open", "high", "low", "close")],
        "volume", "ticker")


def by_quarter(prices: DataFrame) -> DataFrame:
    """Prices with the ``quarter`` they are stored under."""
    return prices.withColumn("quarter", quarter_end("date"))


def stored_since(prices: DataFrame, day: dt.date) -> DataFrame:
    """Rows of a table stored by quarter, dated ``day`` or later."""
    return prices.where((F.col("quarter") >= F.lit(day)) & (F.col("date") >= F.lit(day)))


def known_tickers(prices: DataFrame) -> DataFrame:
    """Every ticker with one of its closes, null where it never had any."""
    return prices.groupBy("ticker").agg(F.max("close").alias("close"))


def merge_price_history(new: DataFrame, old: DataFrame) -> DataFrame:
    """Union of whole rows with exact repeats collapsed (nulls equal).

    This is not an upsert: a revised quote for a stored day stays beside it.
    """
    return old.select(*PRICE_COLUMNS).unionByName(new.select(*PRICE_COLUMNS)).distinct()


def sort_prices(prices: DataFrame) -> DataFrame:
    return prices.orderBy(F.asc_nulls_last("ticker"), F.asc_nulls_last("date"))


def refresh_prices(history: DataFrame, quotes: DataFrame,
                   as_of: dt.date = REFRESH_AS_OF) -> DataFrame:
    """History plus the vendor's new quotes, sorted by ticker and date.

    Quotes dated before the history's newest date are never taken, so
    refreshing the result again with the same quotes returns the same rows.
    """
    return sort_prices(merge_price_history(pull_new_quotes(history, quotes, as_of), history))


def month_last_trading_days(prices: DataFrame,
                            months: tuple[int, ...] = QUARTER_END_MONTHS) -> DataFrame:
    """Latest date of any price row in each year and month (of ``months``)."""
    ends = (prices.groupBy(F.year("date").alias("y"), F.month("date").alias("m"))
            .agg(F.max("date").alias("date")))
    return ends.where(F.col("m").isin(*months)).select("date")


def quarter_end_rows(prices: DataFrame) -> DataFrame:
    """Price rows dated on the market-wide last trading day of a quarter's
    last month, with ``period`` and ``next_period``.

    A ticker that did not trade that day has no row for the quarter.
    """
    calendar = F.broadcast(month_last_trading_days(prices))
    rows = prices.join(calendar, "date", "left_semi")
    return rows.select(
        "ticker", "date", "close",
        quarter_end("date").alias("period"),
        next_quarter_end("date").alias("next_period"))


def attach_next_price(rows: DataFrame) -> DataFrame:
    """Each row's close next to the same ticker's close one quarter later.

    A keyed join, not ``lead``: a skipped quarter gives null, and two rows
    for the next quarter give two output rows.
    """
    later = rows.select("ticker", F.col("period").alias("next_period"),
                        F.col("close").alias("next_close"))
    return rows.join(later, ["ticker", "next_period"], "left")


def quarter_end_prices(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Close on each quarter's last trading day, next quarter's close, name
    and sector; prices rounded to 3 decimals with ties to even.

    ``prices`` is refreshed (or cleaned) history; ``securities`` is the
    output of :func:`clean_securities`, joined on ticker (inner).
    """
    paired = attach_next_price(quarter_end_rows(prices))
    joined = securities.select("ticker", "name", "sector").join(paired, "ticker")
    return joined.select(
        "ticker", "name", "sector", "period",
        round_half_even("close", 3).alias("stock_price"),
        "next_period",
        round_half_even("next_close", 3).alias("next_period_price"))


def quarter_return_classes(qprices: DataFrame) -> DataFrame:
    """Log return and return class of every quarter-end row."""
    r = log_return("stock_price", "next_period_price")
    return qprices.select(
        "ticker", "sector", "period", "stock_price", "next_period_price",
        r.alias("log_return"), return_class(r).alias("return_type"))


def sector_return_class_counts(qprices: DataFrame) -> DataFrame:
    """Stock-quarters per sector and next-quarter return class."""
    classed = quarter_return_classes(qprices).where(F.col("return_type").isNotNull())
    return classed.groupBy("sector", "return_type").agg(F.count(F.lit(1)).alias("n"))


def price_quality_report(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Per ticker: rows, exact repeats, revised days, null closes, date range,
    distinct days and whether the master lists the ticker.

    Two partial aggregations (whole rows, then ticker-days) feed the per-ticker
    counts, so a ticker with a third of all rows is pre-combined map-side.
    """
    # Rows repeat each other only when they agree in every column.
    whole = prices.groupBy(*prices.columns).agg(
        F.count(F.lit(1)).alias("copies"))
    days = whole.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("rows"),
        F.sum(F.when(F.col("close").isNull(), F.col("copies")).otherwise(0)).alias("null_close"))
    per_ticker = days.groupBy("ticker").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        F.count_if(F.col("versions") >= 2).alias("revised_days"),
        F.sum("null_close").alias("null_close"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("days"))
    listed = securities.select("ticker").where(F.col("ticker").isNotNull()).distinct() \
        .withColumn("in_master", F.lit(True))
    return (per_ticker.join(listed, "ticker", "left")
            .select("ticker", F.col("rows").cast("bigint"),
                    F.col("repeated_rows").cast("bigint"),
                    F.col("revised_days").cast("bigint"),
                    F.col("null_close").cast("bigint"),
                    "first_date", "last_date", F.col("days").cast("bigint"),
                    F.coalesce("in_master", F.lit(False)).alias("in_master")))


def ticker_quarter_coverage(prices: DataFrame) -> DataFrame:
    """Per ticker: first and last quarter-end period, quarters covered,
    interior quarters missing, and periods whose next price is null."""
    paired = attach_next_price(quarter_end_rows(prices))
    per_period = paired.groupBy("ticker", "period").agg(
        F.max(F.col("next_close").isNull().cast("int")).alias("null_next"))
    per_ticker = per_period.groupBy("ticker").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("quarters"),
        F.sum("null_next").alias("null_next"))
    span = ((F.year("last_period") - F.year("first_period")) * 4
            + (F.quarter("last_period") - F.quarter("first_period")) + 1)
    return per_ticker.select(
        "ticker", "first_period", "last_period", F.col("quarters").cast("bigint"),
        (span - F.col("quarters")).cast("bigint").alias("missing"),
        F.col("null_next").cast("bigint"))


def late_quote_report(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per ticker, the feed quotes a refresh never takes because they are
    dated before the history's newest date, and how many differ from it."""
    high_water = latest_date(history).scalar()
    known = history.select("ticker").distinct()
    late = (quotes.where(F.col("date") < high_water)
            .join(known, "ticker", "left_semi")
            .select("ticker", "date", round_half_even("close", 2).alias("close2")))
    stored = (history.where(F.col("close").isNotNull())
              .select("ticker", "date", F.col("close").alias("close2"))
              .distinct().withColumn("same", F.lit(True)))
    flagged = late.join(stored, ["ticker", "date", "close2"], "left")
    return flagged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("same").isNull()).cast("bigint").alias("differing_rows"))
