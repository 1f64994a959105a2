"""Market beta per ticker and calendar quarter.

Definition.  A ticker's daily close is the mean of its non-null closes that
day.  The trading calendar is the index's dates from ``start`` on that have a
close for some ticker.  Each calendar quarter stands alone: within it a
ticker's close carries forward over calendar days without one, and its return
on a calendar day is close / previous calendar day's close - 1 (null on the
quarter's first day and up to its first close).  Beta is the sample
covariance of ticker and index returns over days where both exist, divided by
the sample variance of every index return of the quarter.

Plan.  Carried-forward days have a return of exactly 0, so they add nothing
to the ticker's sums; they only add the index's returns and a day count.
The job therefore computes returns on the ticker's own close days (a window
over one ticker-quarter, at most one quarter of days), and takes the index's
contribution over the days after the ticker's first close from suffix sums
on the calendar.  The calendar is one row per index trading day, so it is
broadcast; the price rows are shuffled once, on (ticker, period), and no
ticker-by-day grid is ever built.  Index returns are centred on their
quarterly mean before the sums, which keeps the one-pass moments accurate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions import ieee_div, next_quarter_end, quarter_end, shift_quarter

BETA_START = dt.date(2008, 10, 1)


def daily_closes(prices: DataFrame) -> DataFrame:
    """(ticker, date, close) rows with a non-null close."""
    return prices.where(F.col("close").isNotNull()).select("ticker", "date", "close")


def trading_calendar(prices: DataFrame, market: DataFrame,
                     start: dt.date = BETA_START) -> DataFrame:
    """Index days from ``start`` with a close for some ticker, each with its
    quarter, the index return and the sums over the rest of its quarter."""
    close_dates = daily_closes(prices).select("date").distinct()
    days = (market.where(F.col("date") >= F.lit(start))
            .select("date", F.col("close").alias("index_close"))
            .join(close_dates, "date", "left_semi")
            .withColumn("period", quarter_end("date")))
    in_quarter = Window.partitionBy("period").orderBy("date")
    after = in_quarter.rowsBetween(1, Window.unboundedFollowing)
    with_ret = days.withColumn(
        "mret", ieee_div(F.col("index_close"), F.lag("index_close").over(in_quarter)) - 1)
    centred = with_ret.withColumn(
        "mc", F.col("mret") - F.avg("mret").over(Window.partitionBy("period")))
    return centred.select(
        "date", "period", "mret", "mc",
        F.count("mret").over(after).alias("n_after"),
        F.coalesce(F.sum("mc").over(after), F.lit(0.0)).alias("sm_after"),
        F.coalesce(F.sum(F.col("mc") * F.col("mc")).over(after), F.lit(0.0)).alias("smm_after"))


def market_variance(calendar: DataFrame) -> DataFrame:
    """Sample variance of every index return of each quarter."""
    return calendar.groupBy("period").agg(F.var_samp("mret").alias("var_market"))


def ticker_quarter_moments(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ticker and quarter: first close day and the sums over its returns."""
    cal = F.broadcast(calendar.select("date", "period", "mc"))
    rows = daily_closes(prices).join(cal, "date")
    daily = (rows.repartition("ticker", "period")
             .groupBy("ticker", "period", "date")
             .agg(F.avg("close").alias("close"), F.first("mc").alias("mc")))
    w = Window.partitionBy("ticker", "period").orderBy("date")
    rets = daily.withColumn("r", ieee_div(F.col("close"), F.lag("close").over(w)) - 1)
    return rets.groupBy("ticker", "period").agg(
        F.min("date").alias("first_day"),
        F.coalesce(F.sum("r"), F.lit(0.0)).alias("sr"),
        F.coalesce(F.sum(F.col("r") * F.col("r")), F.lit(0.0)).alias("srr"),
        F.coalesce(F.sum(F.col("r") * F.col("mc")), F.lit(0.0)).alias("srm"))


def return_covariance(prices: DataFrame, market: DataFrame,
                      start: dt.date = BETA_START,
                      tickers: DataFrame | None = None) -> DataFrame:
    """Per ticker and quarter: paired days, covariance with the index and
    both sample variances; one row for every ticker with a close (in
    ``tickers`` if given, else in ``prices``) and every calendar quarter."""
    calendar = trading_calendar(prices, market, start)
    moments = ticker_quarter_moments(prices, calendar)
    suffix = F.broadcast(calendar.select(
        "period", F.col("date").alias("first_day"), "n_after", "sm_after", "smm_after"))
    stats = moments.join(suffix, ["period", "first_day"])
    n = F.col("n_after").cast("double")
    cov = F.when(n >= 2, (F.col("srm") - F.col("sr") * F.col("sm_after") / n) / (n - 1))
    var_t = F.when(n >= 2, (F.col("srr") - F.col("sr") * F.col("sr") / n) / (n - 1))
    stats = stats.select("ticker", "period", F.col("n_after").alias("n_paired"),
                         cov.alias("cov_market"), var_t.alias("var_ticker"))
    quarters = calendar.select("period").distinct()
    quarter_list = quarters.agg(F.sort_array(F.collect_list("period"))).scalar()
    listed = (prices if tickers is None else tickers).where(F.col("close").isNotNull()).select("ticker").distinct()
    grid = listed.select("ticker", F.explode(quarter_list).alias("period"))
    variances = F.broadcast(market_variance(calendar))
    out = grid.join(stats, ["ticker", "period"], "left").join(variances, "period", "left")
    return out.select("period", "ticker",
                      F.coalesce(F.col("n_paired"), F.lit(0)).cast("bigint").alias("n_paired"),
                      "cov_market", "var_ticker", "var_market")


def beta_table(prices: DataFrame, market: DataFrame,
               start: dt.date = BETA_START, tickers: DataFrame | None = None) -> DataFrame:
    """(period, ticker, beta, next_period) for every ticker and quarter."""
    cov = return_covariance(prices, market, start, tickers)
    return cov.select("period", "ticker",
                      ieee_div(F.col("cov_market"), F.col("var_market")).alias("beta"),
                      next_quarter_end("period").alias("next_period"))


def beta_by_sector(betas: DataFrame, securities: DataFrame) -> DataFrame:
    """Distribution of quarterly betas per sector and quarter."""
    joined = betas.join(securities.select("ticker", "sector"), "ticker")
    return joined.groupBy("sector", "period").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count("beta").alias("with_beta"),
        F.avg("beta").alias("mean_beta"),
        F.min("beta").alias("min_beta"),
        F.max("beta").alias("max_beta"))


def predict_betas(betas: DataFrame, weight: float = 4.0) -> DataFrame:
    """A forecast of each ticker's beta for every quarter that follows one with
    a beta, the quarter after the last included.

    One quarter's beta is noisy, so the forecast is the mean of the ticker's
    earlier betas, drawn towards the mean of all tickers' earlier betas as if
    that were ``weight`` more quarters.  Only earlier quarters are used.
    """
    # The calendar has four quarters a year.
    quarters = sorted(r[0] for r in betas.select("period").distinct().collect())
    calendar = quarters + [shift_quarter(quarters[-1], 1)] if quarters else []
    known = betas.where(F.col("beta").isNotNull())
    starts = known.groupBy("ticker").agg(F.min("period").alias("_start"))
    dates = F.array(*[F.lit(q) for q in calendar]).cast("array<date>")
    grid = starts.select("ticker", "_start", F.explode(dates).alias("period")).where(
        F.col("period") >= F.col("_start"))
    spark = betas.sparkSession
    so_far = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    per_quarter = known.groupBy("period").agg(F.sum("beta").alias("_sum"), F.count("beta").alias("_n"))
    overall = (spark.createDataFrame([(q,) for q in calendar], "period date")
               .join(per_quarter, "period", "left")
               .select("period", F.try_divide(F.sum("_sum").over(so_far), F.sum("_n").over(so_far))
                       .alias("_overall")))
    of_ticker = Window.partitionBy("ticker").orderBy("period")
    earlier = of_ticker.rowsBetween(Window.unboundedPreceding, -1)
    rows = (grid.join(known.select("ticker", "period", "beta"), ["ticker", "period"], "left")
            .join(F.broadcast(overall), "period")
            .withColumn("previous_beta", F.when(
                next_quarter_end(F.lag("period").over(of_ticker)) == F.col("period"),
                F.lag("beta").over(of_ticker)))
            .withColumn("predicted_beta", (
                F.sum("beta").over(earlier) + F.lit(weight) * F.col("_overall"))
                / (F.count("beta").over(earlier) + F.lit(weight))))
    return rows.where(F.col("period") > F.col("_start")).select(
        "ticker", "period", "beta", "previous_beta", "predicted_beta")
