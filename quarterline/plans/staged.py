"""The panel build as a sequence of stored stages, and its incremental refresh.

Each stage is written to a versioned store before the next one reads it
back, so every stage boundary cuts the lineage: a lost executor recomputes
at most one stage, and a rerun after a stop starts again from whole, committed
tables.  The panel is stored as Parquet and exported as headed CSV.

The refresh takes archives and quotes that arrived after a build.  New
archives are cleaned on their own rows (their modes are their own) and
replace any earlier delivery of the same archive.  New quotes are taken from
the high-water date of the original history, so refreshing in steps gives
the same prices as refreshing once.  A quarter is touched when a new filing
reports it, or when new price rows fall in it or in the quarter after it;
quarter-end prices, betas and panel rows are rebuilt for touched quarters only
and every other row is kept as stored.  Prices, quarter-end prices, betas and the
panel have a folder for each quarter: a refresh reads and writes only the touched
ones.  Readers see an updated table only once it is complete, so a stop leaves the
stored panel as it was or fully updated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions import quarter_end, shift_quarter
from quarterline.plans import dataset as D
from quarterline.plans import filings as FL
from quarterline.plans import prices as P
from quarterline.plans import risk as R
from quarterline.sources.files import scan_zip_members
from quarterline.sources.store import TableStore
from quarterline.sources.tables import TABLE_COLUMNS

PENDING_SCHEMA = "kind string, quarter date"


def scan_filing_archives(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Submission and fact rows of every quarterly archive in ``folder``, read
    from the members ``sub.tsv`` and ``num.tsv``; codes stay text."""
    def member(name: str, table: str) -> DataFrame:
        columns = [c for c in TABLE_COLUMNS[table] if c != "archive"]
        return scan_zip_members(spark, folder, name, columns)

    facts = member("num.tsv", "facts")
    return member("sub.tsv", "filings"), facts.withColumn("value", F.col("value").cast("double"))


def store_merged_filings(store: TableStore, filings: DataFrame, facts: DataFrame, tags=None) -> DataFrame:
    """Clean and merge the archives in two tables; the result replaces the stored
    ``merged_filings`` once it is complete."""
    store.write("merged_filings", FL.build_filings(filings, facts, tags))
    return store.read("merged_filings")


def merge_filing_archives(folder: str, store: TableStore, tags=None) -> DataFrame:
    """The same from a folder of quarterly zip archives."""
    return store_merged_filings(store, *scan_filing_archives(store.spark, folder), tags)


def refresh_stored_prices(store: TableStore, prices: DataFrame, quotes: DataFrame,
                          as_of: dt.date = P.REFRESH_AS_OF) -> DataFrame:
    """Add new quotes to the stored price table, or to the cleaned history
    ``prices`` where none is stored yet.  The refreshed table replaces the
    stored one once it is complete; running again changes nothing."""
    history = store.read("prices") if store.exists("prices") else P.clean_prices(prices)
    merged = P.merge_price_history(P.pull_new_quotes(history, quotes, as_of), history)
    store.write_quarters("prices", P.by_quarter(merged), "quarter")
    return P.sort_prices(store.read("prices").drop("quarter"))


def build_dataset_stages(tables, store: TableStore, tags=None) -> DataFrame:
    """Merged filings, securities, refreshed prices, quarter-end prices and
    betas, then the panel; returns the stored panel."""
    store.write("submissions", FL.clean_submissions(tables.filings))
    store.write("wide_facts", FL.clean_facts(tables.facts, tags))
    store.write("merged_filings", FL.join_filings(store.read("submissions"),
                                                  store.read("wide_facts"), tags))
    store.write("securities", P.clean_securities(tables.securities))
    history = P.clean_prices(tables.prices)
    store.write("high_water", P.latest_date(history))
    merged = P.merge_price_history(P.pull_new_quotes(history, tables.quotes), history)
    store.write_quarters("prices", P.by_quarter(merged), "quarter")
    prices = store.read("prices")
    store.write("tickers", P.known_tickers(prices))
    securities = store.read("securities")
    store.write_quarters("quarter_prices", P.quarter_end_prices(prices, securities), "period")
    store.write_quarters("betas", R.beta_table(prices, tables.market), "period")
    panel = D.build_dataset(store.read("merged_filings"), store.read("quarter_prices"),
                            store.read("betas"))
    store.write_quarters("panel", panel, "period")
    result = store.read("panel")
    store.write("panel_csv", result, fmt="csv", header=True, escape='"')
    return result


def refresh_dataset_stages(store: TableStore, filings: DataFrame, facts: DataFrame,
                           quotes: DataFrame, market: DataFrame, tags=None) -> DataFrame:
    """Bring a stored build up to date with new archives and quotes; returns
    the stored panel.

    An archive that comes again replaces its rows only in the table it comes
    in.  The quarters to rebuild are stored before anything else changes and
    cleared after the panel is written, so a refresh that was stopped anywhere
    is completed by the next one.
    """
    store.write("new_submissions", FL.clean_submissions(filings))
    store.write("new_wide_facts", FL.clean_facts(facts, tags))
    new_subs, new_wide = store.read("new_submissions"), store.read("new_wide_facts")
    filed, reported = ([r[0] for r in t.select("archive").distinct().collect()]
                       for t in (filings, facts))
    old_subs, old_wide = store.read("submissions"), store.read("wide_facts")
    again_filed, again_reported = F.col("archive").isin(*filed), F.col("archive").isin(*reported)
    subs = old_subs.where(~again_filed).unionByName(new_subs)
    wide = old_wide.where(~again_reported).unionByName(new_wide)
    # Filings whose merged rows may change, and the quarters they report.
    changed = (new_subs.select("adsh").union(new_wide.select("adsh"))
               .union(old_subs.where(again_filed).select("adsh"))
               .union(old_wide.where(again_reported).select("adsh")).distinct())
    filed_quarters = {r[0] for r in old_subs.unionByName(new_subs)
                      .join(changed, "adsh", "left_semi").select("period").distinct().collect()
                      if r[0] is not None}

    high_water = store.read("high_water").collect()[0][0]
    prices, tickers = store.read("prices"), store.read("tickers")
    fresh = P.select_new_quotes(quotes, high_water, tickers.select("ticker")).distinct()
    recent = P.stored_since(prices, high_water)
    new_rows = fresh.join(recent, [fresh[c].eqNullSafe(recent[c]) for c in P.PRICE_COLUMNS],
                          "left_anti")
    store.write("new_prices", new_rows)
    new_rows = store.read("new_prices")
    price_quarters = {r[0] for r in new_rows.select(quarter_end("date")).distinct().collect()}
    first_close = not new_rows.where(F.col("close").isNotNull()).select("ticker") \
        .join(tickers.where(F.col("close").isNotNull()), "ticker", "left_anti").isEmpty()

    pending = store.read("pending").collect() if store.exists("pending") else []
    filed_quarters |= {r["quarter"] for r in pending if r["kind"] == "filed"}
    price_quarters |= {r["quarter"] for r in pending if r["kind"] == "price"}
    first_close = first_close or any(r["kind"] == "first close" for r in pending)
    marks = [("filed", q) for q in filed_quarters] + [("price", q) for q in price_quarters] \
        + [("first close", None)] * first_close
    store.write("pending", store.spark.createDataFrame(marks, PENDING_SCHEMA))

    store.write("submissions", subs)
    store.write("wide_facts", wide)
    store.write("merged_filings", FL.join_filings(store.read("submissions"),
                                                  store.read("wide_facts"), tags))
    if price_quarters:
        store.write_quarters("prices", P.by_quarter(new_rows), "quarter", append=True)
    prices = store.read("prices")
    if first_close:
        store.write("tickers", P.known_tickers(prices))

    touched_prices = sorted(price_quarters | {shift_quarter(q, -1) for q in price_quarters})
    if touched_prices:
        window = sorted(set(touched_prices) | {shift_quarter(q, 1) for q in touched_prices})
        rebuilt = P.quarter_end_prices(prices.where(F.col("quarter").isin(*window)), store.read("securities"))
        store.write_quarters("quarter_prices", rebuilt.where(F.col("period").isin(*touched_prices)), "period",
                             touched_prices)
        beta_quarters = sorted(price_quarters)
        if first_close:
            # A ticker's first close adds it to every quarter's betas.
            store.write_quarters("betas", R.beta_table(prices, market), "period")
        else:
            rebuilt = R.beta_table(prices.where(F.col("quarter").isin(*beta_quarters)), market,
                                   tickers=store.read("tickers"))
            store.write_quarters("betas", rebuilt, "period", beta_quarters)

    touched = None if first_close else sorted(filed_quarters | set(touched_prices))
    if touched is None or touched:
        parts = [store.read(name) for name in ("merged_filings", "quarter_prices", "betas")]
        if touched is not None:
            parts = [df.where(F.col("period").isin(*touched)) for df in parts]
        store.write_quarters("panel", D.build_dataset(*parts), "period", touched)
    store.write("pending", store.spark.createDataFrame([], PENDING_SCHEMA))
    return store.read("panel")
