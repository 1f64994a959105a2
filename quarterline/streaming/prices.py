"""The price history, quarter-end prices and betas kept current from the
quote feed with Structured Streaming.

The feed is a file source read in arrival order.  Every micro-batch goes
through ``foreachBatch``:

1. Its quotes are selected and rounded as in the batch refresh (tickers known
   to the history, dated from the history's newest date at the start through
   ``as_of``), made distinct, and rows already in the price table are dropped.
   The survivors are written to the table's folder ``batch_id=<id>``, by
   quarter, replacing that folder, so a replayed batch writes the same rows once.  The
   duplicate test ignores the batch's own folder, so a replay after a crash
   between the write and the commit finds its rows again.
2. The quarters the new rows touch are rebuilt from these quarters of the price
   table and replace their folders in the derived tables (see
   :class:`quarterline.sources.TableStore`): quarter-end prices for the touched
   quarters and the ones before them (whose next-quarter price may change),
   betas for the touched quarters (each quarter's beta uses only its own
   days).  A batch bringing the first close of a ticker also adds that ticker,
   without a beta, to all other quarters.

The result depends only on the set of quotes, never on their order, batch
boundaries or lateness.  Progress lives in the query's checkpoint folder, so a
stopped stream resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions import quarter_end, shift_quarter
from quarterline.plans import prices as P
from quarterline.plans import risk as R
from quarterline.sources.store import TableStore

QUOTE_SCHEMA = ("ticker string, date date, open double, high double, low double, "
                "close double, volume bigint, received_at timestamp")
STORED_SCHEMA = ("date date, open double, high double, low double, close double, volume bigint, "
                 "ticker string, batch_id bigint, quarter date")
HISTORY_BATCH = -1
BATCH_BYTES = 256 << 20


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single
    file as a glob that matches only that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def batch_limit(files: int | None) -> dict[str, str]:
    """Reader options that let a batch take up to ``files`` files, or without a
    number ``BATCH_BYTES`` of them.  Every batch has fixed costs, so a backlog of
    small files should not need a batch for each."""
    return {"maxBytesPerTrigger": str(BATCH_BYTES)} if files is None else {"maxFilesPerTrigger": str(files)}


class PriceStream:
    """Folders of one continuously refreshed price table and its derived
    tables, all under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = P.REFRESH_AS_OF,
                 derive: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.derive = derive
        self.store = TableStore(spark, f"{self.root}/derived")
        self.prices_dir = f"{self.root}/prices"
        self.checkpoint = f"{self.root}/_checkpoint"

    # ------------------------------------------------------------ tables

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.prices_dir}/batch_id={batch_id}"

    def stored_prices(self, without_batch: int | None = None) -> DataFrame:
        """The price table with its ``quarter``, by which it is stored."""
        df = self.spark.read.schema(STORED_SCHEMA).parquet(self.prices_dir)
        if without_batch is not None:
            df = df.where(F.col("batch_id") != F.lit(without_batch))
        return df.drop("batch_id")

    def prices(self) -> DataFrame:
        return self.stored_prices().select(*P.PRICE_COLUMNS)

    def _batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).option("basePath", self.prices_dir) \
            .parquet(self._batch_dir(batch_id)).select(*P.PRICE_COLUMNS)

    def _write_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        P.by_quarter(rows.select(*P.PRICE_COLUMNS)).write.mode("overwrite").partitionBy("quarter") \
            .parquet(self._batch_dir(batch_id))
        return self._batch(batch_id)

    def history(self) -> DataFrame:
        return self._batch(HISTORY_BATCH)

    def start(self, history: DataFrame, securities: DataFrame | None = None,
              market: DataFrame | None = None) -> None:
        """Store the history, exact repeats collapsed, and the derived tables
        over it, unless a previous run already did."""
        if not _exists(self.spark, f"{self._batch_dir(HISTORY_BATCH)}/_SUCCESS"):
            self._write_batch(history.select(*P.PRICE_COLUMNS).distinct(), HISTORY_BATCH)
        self.securities, self.market = securities, market
        if not self.store.exists("tickers"):
            self.store.write("tickers", P.known_tickers(self.history()))
        if "quarter_end_prices" in self.derive and not self.store.exists("quarter_end_prices"):
            self.store.write_quarters("quarter_end_prices", P.quarter_end_prices(self.history(), securities), "period")
        if "beta_table" in self.derive and not self.store.exists("beta_table"):
            self.store.write_quarters("beta_table", R.beta_table(self.history(), market), "period")
        self.high_water = P.latest_date(self.history()).first()[0]

    # ------------------------------------------------------------ batches

    def apply(self, quotes: DataFrame, batch_id: int) -> None:
        """Add one batch of quotes and revise the derived tables."""
        known = self.store.read("tickers").select("ticker")
        fresh = P.select_new_quotes(quotes, self.high_water, known, self.as_of).distinct()
        stored = P.stored_since(self.stored_prices(without_batch=batch_id), self.high_water)
        new = fresh.join(stored, [fresh[c].eqNullSafe(stored[c]) for c in P.PRICE_COLUMNS],
                         "left_anti")
        added = self._write_batch(new, batch_id)
        touched = [r[0] for r in added.select(quarter_end("date").alias("q")).distinct().collect()]
        if not touched:
            return
        if "quarter_end_prices" in self.derive:
            self._revise_quarter_prices(touched)
        if "beta_table" in self.derive:
            self._revise_betas(added, touched)

    def _revise_quarter_prices(self, touched: list[dt.date]) -> None:
        rebuild = sorted(set(touched) | {shift_quarter(q, -1) for q in touched})
        window = sorted(set(rebuild) | {shift_quarter(q, 1) for q in rebuild})
        prices = self.stored_prices().where(F.col("quarter").isin(*window))
        rebuilt = P.quarter_end_prices(prices, self.securities).where(
            F.col("period").isin(*rebuild))
        self.store.write_quarters("quarter_end_prices", rebuilt, "period", rebuild)

    def _revise_betas(self, added: DataFrame, touched: list[dt.date]) -> None:
        tickers = self.store.read("tickers")
        closes = P.known_tickers(added).where(F.col("close").isNotNull())
        first = closes.join(tickers.where(F.col("close").isNotNull()), "ticker", "left_anti").checkpoint()
        known = P.known_tickers(tickers.unionByName(first)) if not first.isEmpty() else tickers
        prices = self.stored_prices().where(F.col("quarter").isin(*touched))
        betas = R.beta_table(prices, self.market, tickers=known)
        if known is tickers:
            self.store.write_quarters("beta_table", betas, "period", touched)
            return
        # A ticker has no close, and so no beta, in the quarters before its first one.
        # A replayed batch finds the rows that it added for them already there.
        others = self.store.read("beta_table").where(~F.col("period").isin(*touched))
        quarters = others.select("period", "next_period").distinct()
        empty = quarters.crossJoin(first.select("ticker")).join(others, ["period", "ticker"], "left_anti") \
            .select("period", "ticker", F.lit(None).cast("double").alias("beta"), "next_period")
        self.store.write_quarters("beta_table", betas.unionByName(empty), "period", touched, append=True)
        # Only now: a replay after a stop must find the first close again.
        self.store.write("tickers", known)

    # ------------------------------------------------------------ running

    def run(self, quotes_path: str, files_per_batch: int | None = None) -> None:
        """Process every quote file available now, then stop."""
        stream = (self.spark.readStream.schema(QUOTE_SCHEMA)
                  .options(**batch_limit(files_per_batch))
                  .parquet(stream_path(self.spark, quotes_path)))
        query = (stream.writeStream.foreachBatch(lambda df, i: self.apply(df, i))
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def table(self, name: str) -> DataFrame:
        return self.prices() if name == "prices" else self.store.read(name)
