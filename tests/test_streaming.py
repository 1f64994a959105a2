import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarterline import jobs
from quarterline.plans import prices as P
from quarterline.plans import risk as R
from quarterline.streaming import PriceStream

DERIVED = ("quarter_end_prices", "beta_table")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _feed(spark, root, folder, parts, which):
    """Land parts ``which`` (1-based, in that order) of the quote table cut
    into ``parts`` slices by arrival time."""
    quotes = spark.read.parquet(f"{root}/quotes.parquet").withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("received_at")))
    for i in which:
        quotes.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.parquet(f"{folder}/part{i}")


@pytest.fixture(scope="module")
def expected(spark, sf001):
    t = jobs._tables(spark, sf001)
    refreshed = jobs.refreshed_prices(t)
    return {
        "prices": _rows(refreshed),
        "quarter_end_prices": _rows(P.quarter_end_prices(refreshed,
                                                         P.clean_securities(t.securities))),
        "beta_table": _rows(R.beta_table(refreshed, t.market)),
    }


def _stream(spark, sf001, folder):
    t = jobs._tables(spark, sf001)
    s = PriceStream(spark, folder, derive=DERIVED)
    s.start(P.clean_prices(t.prices), securities=P.clean_securities(t.securities),
            market=t.market)
    return s


def test_out_of_order_batches_match_batch_jobs(spark, sf001, tmp_path, expected):
    landing = str(tmp_path / "landing")
    _feed(spark, sf001, landing, 4, [4, 3, 2, 1])
    s = _stream(spark, sf001, str(tmp_path / "tables"))
    s.run(f"{landing}/*/*.parquet", files_per_batch=1)
    for name in ("prices", *DERIVED):
        assert _rows(s.table(name)) == expected[name], name


def test_restart_and_replay_lose_and_repeat_nothing(spark, sf001, tmp_path, expected):
    landing = str(tmp_path / "landing")
    tables = str(tmp_path / "tables")
    _feed(spark, sf001, landing, 3, [1])
    _stream(spark, sf001, tables).run(f"{landing}/*/*.parquet")
    # A replay of an already applied batch id changes nothing.
    again = _stream(spark, sf001, tables)
    again.apply(spark.read.parquet(f"{landing}/part1"), 0)
    _feed(spark, sf001, landing, 3, [2, 3])
    restarted = _stream(spark, sf001, tables)
    restarted.run(f"{landing}/*/*.parquet")
    for name in ("prices", *DERIVED):
        assert _rows(restarted.table(name)) == expected[name], name


def test_first_close_adds_the_ticker_to_every_quarter(spark, tmp_path):
    """NEW is in the history without a close and gets its first one from a quote;
    the batch is then repeated as after a stop, before its tickers were stored."""
    def day(d, ticker, close):
        return (dt.date.fromisoformat(d), close, close, close, close, 1, ticker)
    days = ["2018-03-01", "2018-03-02", "2018-03-05", "2018-06-01", "2018-06-04", "2018-06-05"]
    history = spark.createDataFrame(
        [day(d, "OLD", 10.0 + i * i) for i, d in enumerate(days)] + [day("2018-06-05", "NEW", None)],
        "date date, open double, high double, low double, close double, volume bigint, ticker string")
    later = ["2018-07-02", "2018-07-03", "2018-07-05"]
    quotes = history.limit(0).unionByName(spark.createDataFrame(
        [day(d, t, 20.0 + i * i) for i, d in enumerate(later) for t in ("OLD", "NEW")], history.schema))
    market = spark.createDataFrame([(dt.date.fromisoformat(d), 100.0 + i % 3) for i, d in enumerate(days + later)],
                                   "date date, close double")
    read = []
    stream = PriceStream(spark, str(tmp_path), derive=("beta_table",))
    stream.start(history, market=market)
    prices = stream.prices
    stream.prices = lambda: read.append(1) or prices()
    write = stream.store.write
    stream.store.write = lambda *args: None
    stream.apply(quotes, 0)
    stream.store.write = write
    stream.apply(quotes, 0)
    assert not read, "the whole price table was read again"
    want = R.beta_table(history.unionByName(quotes), market)
    assert sorted(map(repr, stream.table("beta_table").collect())) == sorted(map(repr, want.collect()))
    assert stream.table("beta_table").where("ticker = 'NEW'").count() == 3


def test_many_small_files_share_a_batch(spark, sf0001, tmp_path):
    t = jobs._tables(spark, sf0001)
    _feed(spark, sf0001, str(tmp_path / "landing"), 4, [1, 2, 3, 4])
    stream = PriceStream(spark, str(tmp_path / "tables"))
    stream.start(P.clean_prices(t.prices))
    applied, apply = [], stream.apply
    stream.apply = lambda df, i: applied.append(i) or apply(df, i)
    stream.run(f"{tmp_path}/landing/*/*.parquet")
    assert applied == [0]
    assert sorted(map(repr, stream.table("prices").collect())) == sorted(map(repr, jobs.refreshed_prices(t).collect()))
