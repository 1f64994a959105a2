import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quarterline.plans import prices as P
from quarterline.plans.staged import build_dataset_stages, refresh_dataset_stages
from quarterline.sources import InputTables, TableStore


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """A store whose process dies right after ``stop_after`` has been written."""

    stop_after = None

    def write(self, name, *args, **options):
        return self._stop(name, super().write(name, *args, **options))

    def write_quarters(self, name, *args, **options):
        return self._stop(name, super().write_quarters(name, *args, **options))

    def _stop(self, name, path):
        if name == self.stop_after:
            raise Stopped(name)
        return path


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return InputTables(spark, sf0001)


def test_stopped_refresh_is_completed_by_the_next_one(spark, tables, tmp_path):
    full = _rows(build_dataset_stages(tables, TableStore(spark, str(tmp_path / "full"))))
    early, arrived = F.col("archive") < "2016q1", F.col("received_at") < F.lit(dt.datetime(2018, 10, 15))
    before = SimpleNamespace(filings=tables.filings.where(early), facts=tables.facts.where(early),
                             securities=tables.securities, prices=tables.prices, market=tables.market,
                             quotes=tables.quotes.where(arrived))
    store = StoppingStore(spark, str(tmp_path / "store"))
    assert _rows(build_dataset_stages(before, store)) != full

    def refresh():
        return refresh_dataset_stages(store, tables.filings.where(~early), tables.facts.where(~early),
                                      tables.quotes.where(~arrived), tables.market)

    for stage in ("submissions", "merged_filings", "prices", "quarter_prices", "betas"):
        store.stop_after = stage
        try:
            refresh()
        except Stopped:
            continue
        # Nothing was left to write for this stage, because an earlier run had stored it.
        assert stage == "prices"
    store.stop_after = None
    assert _rows(refresh()) == full
    assert _rows(refresh()) == full


def test_archive_redelivered_in_one_table_keeps_the_other(spark, tables, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    full = _rows(build_dataset_stages(tables, store))
    again = F.col("archive") == "2016q2"
    none = F.lit(False)
    for filings, facts in ((none, again), (again, none)):
        panel = refresh_dataset_stages(store, tables.filings.where(filings), tables.facts.where(facts),
                                       tables.quotes.where(none), tables.market)
        assert _rows(panel) == full


def test_refresh_writes_only_touched_quarters(spark, tables, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    full = build_dataset_stages(tables, store)
    before = {name: store.latest(name)["quarters"] for name in ("panel", "prices", "betas")}
    late = dt.datetime(2019, 1, 1)
    ticker = full.where("period = '2018-09-30'").first()["ticker"]
    quote = spark.createDataFrame([(ticker, dt.date(2018, 12, 28), 1.0, 1.0, 1.0, 1.0, 5, late)], tables.quotes.schema)
    none = F.lit(False)
    refresh_dataset_stages(store, tables.filings.where(none), tables.facts.where(none), quote, tables.market)
    after = {name: store.latest(name)["quarters"] for name in before}
    changed = {name: {q for q in before[name] | after[name] if before[name].get(q) != after[name].get(q)}
               for name in before}
    assert changed["prices"] == changed["betas"] == {"2018-12-31"}
    assert changed["panel"] <= {"2018-09-30", "2018-12-31"}
    assert set(before["prices"]["2018-12-31"]) < set(after["prices"]["2018-12-31"])
    plan = P.stored_since(store.read("prices"), dt.date(2018, 10, 1))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(quarter" in plan
