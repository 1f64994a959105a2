import zipfile

import pytest

from quarterline.plans import prices as P
from quarterline.plans.staged import merge_filing_archives, refresh_stored_prices
from quarterline.sources import InputTables, TableStore
from quarterline.sources.files import scan_csv, scan_zip_members, write_csv

SUBMISSIONS = ("adsh\tcik\tname\tsic\tcountryinc\tform\tperiod\tfy\tfp\tfiled\textra\n"
               "a-1\t0001\tACME \"CO\tX\tUS\t10-Q\t20160331\t2016\tQ1\t20160501\tz\n"
               "a-2\t0002\tBOLT\tX\tUS\t8-K\t20160331\t2016\tQ1\t20160501\tz\n")
FACTS = ("adsh\ttag\tversion\tddate\tqtrs\tuom\tdimh\tiprx\tvalue\n"
         "a-1\tAssets\tus-gaap/2015\t20160331\t0\tUSD\t0x00000000\t0\t12.5\n"
         "a-2\tAssets\tus-gaap/2015\t20160331\t0\tUSD\t0x00000000\t0\t7\n")


@pytest.fixture
def archives(tmp_path):
    folder = tmp_path / "archives"
    folder.mkdir()
    with zipfile.ZipFile(folder / "2016q1.zip", "w") as z:
        z.writestr("sub.tsv", SUBMISSIONS)
        z.writestr("num.tsv", FACTS)
        z.writestr("old/sub.tsv", "adsh\nother\n")
    (folder / "readme.txt").write_text("notes")
    (folder / "empty").write_text("")
    (folder / "long.txt").write_text("not an archive " * 50)
    return str(folder)


def test_archives_become_the_merged_table(spark, archives, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):  # the second run replaces the first one's table
        rows = merge_filing_archives(archives, store).collect()
        assert [(r.adsh, r.archive, r.cik, r.name, r.assets) for r in rows] == \
            [("a-1", "2016q1", "0001", 'ACME "CO', 12.5)]


def test_archive_without_the_member_fails(spark, archives):
    with pytest.raises(Exception, match="no member missing.tsv"):
        scan_zip_members(spark, archives, "missing.tsv", ["adsh"]).collect()


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("007", 1.5, 'a "b", c'), ("NA", None, None)], "code string, x double, t string")
    write_csv(df, str(tmp_path / "out"))
    back = scan_csv(spark, str(tmp_path / "out"), {"t": "string", "x": "double", "code": "string"}, na_values=("NA",))
    assert {tuple(r) for r in back.collect()} == {('a "b", c', 1.5, "007"), (None, None, None)}


def test_stored_price_refresh_starts_from_history_and_repeats_harmlessly(spark, sf0001, tmp_path):
    t = InputTables(spark, sf0001)
    store = TableStore(spark, str(tmp_path / "prices"))
    expected = [tuple(r) for r in P.refresh_prices(P.clean_prices(t.prices), t.quotes).collect()]
    first = [tuple(r) for r in refresh_stored_prices(store, t.prices, t.quotes).collect()]
    again = [tuple(r) for r in refresh_stored_prices(store, t.prices.limit(0), t.quotes).collect()]
    assert set(first) == set(again) == set(expected) and len(first) == len(again) == len(expected)
