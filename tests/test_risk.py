import datetime as dt
import os

import pytest

from quarterline import jobs
from quarterline.plans import risk
from quarterline.plans import risk_sql as S
from tests.oracle import assert_same_rows

CASES = [
    ("beta_table", S.BETA_TABLE_SQL),
    ("return_covariance", S.RETURN_COVARIANCE_SQL),
    ("beta_by_sector", S.BETA_BY_SECTOR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"{folder} tables absent")
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql, digits=8)


def test_beta_edge_cases(spark):
    """Four days of one quarter; a dash in the comments means no price row."""
    days = [dt.date(2009, 4, 1), dt.date(2009, 4, 2), dt.date(2009, 4, 3), dt.date(2009, 4, 6)]
    index = [100.0, 110.0, 99.0, 108.9]
    closes = {
        "FULL": [50, 60, 48, 57.6],      # plain case
        "GAP": [50, None, 48, 57.6],     # carried forward over the gap
        "LATE": [None, 60, 48, 57.6],    # index variance over all days
        "GONE": [50, 60, None, None],    # zero returns after the last close
        "ONE": [None, None, 48, 57.6],   # one paired return only
    }
    prices = spark.createDataFrame(
        [(t, d, float(c)) for t, cs in closes.items() for d, c in zip(days, cs) if c is not None],
        "ticker string, date date, close double")
    market = spark.createDataFrame([(d, c) for d, c in zip(days, index)],
                                   "date date, close double")
    got = {r.ticker: r.beta for r in risk.beta_table(prices, market).collect()}
    assert got["FULL"] == pytest.approx(2.0)
    assert got["GAP"] == pytest.approx(0.7)
    assert got["LATE"] == pytest.approx(3.0)
    assert got["GONE"] == pytest.approx(0.5)
    assert got["ONE"] is None
