import datetime as dt

from quarterline.plans.models import persistence_pairs
from quarterline.plans.prices import price_quality_report

DAY = dt.date(2018, 1, 2)


def test_rows_that_differ_only_in_adjusted_close_are_revisions(spark):
    rows = [("AB", 1.0, 1.0, adjusted, 1.0, 1.0, 5, DAY) for adjusted in (1.0, 1.0, 2.0)]
    prices = spark.createDataFrame(rows, "ticker string, open double, close double, adj_close double, "
                                         "low double, high double, volume long, date date")
    report = price_quality_report(prices, spark.createDataFrame([("AB",)], "ticker string")).first()
    assert (report["rows"], report["repeated_rows"], report["revised_days"]) == (3, 1, 1)


def test_two_prices_of_one_quarter_pair_separately(spark):
    q1, q2, q3 = dt.date(2017, 3, 31), dt.date(2017, 6, 30), dt.date(2017, 9, 30)
    rows = [("AB", q1, q2, 10.0, 20.0), ("AB", q1, q2, 11.0, 20.0), ("AB", q2, q3, 20.0, 40.0)]
    quarters = spark.createDataFrame(rows, "ticker string, period date, next_period date, "
                                           "stock_price double, next_period_price double")
    pairs = persistence_pairs(quarters).select("true_label", "predicted_label")
    assert [tuple(r) for r in pairs.collect()] == [("high_positive", "high_positive")] * 2
