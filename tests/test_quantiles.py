import numpy as np
import pytest

from quarterline.operators import stats
from quarterline.operators.quantiles import quantiles, running_counts
from pyspark.sql import functions as F


def test_quartiles_and_fences_of_a_worked_example(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 5, 6, 7, 19, 20)], "x double")
    fences = stats.iqr_fences(df, ["x"]).first()
    assert (fences.q1, fences.q3, fences.lower, fences.upper) == (3.0, 7.0, -9.0, 19.0)
    assert stats.describe(df, ["x"]).first().q50 == 5.0
    assert stats.filter_iqr_outliers(df, ["x"]).count() == 8


def test_quantiles_match_numpy_with_ties_and_null_groups(spark):
    rng = np.random.default_rng(5)
    groups = {None: rng.normal(size=3000), "ties": rng.integers(0, 3, 2001).astype(float),
              "one": np.array([4.0]), "two": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("ties", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(7)
    wanted = {"low": 0.0, "a": 0.1, "b": 0.75, "high": 1.0}
    found = {r.g: r for r in quantiles(df, ["g"], wanted).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert [found[g][n] for n in wanted] == pytest.approx(list(np.quantile(values, list(wanted.values()))))


def test_running_counts_add_up(spark):
    df = spark.createDataFrame([("a", float(i % 500)) for i in range(3000)], "g string, value double")
    rows = running_counts(df, ["g"], {"n": F.count(F.lit(1))}).orderBy("value").collect()
    assert [r.upto_n for r in rows] == [6 * (i + 1) for i in range(500)]


def test_empty_table_has_no_quantiles(spark):
    assert quantiles(spark.createDataFrame([], "g string, value double"), ["g"], {"m": 0.5}).count() == 0
