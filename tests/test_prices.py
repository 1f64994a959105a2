import pytest

from quarterline import jobs
from quarterline.plans import prices_sql as S


CASES = [
    ("clean_securities", S.CLEAN_SECURITIES_SQL),
    ("clean_prices", S.CLEAN_PRICES_SQL),
    ("refresh_prices", S.REFRESH_PRICES_SQL),
    ("quarter_end_prices", S.QUARTER_END_PRICES_SQL),
    ("quarter_return_classes", S.QUARTER_RETURN_CLASSES_SQL),
    ("sector_return_class_counts", S.SECTOR_RETURN_CLASS_COUNTS_SQL),
    ("price_quality_report", S.PRICE_QUALITY_REPORT_SQL),
    ("ticker_quarter_coverage", S.TICKER_QUARTER_COVERAGE_SQL),
    ("late_quote_report", S.LATE_QUOTE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    from tests.oracle import assert_same_rows
    root = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql)
