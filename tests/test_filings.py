import os

import pytest

from quarterline import jobs
from quarterline.plans import filings_sql as S
from tests.oracle import assert_same_rows

CASES = [
    ("clean_submissions", S.CLEAN_SUBMISSIONS_SQL),
    ("clean_facts", S.CLEAN_FACTS_SQL),
    ("build_filings", S.BUILD_FILINGS_SQL),
    ("dropped_submissions", S.DROPPED_SUBMISSIONS_SQL),
    ("duplicate_fact_cells", S.DUPLICATE_FACT_CELLS_SQL),
    ("filing_funnel", S.FILING_FUNNEL_SQL),
    ("tag_availability", S.TAG_AVAILABILITY_SQL),
    ("ratio_availability", S.RATIO_AVAILABILITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"{folder} tables absent")
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql)
