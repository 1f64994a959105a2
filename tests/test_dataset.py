import os

import pytest

from quarterline import jobs
from quarterline.plans import dataset_sql as S
from tests.oracle import assert_same_rows

CASES = [
    ("build_dataset", S.BUILD_DATASET_SQL),
    ("build_dataset_from_history", S.BUILD_DATASET_FROM_HISTORY_SQL),
    ("build_features", S.BUILD_FEATURES_SQL),
    ("unmatched_filings", S.UNMATCHED_FILINGS_SQL),
    ("sector_quarter_returns", S.SECTOR_QUARTER_RETURNS_SQL),
    ("column_profile", S.COLUMN_PROFILE_SQL),
    ("describe_panel", S.DESCRIBE_PANEL_SQL),
    ("head_rows", S.HEAD_ROWS_SQL),
    ("select_numeric_features", S.SELECT_NUMERIC_FEATURES_SQL),
    ("describe_features", S.DESCRIBE_FEATURES_SQL),
    ("describe_features_by_class", S.DESCRIBE_FEATURES_BY_CLASS_SQL),
    ("iqr_fences", S.IQR_FENCES_SQL),
    ("filter_iqr_outliers", S.FILTER_IQR_OUTLIERS_SQL),
    ("melt_features", S.MELT_FEATURES_SQL),
    ("class_counts", S.CLASS_COUNTS_SQL),
    ("box_stats", S.BOX_STATS_SQL),
    ("class_density", S.CLASS_DENSITY_SQL),
    ("pair_bins", S.PAIR_BINS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"{folder} tables absent")
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql, digits=8)
