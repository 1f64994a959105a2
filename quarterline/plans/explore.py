"""Exploration of the feature table: profiles, fences, shapes and samples.

These replace the charts of a notebook with the numbers behind them: box
plots become quartiles and whiskers, pair-plot diagonals become class-wise
kernel densities on a grid, and pair-plot scatters become 2-D bin counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.operators import stats
from quarterline.plans.dataset import FEATURE_COLUMNS
from quarterline.session import stored

LABEL = "return_type"


def select_numeric(features: DataFrame) -> DataFrame:
    """The numeric columns, in table order."""
    numeric = [f.name for f in features.schema.fields
               if f.dataType.typeName() in ("double", "float", "integer", "long", "short",
                                            "byte", "decimal")]
    return features.select(*numeric)


def describe_features(features: DataFrame) -> DataFrame:
    return stats.describe(features, FEATURE_COLUMNS)


def describe_features_by_class(features: DataFrame) -> DataFrame:
    return stats.describe(features, FEATURE_COLUMNS, by=[LABEL])


def approx_describe_features(features: DataFrame, eps: float = 0.01) -> DataFrame:
    return stats.approx_describe(features, FEATURE_COLUMNS, eps)


def iqr_fences(features: DataFrame, k: float = 3.0) -> DataFrame:
    return stats.iqr_fences(features, FEATURE_COLUMNS, k)


def filter_iqr_outliers(features: DataFrame, k: float = 3.0) -> DataFrame:
    return stats.filter_iqr_outliers(features, FEATURE_COLUMNS, k)


def approx_iqr_outlier_filter(features: DataFrame, k: float = 3.0,
                              eps: float = 0.01) -> DataFrame:
    """Outlier filter with fences from sketched quartiles."""
    fences = stats.approx_iqr_fences(features, FEATURE_COLUMNS, k, eps)
    return stats.filter_within_fences(features, fences, FEATURE_COLUMNS)


def melt_features(features: DataFrame) -> DataFrame:
    return stats.melt(features, ["adsh", LABEL], FEATURE_COLUMNS)


def class_counts(features: DataFrame) -> DataFrame:
    """Rows per return class, most frequent first."""
    return (features.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc(LABEL)))


def box_stats(features: DataFrame, filtered: bool = False) -> DataFrame:
    rows = filter_iqr_outliers(features) if filtered else features
    return stats.box_stats(rows, FEATURE_COLUMNS)


def _inliers(features: DataFrame) -> DataFrame:
    """Outlier-filtered rows written once to the shared folder: the
    summaries below read them for their ranges and again for their counts."""
    return stored(filter_iqr_outliers(features), "inliers")


def class_density(features: DataFrame) -> DataFrame:
    return stats.class_density(_inliers(features), FEATURE_COLUMNS, LABEL)


def pair_bins(features: DataFrame) -> DataFrame:
    return stats.pair_bins(_inliers(features), FEATURE_COLUMNS, LABEL)


def sample_rows(features: DataFrame, n: int = 1000, seed: int = 1205) -> DataFrame:
    return stats.sample_n(_inliers(features), n, seed)
