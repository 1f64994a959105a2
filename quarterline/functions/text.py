"""Text expressions and column-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode_apostrophes(c: Column | str) -> Column:
    """Replace the HTML entity for an apostrophe, and nothing else."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(col, F.lit("&#39;"), F.lit("'"))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn spaces into underscores."""
    return df.toDF(*[name.lower().replace(" ", "_") for name in df.columns])
