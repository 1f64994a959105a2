"""Most frequent values per group, with every tied value kept.

Spark's ``mode`` returns one of the tied values; the filters here need all of
them.  The counts are a partial aggregation, so the result is one small row
per (group, value) whatever the skew of the input, and the filter is a
semi-join against that small table, which adaptive execution broadcasts once
it has measured it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def modal_values(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """(by..., col) for each value of ``col`` that is most frequent within its
    ``by`` group, counting non-null values over all rows; ties all kept."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(*by, col)
              .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*by)
    return (counts.withColumn("_top", F.max("_n").over(w))
            .where(F.col("_n") == F.col("_top")).select(*by, col))


def filter_modal(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Rows whose ``col`` is a modal value of their ``by`` group."""
    return df.join(modal_values(df, col, by), [*by, col], "left_semi")
