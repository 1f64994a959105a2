"""Intermediate tables in the cluster's shared folder, and joins with large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.session import run_dir

HEAVY_GROUPS = 1000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back, so
    that later steps neither recompute it nor depend on a lost executor."""
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join each row with its group without dealing a huge group to one task.

    ``groups`` has one row per ``key`` with its number of rows in ``size``, out
    of ``total``.  At most ``HEAVY_GROUPS`` groups hold more than a
    ``1 / HEAVY_GROUPS`` share each; those are broadcast, the others shuffled.
    """
    heavy = F.broadcast(groups.where(F.col(size) * HEAVY_GROUPS > total))
    return rows.join(heavy, key).unionByName(
        rows.join(heavy.select(key), key, "left_anti").join(groups, key))
