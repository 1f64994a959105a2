"""Running counts and exact quantiles without gathering a group in one task.

A group's values are first counted per distinct value.  A quantile sketch then
cuts them into ranges, each range's total gives the count before the next one,
and only the values inside a range are ordered.  The sketch decides how evenly
the ranges are filled and never the result, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def running_counts(rows: DataFrame, keys: list[str], counts: dict[str, Column],
                   value: str = "value") -> DataFrame:
    """One row per group and distinct value: ``keys``, ``value``, each of
    ``counts`` over the rows with that value, and ``upto_<name>`` over all of the
    group's rows up to and including it.  Null keys form groups like others."""
    own = list(counts)
    per_value = (rows.groupBy(F.struct(*keys).alias("_g"), value)
                 .agg(*[c.alias(name) for name, c in counts.items()]))
    edges = per_value.groupBy("_g").agg(F.percentile_approx(
        value, [i / RANGES for i in range(1, RANGES)]).alias("_edges"))
    # The edges and totals have one and RANGES rows per group.
    ranged = per_value.join(F.broadcast(edges), "_g").withColumn(
        "_range", F.size(F.filter("_edges", lambda edge: edge < F.col(value)))).drop("_edges")
    totals = ranged.groupBy("_g", "_range").agg(*[F.sum(c).alias(c) for c in own])
    earlier = Window.partitionBy("_g").orderBy("_range")
    before = totals.select("_g", "_range", *[
        (F.sum(c).over(earlier) - F.col(c)).alias(f"_before_{c}") for c in own])
    inside = Window.partitionBy("_g", "_range").orderBy(value)
    return ranged.join(F.broadcast(before), ["_g", "_range"]).select(
        "_g.*", value, *own,
        *[(F.col(f"_before_{c}") + F.sum(c).over(inside)).alias(f"upto_{c}") for c in own])


def quantiles(rows: DataFrame, keys: list[str], probabilities: dict[str, float],
              value: str = "value") -> DataFrame:
    """One row per group: ``keys`` and a column per entry of ``probabilities``,
    interpolated linearly between the closest ranks of the non-null values."""
    ranked = running_counts(rows.where(F.col(value).isNotNull()), keys,
                            {"n": F.count(F.lit(1))}, value)
    group = F.struct(*keys)
    sizes = rows.where(F.col(value).isNotNull()).groupBy(group.alias("_g")).agg(
        F.count(F.lit(1)).alias("_size"))
    placed = ranked.withColumn("_g", group).join(F.broadcast(sizes), "_g")

    def at(rank: Column) -> Column:
        """The value at a rank that counts from 0."""
        here = (rank < F.col("upto_n")) & (rank >= F.col("upto_n") - F.col("n"))
        return F.max(F.when(here, F.col(value)))

    picked = []
    for name, p in probabilities.items():
        position = F.lit(p) * (F.col("_size") - 1)
        picked += [at(F.floor(position)).alias(f"_lo_{name}"),
                   at(F.ceil(position)).alias(f"_hi_{name}"),
                   F.max(position - F.floor(position)).alias(f"_part_{name}")]

    def between(name: str) -> Column:
        low, high, part = (F.col(f"_{x}_{name}") for x in ("lo", "hi", "part"))
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    return placed.groupBy("_g").agg(*picked).select(
        "_g.*", *[between(name).alias(name) for name in probabilities])
