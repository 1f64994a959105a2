"""Summary statistics, outlier fences and distribution summaries.

Tables are reshaped to long form (one row per row and variable) and grouped
by variable, so every statistic is a partial aggregation.  Exact quantiles
interpolate between closest ranks and read their input several times, so pass
a stored table; the ``approx_*`` variants use a sketch in one pass instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.operators.quantiles import quantiles

INF = float("inf")
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def melt(df: DataFrame, ids: list[str], cols: list[str],
         variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long; missing values stay as rows with a null value."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot(ids, cols, variable, value)


def _moments(value: Column) -> list[Column]:
    infinite = F.abs(value) == F.lit(INF)
    avg = F.avg(value)
    return [
        F.count(value).alias("count"),
        F.when(~F.isnan(avg), avg).alias("mean"),
        F.when(F.count_if(infinite) == 0, F.stddev_samp(value)).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def _ordered(frame: DataFrame, keys: list[str]) -> DataFrame:
    return frame.select(*keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each
    column's non-null values, per ``by`` group.  Infinities count as values:
    the mean is the infinity (null when both signs occur) and std is null."""
    by = by or []
    long = melt(df, by, cols).where(F.col("value").isNotNull())
    keys = [*by, "variable"]
    moments = long.groupBy(F.struct(*keys).alias("_g")).agg(*_moments(F.col("value")))
    quartiles = quantiles(long, keys, QUARTILES).select(F.struct(*keys).alias("_g"), *QUARTILES)
    return _ordered(moments.join(quartiles, "_g").select("_g.*", "*"), keys)


def approx_accuracy(eps: float) -> int:
    """Sketch accuracy whose rank error is well inside ``eps`` of the count."""
    return max(10_000, int(math.ceil(10.0 / eps)))


def approx_describe(df: DataFrame, cols: list[str], eps: float = 0.01,
                    by: list[str] | None = None) -> DataFrame:
    """:func:`describe` with sketched quartiles, each within ``eps`` of the
    count in rank; the other statistics are exact."""
    by = by or []
    long = melt(df, by, cols).where(F.col("value").isNotNull())
    stats = long.groupBy(*by, "variable").agg(
        *_moments(F.col("value")),
        F.percentile_approx("value", list(QUARTILES.values()), approx_accuracy(eps)).alias("_q"))
    stats = stats.select("*", *[F.col("_q")[i].alias(n)
                                for i, n in enumerate(QUARTILES)])
    return _ordered(stats, [*by, "variable"])


def _fences(quartiles: DataFrame, k: float) -> DataFrame:
    q1, q3 = F.col("q1"), F.col("q3")
    return quartiles.select("variable", "q1", "q3", (q3 - q1).alias("iqr"),
                            (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
                            (q3 + F.lit(k) * (q3 - q1)).alias("upper"))


def iqr_fences(df: DataFrame, cols: list[str], k: float = 3.0) -> DataFrame:
    """Quartiles of each column and the fences q1 - k*iqr, q3 + k*iqr."""
    long = melt(df, [], cols).where(F.col("value").isNotNull())
    return _fences(quantiles(long, ["variable"], {"q1": 0.25, "q3": 0.75}), k)


def approx_iqr_fences(df: DataFrame, cols: list[str], k: float = 3.0,
                      eps: float = 0.01) -> DataFrame:
    """Fences from sketched quartiles (rank error well inside ``eps``)."""
    long = melt(df, [], cols).where(F.col("value").isNotNull())
    q = long.groupBy("variable").agg(
        F.percentile_approx("value", [0.25, 0.75], approx_accuracy(eps)).alias("_q"))
    return _fences(q.select("variable", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")), k)


def _literals(row) -> dict[str, Column]:
    return {k: F.lit(v).cast("double") for k, v in row.asDict().items()}


def _wide_bounds(fences: DataFrame, cols: list[str]) -> dict[str, Column]:
    """Every column's fences as double literals.  The fence table has one row
    per column, so fetching it is bounded, and the filter that uses it plans
    its input once instead of once per reference."""
    fields = []
    for c in cols:
        sel = F.col("variable") == F.lit(c)
        fields += [F.max(F.when(sel, F.col("lower"))).alias(f"{c}__lower"),
                   F.max(F.when(sel, F.col("upper"))).alias(f"{c}__upper")]
    return _literals(fences.agg(*fields).first())


def filter_within_fences(df: DataFrame, fences: DataFrame, cols: list[str]) -> DataFrame:
    """Rows inside ``lower <= value <= upper`` on every column; a null value
    fails."""
    bounds = _wide_bounds(fences, cols)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(
            F.col(c).between(bounds[f"{c}__lower"], bounds[f"{c}__upper"]), F.lit(False))
    return df.where(cond)


def filter_iqr_outliers(df: DataFrame, cols: list[str], k: float = 3.0) -> DataFrame:
    """Rows inside the fences of the unfiltered table on every column."""
    return filter_within_fences(df, iqr_fences(df, cols, k), cols)


def box_stats(df: DataFrame, cols: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within ``whisker`` IQRs of the
    box) and counts of values beyond them, per column."""
    long = melt(df, [], cols).where(F.col("value").isNotNull())
    q = quantiles(long, ["variable"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("_lo", F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1")))
    # One row per column: the quartile table is bounded by the column count.
    joined = long.join(F.broadcast(q), "variable")
    v = F.col("value")
    agg = joined.groupBy("variable", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if(v < F.col("_lo")).cast("bigint").alias("n_low"),
        F.count_if(v > F.col("_hi")).cast("bigint").alias("n_high"))
    return agg.select("variable", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      "n_low", "n_high")


def column_ranges(df: DataFrame, cols: list[str]) -> dict[str, Column]:
    """Each column's minimum and maximum as double literals (two numbers per
    column, computed in one aggregation)."""
    return _literals(df.agg(*[F.min(c).alias(f"{c}__lo") for c in cols],
                            *[F.max(c).alias(f"{c}__hi") for c in cols]).first())


def _kernel_sums(rows: DataFrame, cols: list[str], classes: list, points: int) -> DataFrame:
    """Gaussian kernels of each partition's values, added up at the grid points of
    their column and class."""
    shapes = [(r[0], r[1], r["h"], np.linspace(r["lo"], r["hi"], points)) for r in classes if r["h"] is not None]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(shapes), points))
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), object)
            values = {c: batch.column(1 + i).cast(pa.float64()).to_numpy(zero_copy_only=False)
                      for i, c in enumerate(cols)}
            for i, (variable, label, h, grid) in enumerate(shapes):
                x = values[variable][labels == label]
                x = x[~np.isnan(x)]
                totals[i] += np.exp(-0.5 * ((grid[:, None] - x) / h) ** 2).sum(1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([s[k] for s in shapes], points).tolist(), pa.string()) for k in (0, 1)]
            + [pa.array(np.tile(np.arange(points, dtype=np.int32), len(shapes))),
               pa.array(totals.ravel() / math.sqrt(2 * math.pi))], names=["variable", "label", "grid_index", "k"])

    return rows.mapInArrow(add_up, "variable string, label string, grid_index int, k double")


def class_density(df: DataFrame, cols: list[str], label: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of each column per class on an even grid.

    The grid runs from the column's minimum to its maximum over the whole
    input.  Bandwidth is the class's sample std times n^(-1/5); classes with
    fewer than two values or no spread get null densities.  Each partition adds
    up its own kernel sums, one per class, column and grid point.
    """
    long = melt(df, [label], cols).where(F.col("value").isNotNull())
    ranges = long.groupBy("variable").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    classes = long.groupBy("variable", label).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"))
    classes = classes.join(ranges, "variable").withColumn(
        "h", F.when((F.col("n") >= 2) & (F.col("s") > 0),
                    F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    # One row per (column, class): bounded by the column and class counts.
    small = F.broadcast(classes.select("variable", label, "n", "h", "lo", "hi").checkpoint())
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid_index = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")
    sums = _kernel_sums(df.select(F.col(label).alias("label"), *cols), cols, small.collect(), points) \
        .groupBy("variable", F.col("label").alias(label), "grid_index").agg(F.sum("k").alias("_k"))
    grid = small.select("variable", label, "n", "h", "lo", "hi", grid_index) \
        .withColumn("x", F.col("lo") + F.col("grid_index") * step)
    out = grid.join(sums, ["variable", label, "grid_index"], "left")
    density = F.when(F.col("h").isNotNull(),
                     F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("n") * F.col("h")))
    return out.select("variable", label, F.col("grid_index").cast("int"), "x",
                      density.alias("density"))


def pair_bins(df: DataFrame, cols: list[str], label: str, bins: int = 20) -> DataFrame:
    """Counts per class on a ``bins`` x ``bins`` grid for every column pair.

    A value's bin is floor(bins * (v - lo) / (hi - lo)) with lo and hi the
    column's range over the whole input; the maximum goes in the last bin and
    a constant column puts everything in bin 0.
    """
    r = column_ranges(df, cols)

    def bin_of(c: str) -> Column:
        lo, hi = r[f"{c}__lo"], r[f"{c}__hi"]
        raw = F.floor(F.lit(float(bins)) * (F.col(c) - lo) / (hi - lo)).cast("int")
        return F.when(F.col(c).isNull(), F.lit(None).cast("int")) \
            .when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))

    binned = df.select(label, *[bin_of(c).alias(c) for c in cols])
    pairs = [F.struct(F.lit(x).alias("x_variable"), F.lit(y).alias("y_variable"),
                      F.col(x).alias("x_bin"), F.col(y).alias("y_bin"))
             for i, x in enumerate(cols) for y in cols[i + 1:]]
    exploded = binned.select(label, F.inline(F.array(*pairs)))
    kept = exploded.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return kept.groupBy("x_variable", "y_variable", label, "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("n"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, lower-case type name, non-null count,
    and the table's row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                     F.col(f"_c{i}").cast("bigint").alias("non_null"),
                     F.col("_rows").cast("bigint").alias("rows"))
            for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows)))


def seeded_order(cols: list[str], seed: int) -> list[Column]:
    """A pseudo-random order that depends only on row content and ``seed``."""
    return [F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), *[F.col(c) for c in cols]]


def sample_n(df: DataFrame, n: int = 1000, seed: int = 1205) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same under any
    partitioning for one seed.  Planned as a bounded top-n per partition."""
    return df.orderBy(*seeded_order(df.columns, seed)).limit(n)


def head(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ``order`` ascending, nulls first."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)
