"""Histogram and kernel density of a numeric column.

Both read one numeric column, NULLs ignored.  Range, count and
spread come from one small aggregate and are inlined as constants, so no
join with a one-row statistics table is needed.  The grid of either is a
handful of rows (bins, or density points) joined to per-bin results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summary(values: DataFrame, spread: bool = False):
    """Count, minimum, maximum (and sample standard deviation) of ``v``.

    A single partially aggregated row; its few numbers are read on the
    driver and become literals of the main aggregate, which keeps that
    aggregate free of subqueries and fully code-generated.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")]
    if spread:
        aggs.append(F.stddev_samp("v").alias("s"))
    return values.agg(*aggs).first()


def sturges(n: int) -> int:
    """ceil(log2 n) + 1, exactly: ceil(log2 n) is the bit length of n - 1."""
    return (n - 1).bit_length() + 1 if n > 1 else 1


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())


def histogram(df: DataFrame, bins: int | None = None, col: str = "v") -> DataFrame:
    """Equal-width bin counts of ``col`` over [min, max]: ``bin``, ``low``, ``high``, ``n_values``.

    NULLs are ignored.  Bin b covers [low, high); the last bin also holds the
    maximum.  Empty bins are listed with 0.  A constant column gives one bin
    [min, max].  Without ``bins`` the count follows the Sturges rule.
    """
    values = _values(df, col)
    spark = values.sparkSession
    stats = _summary(values)
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if n == 0:
        return spark.createDataFrame([], "bin int, low double, high double, n_values bigint")
    k = 1 if hi == lo else (bins or sturges(n))
    width = (hi - lo) / k
    edges = [lo + i * width for i in range(k)] + [hi]
    v = F.col("v")
    if k == 1:
        b = F.lit(1)
    else:
        guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1,
                                   F.lit(1)), F.lit(k))
        edge = F.array(*[F.lit(e) for e in edges])
        # Settle rounding at the edges so every value lies in its reported [low, high).
        b = (F.when(v < F.element_at(edge, guess), guess - 1)
              .when((v >= F.element_at(edge, guess + 1)) & (guess < k), guess + 1)
              .otherwise(guess))
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_values"))
    grid = spark.createDataFrame([(i + 1, edges[i], edges[i + 1]) for i in range(k)],
                                 "bin int, low double, high double")
    return (grid.join(counts, "bin", "left")
                .select("bin", "low", "high",
                        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"))
                .orderBy("bin"))


def _kernel_sums(grid, inv_h: float, chunk: int = 4096):
    """Per-task partial sums of c * exp(-((x - v) * inv_h)^2 / 2) at every grid x.

    Runs on Arrow batches of (v, c) rows; yields one row per grid point, so
    a task emits ``len(grid)`` rows however many values it holds.
    """
    def partial(batches):
        import numpy as np
        import pandas as pd
        xs = np.asarray(grid, dtype="float64")
        acc = np.zeros(len(xs))
        for pdf in batches:
            v = pdf["v"].to_numpy(dtype="float64")
            c = pdf["c"].to_numpy(dtype="float64")
            for lo in range(0, len(v), chunk):
                z = (xs[:, None] - v[None, lo:lo + chunk]) * inv_h
                acc += (np.exp(-0.5 * z * z) * c[None, lo:lo + chunk]).sum(axis=1)
        yield pd.DataFrame({"i": np.arange(len(xs), dtype="int32"), "s": acc})
    return partial


def gaussian_kde(df: DataFrame, points: int = 200, col: str = "v") -> DataFrame:
    """Gaussian kernel density of ``col`` on ``points`` evenly spaced x from min to max.

    Bandwidth by Scott's rule, h = s * n^(-1/5) with s the sample standard
    deviation.  Values are counted first (prices repeat heavily) and
    partitioned by Spark; each task adds up the kernels of its values at all
    grid points with NumPy on Arrow batches, and a Spark aggregate sums the
    per-task partial results.  No value-by-point rows are formed.  NULLs are
    ignored.
    """
    values = _values(df, col)
    spark = values.sparkSession
    stats = _summary(values, spread=True)
    n, lo, hi, s = stats["n"], stats["lo"], stats["hi"], stats["s"]
    if not n:
        return spark.createDataFrame([], "x double, density double")
    step = (hi - lo) / (points - 1)
    xs = [lo + i * step for i in range(points - 1)] + [hi]
    h = s * n ** -0.2 if s else None
    if not h:
        return spark.createDataFrame([(x, None) for x in xs], "x double, density double")
    counted = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    sums = (counted.mapInPandas(_kernel_sums(xs, 1.0 / h), "i int, s double")
                   .groupBy("i").agg(F.sum("s").alias("s")))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    grid = spark.createDataFrame(list(enumerate(xs)), "i int, x double")
    return (grid.join(sums, "i", "left")
                .select("x", (F.coalesce(F.col("s"), F.lit(0.0)) * F.lit(norm)).alias("density"))
                .orderBy("x"))
