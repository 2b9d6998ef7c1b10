"""Distribution jobs: SQL comparisons, brute-force checks and error bounds."""

import math

import numpy as np
import pytest

from pricelens.operators import distributions as dist


def _within_rank_bound(values, q, p, n):
    below = int((values < q).sum())
    above = int((values > q).sum())
    return below <= (p + 0.01) * n + 1 and above <= (1 - p + 0.01) * n + 1


def test_histogram_constant_and_empty(spark):
    one = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = dist.histogram(one).collect()
    assert [(r.bin, r.low, r.high, r.n_values) for r in rows] == [(1, 5.0, 5.0, 2)]
    empty = spark.createDataFrame([], "v double")
    assert dist.histogram(empty).collect() == []
    assert dist.gaussian_kde(empty).collect() == []
