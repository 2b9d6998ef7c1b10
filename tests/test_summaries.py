"""Quartiles from stored summaries stay within their rank error, and only changed days are renewed."""

import datetime
import os

from pyspark.sql import functions as F

from pricelens.operators import summaries
from pricelens.plans.dashboard import monthly_price_quartiles
from pricelens.plans.models import wide


def _within_bounds(row, prices):
    """At most one percent of the prices, and one, lie between the value and the true quantile."""
    for p, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert sum(x < value for x in prices) <= (p + 0.01) * row.n + 1
        assert sum(x > value for x in prices) <= (1 - p + 0.01) * row.n + 1
    return row.n == len(prices)


def test_every_slice_keeps_the_rank_error(spark, odd_dir):
    rows = wide(spark, odd_dir).select("date_day", "category", "gender", "effective_price_usd").dropna(
        subset=["date_day", "effective_price_usd"]).collect()
    found = monthly_price_quartiles(spark, odd_dir).collect()
    months, categories, genders = ({f(r) for r in rows} for f in (lambda r: r.date_day.replace(day=1), lambda r: r.category, lambda r: r.gender))
    prices = {}
    for r in rows:
        for c in ((True, None), (False, r.category)):
            for g in ((True, None), (False, r.gender)):
                prices.setdefault((r.date_day.replace(day=1), *c, *g), []).append(r.effective_price_usd)
    assert len(found) == len(prices) and len(months) > 5 and None in categories and len(genders) > 3
    assert all(_within_bounds(row, prices[tuple(row)[:5]]) for row in found)


def test_large_merged_groups_keep_the_rank_error(spark, scratch):
    frame = spark.range(200_000).select(
        F.expr("date'2025-01-01' + cast(id % 90 as int)").alias("date_day"), F.lit("A").alias("category"), (F.col("id") % 7).cast("string").alias("gender"),
        (F.pow(F.rand(5), 3) * 1000).alias("effective_price_usd")).cache()
    path = os.path.join(scratch, "days")
    assert len(summaries.refresh_summaries(frame, path)) == 90
    row = summaries.price_spread(summaries.stored_summaries(spark, path), since=datetime.date(2025, 1, 11), genders=["1", "2"]).first()
    chosen = frame.where("date_day >= '2025-01-11' and gender in ('1', '2')")
    assert _within_bounds(row, [r[0] for r in chosen.select("effective_price_usd").collect()])


def test_only_changed_days_are_renewed(spark, scratch):
    shape, path = "date_day date, category string, gender string, effective_price_usd double", os.path.join(scratch, "days")
    day = lambda n: datetime.date(2025, 3, n)
    rows = [(day(1), "A", None, 1.0), (day(2), "A", "MEN", 2.0), (day(2), "A", "MEN", 4.0), (day(3), None, "MEN", 3.0), (None, "A", "MEN", 9.0), (day(4), "A", "MEN", None)]
    assert summaries.refresh_summaries(spark.createDataFrame(rows, shape), path) == [day(1), day(2), day(3)]
    assert summaries.refresh_summaries(spark.createDataFrame(rows[::-1], shape), path) == []
    changed = [rows[0], rows[1], (day(2), "B", "MEN", 4.0), (day(5), "A", "MEN", 5.0)]
    assert summaries.refresh_summaries(spark.createDataFrame(changed, shape), path) == [day(2), day(3), day(5)]
    assert summaries.refresh_summaries(spark.createDataFrame(changed, shape), path) == []
    stored = summaries.stored_summaries(spark, path)
    assert {tuple(row) for row in stored.where("n > 0").select("date_day", "category", "gender", "n").collect()} == {
        (day(1), "A", None, 1), (day(2), "A", "MEN", 1), (day(2), "B", "MEN", 1), (day(5), "A", "MEN", 1)}
    assert tuple(summaries.price_spread(stored).first()) == (4, 1.0, 2.0, 4.0)
    assert summaries.monthly_price_quartiles(summaries.stored_summaries(spark, path + "-none")).count() == 0
