"""Properties of the staging rule and the models."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.functions import descending_text_key, winner_struct
from pricelens.operators import models
from pricelens.operators.cleaning import dedup_by_source
from pricelens.plans.models import raw_prices, usd_rates

TEXT = st.one_of(st.none(), st.text(alphabet="ab\x00é ", max_size=3))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab\x00éz", max_size=4), min_size=2, max_size=12, unique=True))
def test_descending_key_reverses_code_point_order(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    by_key = [r.w for r in df.orderBy(descending_text_key(F.col("w"))).collect()]
    by_desc = [r.w for r in df.orderBy(F.col("w").desc()).collect()]
    assert by_key == by_desc


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2"]), TEXT, TEXT,
                          st.one_of(st.none(), st.integers(0, 3))), min_size=1, max_size=14))
def test_min_of_winner_struct_equals_top_row_of_window(spark, rows):
    df = spark.createDataFrame(rows, "k string, record_source string, t1 string, t2 int")
    ties = ["t1", "t2"]
    by_window = {(r.k, r.record_source, r.t1, r.t2) for r in dedup_by_source(df, ["k"], ties).collect()}
    agg = df.groupBy("k").agg(F.min(winner_struct(ties, ["record_source", "t1", "t2"])).alias("w"))
    by_min = {(r.k, r.w.record_source, r.w.t1, r.w.t2) for r in agg.collect()}
    assert by_window == by_min


def test_staging_ignores_row_order_and_partitioning(spark, small_dir):
    raw, rates = raw_prices(spark, small_dir), usd_rates(spark, small_dir)
    base = models.stg_prices(raw, rates)
    shuffled = models.stg_prices(raw.orderBy(F.rand(11)).repartition(7), rates)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_effective_price_never_exceeds_list_price(spark, odd_dir):
    stg = models.stg_prices(raw_prices(spark, odd_dir), usd_rates(spark, odd_dir))
    assert stg.where(F.col("effective_price_local") > F.col("price_local")).count() == 0


def test_star_join_keeps_every_fact_row(spark, odd_dir):
    m = models.build_marts(raw_prices(spark, odd_dir), usd_rates(spark, odd_dir))
    wide = models.star_join(m["fct_daily_prices"], m["dim_product"], m["dim_geography"])
    assert wide.count() == m["fct_daily_prices"].count()
