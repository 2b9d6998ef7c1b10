"""Physical plan shape: no Python in the hot path, broadcast lookups, pruning."""

import os

from pyspark.sql import functions as F

from pricelens.operators import models
from pricelens.plans import dashboard
from pricelens.plans.models import raw_prices, usd_rates
from pricelens.sources.tables import write_partitioned_clustered


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_has_no_python_udf_and_a_partial_group_limit(spark, small_dir):
    plan = _plan(models.stg_prices(raw_prices(spark, small_dir), usd_rates(spark, small_dir)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_rows_move_through_staging_without_hashed_keys(spark, small_dir):
    staging = models.stg_prices(raw_prices(spark, small_dir), usd_rates(spark, small_dir))
    before_shuffle = _plan(staging).rsplit("WindowGroupLimit", 1)[-1]
    assert "FileScan" in before_shuffle and "AS price_id" not in before_shuffle


def test_fact_rows_are_dealt_out_without_hashed_keys(spark, small_dir):
    staging = models.stg_prices(raw_prices(spark, small_dir), usd_rates(spark, small_dir))
    before_shuffle = _plan(models.fct_daily_prices(models.dealt_by_fact_keys(staging))).split("Exchange rangepartitioning", 1)[1]
    assert "AS fact_key" not in before_shuffle and "AS product_key" not in before_shuffle


def test_dashboard_frame_stores_staging_without_hashed_keys(spark, small_dir, monkeypatch):
    from pricelens.plans import models as plans
    stored, store = [], plans.store_working_copy
    monkeypatch.setattr(plans, "store_working_copy", lambda df, name: stored.append(df.columns) or store(df, name))
    plans.wide(spark, small_dir)
    assert len(stored) == 1 and "price_id" not in stored[0]


def test_flagship_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(dashboard.market_comparison(spark, small_dir))
    assert "discount_pct" not in plan and "available_size_count" not in plan


def test_stored_fact_prunes_days(spark, small_dir, scratch):
    m = models.build_marts(raw_prices(spark, small_dir), usd_rates(spark, small_dir))
    path = os.path.join(scratch, "fact")
    fact = write_partitioned_clustered(m["fct_daily_prices"], path)
    day = fact.select(F.min("date_day")).first()[0]
    q = fact.where(F.col("date_day") == F.lit(day))
    assert "PartitionFilters: [isnotnull(date_day" in _plan(q)
    dirs = [d for d in os.listdir(path) if d.startswith("date_day=")]
    assert len(dirs) == fact.select("date_day").distinct().count()


def test_bucketed_marts_join_without_shuffling_the_fact(spark, small_dir, scratch):
    from pricelens.plans.models import bucketed_wide, marts, publish_bucketed_marts, wide
    m = marts(spark, small_dir)
    publish_bucketed_marts(spark, m, "serving_test", buckets=8, location=os.path.join(scratch, "db"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        served = bucketed_wide(spark, "serving_test")
        plan = served._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        # Only the small market dimension and its join side may be shuffled.
        product_join = plan.split("SortMergeJoin")[-1]
        assert "Exchange hashpartitioning(product_key" not in product_join
        built = wide(spark, small_dir)
        assert served.exceptAll(built).count() == 0 and built.exceptAll(served).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(64 * 1024 * 1024))


def test_stored_fact_files_are_sorted_by_product_then_market(spark, small_dir, scratch):
    import glob

    import pyarrow.parquet as pq
    m = models.build_marts(raw_prices(spark, small_dir), usd_rates(spark, small_dir))
    path = os.path.join(scratch, "fact_sorted")
    write_partitioned_clustered(m["fct_daily_prices"], path)
    files = glob.glob(os.path.join(path, "date_day=*", "*.parquet"))
    assert files
    for f in files:
        t = pq.read_table(f, columns=["product_key", "geography_key"])
        keys = list(zip(t.column("product_key").to_pylist(), t.column("geography_key").to_pylist()))
        assert keys == sorted(keys)


def test_historic_rates_join_by_currency_and_day(spark, small_dir):
    import re

    from pricelens.plans.history import historic_usd_prices
    plan = _plan(historic_usd_prices(spark, small_dir))
    join = next(line for line in plan.splitlines() if "HashJoin" in line and "currency_code" in line)
    keys = re.findall(r"\[(.*?)\], \[(.*?)\], LeftOuter", join)[0]
    assert "currency_code" in keys[1] and "day" in keys[1] and join.rstrip().endswith("false")     # no further condition


def test_tasks_that_sort_raw_prices_read_small_parts(spark, small_dir, monkeypatch):
    from pricelens.plans import models as plans
    limit, store, seen = "spark.sql.files.maxPartitionBytes", plans.store_working_copy, []
    monkeypatch.setattr(plans, "store_working_copy", lambda df, name: seen.append(spark.conf.get(limit)) or store(df, name))
    before = spark.conf.get(limit)
    plans.wide(spark, small_dir)
    plans.stored_stg(spark, small_dir)
    assert seen == [str(16 << 20)] * 2 and spark.conf.get(limit) == before
