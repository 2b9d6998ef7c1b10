"""Monitoring jobs match their result SQL, and a slice filters every dashboard number."""

import pytest

from pricelens.plans import dashboard, history, monitoring
from tests.oracle import assert_same, duck

JOBS = [(module, name) for module in (monitoring, history) for name in dir(module)
        if name.islower() and f"{name.upper()}_SQL" in dir(module)]


@pytest.mark.parametrize("module, name", JOBS)
def test_job_matches_its_sql(spark, small_dir, odd_dir, module, name):
    for folder in (small_dir, odd_dir):
        sql = getattr(module, f"{name.upper()}_SQL")
        assert assert_same(getattr(module, name)(spark, folder), duck(folder), sql, rel=1e-7) > 0


def test_a_slice_filters_numbers(spark, small_dir):
    chosen = {"categories": ["FOOTWEAR"], "genders": ["MEN"]}
    sql = dashboard.MARKET_COMPARISON_SQL.replace("FROM wide WHERE", "FROM wide WHERE category = 'FOOTWEAR' AND gender = 'MEN' AND")
    assert sql != dashboard.MARKET_COMPARISON_SQL
    assert_same(dashboard.market_comparison(spark, small_dir, **chosen), duck(small_dir), sql, rel=1e-7)


def test_market_comparison_needs_no_product_join(spark, small_dir):
    plan = dashboard.market_comparison(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "product_key" not in plan
