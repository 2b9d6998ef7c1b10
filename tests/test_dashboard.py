"""Dashboard queries against their result SQL, on the small and odd tables."""

import pytest

from pricelens.plans import dashboard as d
from tests.oracle import assert_same, duck

ORDERED = {"market_comparison", "price_trend", "top_premium_products", "row_sample"}
CASES = ["market_comparison", "filter_slice", "filter_options", "kpi_summary", "price_volatility",
         "market_reach", "avg_discount", "avg_price_by_category_gender", "price_trend",
         "gender_share", "latest_snapshot_avg", "top_premium_products", "category_leader",
         "top_gender", "row_sample", "dashboard_kpis", "dashboard_slices"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_dashboard_query_matches_sql(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    job = getattr(d, name)
    sql = getattr(d, name.upper() + "_SQL")
    assert_same(job(spark, folder), duck(folder), sql, ordered=name in ORDERED, rel=1e-7)
