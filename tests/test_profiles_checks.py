"""Profiling and quality jobs against their result SQL."""

import pytest

from pricelens.plans import checks as c
from pricelens.plans import profiles as p
from tests.oracle import assert_same, duck

ORDERED = {"category_frequency", "gender_segment_frequency", "top_subcategories",
           "rare_subcategories", "null_profile"}
PROFILES = ["category_frequency", "gender_segment_frequency", "top_subcategories",
            "rare_subcategories", "duplicate_key_audit", "duplicate_drilldown", "null_profile",
            "sale_above_list_count", "zero_or_null_price_count", "schema_matrix", "schema_drift"]
CHECKS = ["check_unique", "check_not_null", "check_accepted_values", "check_relationships",
          "check_non_negative", "quality_report"]


@pytest.mark.parametrize("name", PROFILES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_profile_matches_sql(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    sql = getattr(p, name.upper() + "_SQL")
    assert_same(getattr(p, name)(spark, folder), duck(folder), sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_check_matches_sql(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    sql = getattr(c, name.upper() + "_SQL")
    assert_same(getattr(c, name)(spark, folder), duck(folder), sql)


def test_approx_distinct_subcategories_within_bound(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = p.approx_distinct_subcategories(spark, folder).first()[0]
        exact = duck(folder).execute(
            "SELECT count(DISTINCT subcategory) FROM price_snapshots").fetchone()[0]
        assert 0.95 * exact <= got <= 1.05 * exact
