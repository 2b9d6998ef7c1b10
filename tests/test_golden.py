"""Hand-derived results on the 14-row golden feed."""

import pytest

from pricelens.operators import analytics as an
from pricelens.operators import models
from tests.golden import raw_frame, rates_frame


@pytest.fixture(scope="module")
def built(spark):
    raw, rates = raw_frame(spark), rates_frame(spark)
    marts = models.build_marts(raw, rates)
    wide = models.star_join(marts["fct_daily_prices"], marts["dim_product"], marts["dim_geography"])
    return raw, marts, wide


def test_staging_rows(built):
    _, marts, _ = built
    rows = {(r.snapshot_date.isoformat(), r.country_code, r.sku): r
            for r in marts["stg_prices"].collect()}
    assert len(rows) == 9
    expect = {
        ("2025-01-06", "US", "A1"): ("MEN", 70, 70.0, "feed_2"),
        ("2025-01-06", "DE", "A1"): ("WOMEN", 80, 100.0, "feed_1"),
        ("2025-01-06", "DE", "B2"): ("UNISEX", 40, 50.0, "feed_1"),
        ("2025-01-13", "US", "C3"): ("KIDS", 10, 10.0, "feed_1"),
        ("2025-01-13", "US", "D4"): ("OTHER", 0, 0.0, "feed_1"),
        ("2025-01-13", "XX", "D4"): ("OTHER", 15, None, "feed_1"),
        ("2025-01-13", "ZZ", "D4"): ("MEN", 20, 0.0, "feed_1"),
        ("2025-01-13", "US", "A1"): ("MEN", 90, 90.0, None),
        ("2025-01-13", "DE", "B2"): ("UNISEX", 30, 37.5, "feed_1"),
    }
    for key, (gender, eff, usd, src) in expect.items():
        r = rows[key]
        assert (r.gender, float(r.effective_price_local), r.effective_price_usd, r.record_source) == \
            (gender, eff, usd, src), key
    assert rows[("2025-01-06", "US", "A1")].price_id == "f7621eadf418864e98d5077e1610a7d5"


def test_discount_fractions(built):
    _, marts, _ = built
    got = {(r.date_day.isoformat(), r.effective_price_local): r.discount_percentage_local
           for r in marts["fct_daily_prices"].collect()}
    assert got[("2025-01-06", 70)] == pytest.approx(0.3)
    assert got[("2025-01-13", 15)] == pytest.approx(0.25)
    assert got[("2025-01-13", 10)] == 0.0  # NULL list price
    assert got[("2025-01-06", 80)] == 0.0  # sale above list is clamped


def test_dimensions(built):
    _, marts, _ = built
    products = {r.sku: r for r in marts["dim_product"].collect()}
    assert len(products) == 4
    a1 = products["A1"]
    assert (a1.product_name, a1.category, a1.subcategory, a1.gender) == ("Runner", "FOOTWEAR", "Trail", "WOMEN")
    assert marts["dim_geography"].count() == 6


def test_dashboard_numbers(built):
    _, _, wide = built
    k = an.kpi_summary(wide).first()
    assert (k.n_rows, k.avg_effective_price_usd, k.n_categories) == (9, 44.6875, 2)
    assert [(r.country_code, r.avg_effective_price_usd) for r in an.market_comparison(wide).collect()] == \
        [("DE", 62.5), ("US", 42.5), ("ZZ", 0.0), ("XX", None)]
    latest = an.latest_snapshot_avg(wide).first()
    assert (latest.date_day.isoformat(), latest.avg_effective_price_usd) == ("2025-01-13", 27.5)
    kpis = an.dashboard_kpis(wide).first()
    assert (kpis.n_rows, kpis.avg_effective_price_usd, kpis.latest_avg_usd) == (9, 44.6875, 27.5)


def test_empty_slice_gives_no_rows_or_null_means(built):
    _, _, wide = built
    empty = an.filter_slice(wide, ["NO SUCH CATEGORY"], None)
    k = an.kpi_summary(empty).first()
    assert (k.n_rows, k.avg_effective_price_usd, k.n_categories) == (0, None, 0)
    assert an.market_comparison(empty).collect() == []
    assert an.latest_snapshot_avg(empty).collect() == []
    kpis = an.dashboard_kpis(empty).first()
    assert kpis.n_rows == 0 and kpis.avg_effective_price_usd is None and kpis.top_gender is None


def test_filter_slice_with_null_choice(built):
    _, _, wide = built
    assert an.filter_slice(wide, None, None).count() == 9
    assert an.filter_slice(wide, ["APPAREL"], None).count() == 5
    with_null = an.filter_slice(wide, ["APPAREL", None], None).count()
    assert with_null == 5 + wide.where("category IS NULL").count()
