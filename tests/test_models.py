"""Cleaning steps and warehouse models against their result SQL."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pricelens.functions.keys import NULL_TOKEN
from pricelens.operators.models import stg_prices
from pricelens.plans import models as m
from pricelens.schema import RAW_COLUMNS
from tests.oracle import assert_same, duck

CASES = ["typed_projection", "price_cap_filter", "surrogate_keys", "effective_price",
         "normalize_gender", "fx_lookup_join", "convert_to_usd", "discount_measures",
         "coerce_numeric", "dedup_by_source", "stg_prices", "dim_product", "dim_geography",
         "fct_daily_prices", "star_join"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_model_matches_sql(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    job = getattr(m, name)
    sql = getattr(m, name.upper() + "_SQL")
    assert_same(job(spark, folder), duck(folder), sql)


def test_spellings_of_one_date_tie_on_the_hashed_key(spark, small_dir):
    """Invented rows that differ in how the date is written: the least hashed key of each product stays."""
    dates = ["2025-03-03", "2025-3-3", "2025-3-03"]
    columns = ["snapshot_date", "country_code", "sku", "price_local"]
    rows = [(date, None, f"S{i}", "5") for i in range(12) for date in dates]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in RAW_COLUMNS if c not in columns})
    found = {row.sku: row.price_id for row in stg_prices(raw, m.usd_rates(spark, small_dir)).collect()}
    key = lambda date, sku: hashlib.md5(f"{date}-{NULL_TOKEN}-{sku}".encode()).hexdigest()
    assert found == {f"S{i}": min(key(date, f"S{i}") for date in dates) for i in range(12)}
