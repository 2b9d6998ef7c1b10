"""Staging published in the catalog, so that any session reads it over the current raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.functions.keys import NULL_TOKEN
from pricelens.functions.prices import PRICE_CAP, PRICE_SENTINEL

_PRICE = f"CAST(nullif({{}}, '{PRICE_SENTINEL}') AS DECIMAL(18,4))"
_USUAL = "CAST(CAST(snapshot_date AS DATE) AS STRING)"
_KEY, _USUAL_KEY = (f"md5(concat_ws('-', {', '.join(f"coalesce({part}, '{NULL_TOKEN}')" for part in (date, 'country_code', 'sku'))}))"
                    for date in ("snapshot_date", _USUAL))
_USD = "CAST({} AS DOUBLE) * rate"

# The catalog keeps a view as SQL text; a test holds its rows against operators.models.stg_prices.
# ``spelling`` stands for the hashed key until one row a key is left, as in operators.cleaning.with_spelling.
STAGING_VIEW = f"""
WITH typed AS (
  SELECT CASE WHEN snapshot_date <=> {_USUAL} THEN '1' WHEN {_KEY} < {_USUAL_KEY} THEN concat('0', {_KEY})
    ELSE concat('2', {_KEY}) END AS spelling, CAST(snapshot_date AS DATE) AS snapshot_date, country_code, sku,
    product_name, category, subcategory, trim(gender_segment) AS segment, currency, {_PRICE.format("price_local")} AS price_local,
    {_PRICE.format("sale_price_local")} AS sale_price_local, record_source
  FROM {{raw}} WHERE price_local IS NULL OR {_PRICE.format("price_local")} < {PRICE_CAP}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, country_code, sku ORDER BY record_source DESC NULLS FIRST,
    price_local NULLS LAST, sale_price_local NULLS LAST, currency NULLS LAST, product_name NULLS LAST, category NULLS LAST,
    subcategory NULLS LAST, segment NULLS LAST, spelling) AS place
  FROM typed),
priced AS (
  SELECT r.*, least(price_local, sale_price_local) AS effective_price_local,
    coalesce(to_usd_rate, CASE WHEN upper(trim(currency)) = 'USD' THEN 1D END) AS rate
  FROM ranked r LEFT JOIN {{rates}} x ON upper(trim(r.currency)) = upper(trim(x.currency_code)) WHERE place = 1)
SELECT CASE WHEN spelling = '1' THEN {_USUAL_KEY} ELSE substring(spelling, 2) END AS price_id,
  snapshot_date, country_code, sku, product_name, category, subcategory,
  CASE WHEN segment IN ('MEN', 'WOMEN') THEN segment WHEN segment IN ('MEN|WOMEN', 'WOMEN|MEN') THEN 'UNISEX'
    WHEN contains(segment, 'BOYS') OR contains(segment, 'GIRLS') THEN 'KIDS' ELSE 'OTHER' END AS gender,
  currency, price_local, sale_price_local, effective_price_local, {_USD.format("price_local")} AS price_usd,
  {_USD.format("sale_price_local")} AS sale_price_usd, {_USD.format("effective_price_local")} AS effective_price_usd, record_source
FROM priced"""


def publish_staging_view(spark: SparkSession, raw_table: str, rates_table: str, view: str) -> DataFrame:
    """Create or replace the catalog view ``view``: staging over two catalog tables.

    The view stores no rows.  Every later session that shares the catalog
    computes it from the rows that ``raw_table`` and ``rates_table`` hold then;
    publish again only to change the tables or the rules.  A session that
    read the view before another one appended rows needs REFRESH TABLE on the
    raw table, since Spark keeps a table's file list for the session.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {STAGING_VIEW.format(raw=raw_table, rates=rates_table)}")
    return spark.table(view)
