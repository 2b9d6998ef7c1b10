"""Jobs that follow prices and products over time, with result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import history
from pricelens.plans.models import raw_prices, stg, with_star_schema
from pricelens.plans.monitoring import RATE_HISTORY_SQL, rate_history


def historic_usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging row priced at the exchange rate of its own day."""
    return history.historic_usd_prices(stg(spark, data_dir), rate_history(spark, data_dir))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price index of each market over matched products, free of assortment changes."""
    return history.matched_price_index(stg(spark, data_dir))


def market_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each product is cheapest and dearest on each day."""
    return history.market_price_gaps(stg(spark, data_dir))


def staging_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows of each day and market were staged, or why they were not."""
    return history.staging_loss_report(raw_prices(spark, data_dir), stg(spark, data_dir))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of each product's classification."""
    return history.product_history(stg(spark, data_dir))


# ---------------------------------------------------------------- result SQL

HISTORIC_USD_PRICES_SQL = with_star_schema(f""", history AS ({RATE_HISTORY_SQL}),
priced AS (SELECT s.*, h.rate_date, h.to_usd_rate, coalesce(h.to_usd_rate, CASE WHEN s.code = 'USD' THEN 1.0 END) AS factor
  FROM (SELECT *, upper(trim(currency)) AS code FROM stg_prices) s
  ASOF LEFT JOIN history h ON s.code = h.currency_code AND s.snapshot_date >= h.rate_date)
SELECT snapshot_date, country_code, sku, currency, rate_date, to_usd_rate, CAST(price_local AS DOUBLE) * factor AS price_usd,
  CAST(sale_price_local AS DOUBLE) * factor AS sale_price_usd, CAST(effective_price_local AS DOUBLE) * factor AS effective_price_usd
FROM priced""")

_OFFERS_SQL = """, offers AS (SELECT date_day, country_code, sku, effective_price_usd AS price FROM wide
  WHERE date_day IS NOT NULL AND country_code IS NOT NULL AND sku IS NOT NULL AND effective_price_usd > 0)"""

MATCHED_PRICE_INDEX_SQL = with_star_schema(_OFFERS_SQL + """,
days AS (SELECT *, lag(date_day) OVER (PARTITION BY country_code ORDER BY date_day) AS previous
  FROM (SELECT DISTINCT country_code, date_day FROM offers)),
links AS (SELECT d.country_code, d.date_day, count(b.price) AS n_matched, coalesce(exp(avg(ln(a.price / b.price))), 1.0) AS link
  FROM days d JOIN offers a ON a.country_code = d.country_code AND a.date_day = d.date_day
  LEFT JOIN offers b ON b.country_code = a.country_code AND b.sku = a.sku AND b.date_day = d.previous GROUP BY ALL)
SELECT *, 100 * product(link) OVER (PARTITION BY country_code ORDER BY date_day) AS price_index FROM links""")

MARKET_PRICE_GAPS_SQL = with_star_schema(_OFFERS_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY date_day, sku ORDER BY price, country_code) AS up,
  row_number() OVER (PARTITION BY date_day, sku ORDER BY price DESC, country_code) AS down,
  count(*) OVER (PARTITION BY date_day, sku) AS n_markets FROM offers)
SELECT a.date_day, a.sku, a.n_markets, a.country_code, a.price, b.country_code, b.price, b.price - a.price, b.price / a.price
FROM ranked a JOIN ranked b ON a.date_day = b.date_day AND a.sku = b.sku AND a.up = 1 AND b.down = 1 WHERE a.n_markets > 1""")

STAGING_LOSS_REPORT_SQL = with_star_schema(""",
before AS (SELECT CAST(snapshot_date AS DATE) AS d, country_code AS c, count(*) AS n_raw,
  count(*) FILTER (price_local = 'None') AS n_none, count(*) FILTER (TRY_CAST(price_local AS DOUBLE) >= 100000) AS n_over
  FROM price_snapshots GROUP BY ALL),
after AS (SELECT snapshot_date AS d, country_code AS c, count(*) AS n, count(*) FILTER (effective_price_usd IS NULL) AS n_null
  FROM stg_prices GROUP BY ALL)
SELECT b.d, b.c, n_raw, n_none, n_over, n_raw - n_none - n_over - coalesce(n, 0), coalesce(n, 0), coalesce(n_null, 0)
FROM before b LEFT JOIN after a ON a.d IS NOT DISTINCT FROM b.d AND a.c IS NOT DISTINCT FROM b.c""")

PRODUCT_HISTORY_SQL = with_star_schema(""",
days AS (SELECT sku, snapshot_date AS d, max(category) AS category, max(subcategory) AS subcategory, max(gender) AS gender
  FROM stg_prices WHERE sku IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, row_number() OVER w = 1 OR category IS DISTINCT FROM lag(category) OVER w
    OR subcategory IS DISTINCT FROM lag(subcategory) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w AS begins
  FROM days WINDOW w AS (PARTITION BY sku ORDER BY d))
SELECT sku, d, lead(d) OVER (PARTITION BY sku ORDER BY d), category, subcategory, gender FROM marked WHERE begins""")
