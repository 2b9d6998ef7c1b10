"""Monitoring jobs over the price and feed tables, with result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import monitoring
from pricelens.plans.models import stg, wide, with_star_schema
from pricelens.plans.rates import USABLE_PAYLOADS_SQL
from pricelens.sources import rates as fx
from pricelens.sources.tables import read_table


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week moves of the effective USD price per SKU and market."""
    return monitoring.price_change_events(stg(spark, data_dir))


def discount_depth_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how deeply each market discounts each category."""
    return monitoring.discount_depth_by_market(wide(spark, data_dir))


def rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The USD rate of each currency on each day with a usable rate payload."""
    return fx.rate_history(read_table(spark, data_dir, "fx_payloads"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each delivered file arrived."""
    return monitoring.feed_freshness(read_table(spark, data_dir, "feed_files"))


# ---------------------------------------------------------------- result SQL

PRICE_CHANGE_EVENTS_SQL = with_star_schema("""SELECT snapshot_date AS date_day, country_code, sku, previous_date,
  previous_price_usd, effective_price_usd, effective_price_usd - previous_price_usd AS change_usd,
  CASE WHEN previous_price_usd > 0 THEN (effective_price_usd - previous_price_usd) / previous_price_usd END
    AS change_fraction
FROM (SELECT *, lag(snapshot_date) OVER series AS previous_date, lag(effective_price_usd) OVER series AS previous_price_usd
      FROM stg_prices WHERE snapshot_date IS NOT NULL AND country_code IS NOT NULL AND sku IS NOT NULL
        AND effective_price_usd IS NOT NULL
      WINDOW series AS (PARTITION BY country_code, sku ORDER BY snapshot_date))
WHERE effective_price_usd <> previous_price_usd""")

DISCOUNT_DEPTH_BY_MARKET_SQL = with_star_schema("""SELECT country_code, category, count(*) AS n_rows,
  count(depth) / count(*) AS discounted_share, sum(coalesce(depth, 0)) / count(*) AS avg_discount_fraction,
  avg(depth) AS avg_discounted_fraction
FROM (SELECT *, CASE WHEN price_local > 0 AND discount_percentage_local > 0 THEN discount_percentage_local END AS depth
      FROM wide WHERE country_code IS NOT NULL AND category IS NOT NULL)
GROUP BY country_code, category""")

RATE_HISTORY_SQL = f"""SELECT rate_date, k AS currency_code,
  CASE WHEN q > 0 THEN 1.0 / q ELSE CAST(0.0 AS DOUBLE) END AS to_usd_rate
FROM (SELECT rate_date, unnest(map_keys(rates)) AS k, unnest(map_values(rates)) AS q
      FROM (SELECT CAST(fetched_at AS DATE) AS rate_date, rates, row_number() OVER (
              PARTITION BY CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, fetch_id DESC) AS n
            FROM ({USABLE_PAYLOADS_SQL})) WHERE n = 1)"""

FEED_FRESHNESS_SQL = r"""SELECT file_name, delivered_at, first_week,
  (epoch_us(delivered_at) - epoch_us(CAST(first_week AS TIMESTAMP))) / 3.6e9 AS delay_hours
FROM (SELECT file_name, delivered_at,
        CAST(try_strptime(nullif(regexp_extract(file_name, '_([0-9]{4}W[0-9]{2})_', 1), '') || '1', '%GW%V%u') AS DATE)
          AS first_week FROM feed_files)"""
