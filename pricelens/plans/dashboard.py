"""Dashboard jobs over the star-join frame, with result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import analytics as an
from pricelens.operators import summaries as days
from pricelens.plans.models import market_rows, raw_prices, stored_wide, usd_rates, wide, with_star_schema
from pricelens.plans.warehouse import build_and_store
from pricelens.session import fresh_folder, store_working_copy

# The default slice offered by the dashboard example: two categories and
# the three adult labels.
DEFAULT_CATEGORIES = ["FOOTWEAR", "APPAREL"]
DEFAULT_GENDERS = ["MEN", "WOMEN", "UNISEX"]


def _frame(spark: SparkSession, data_dir: str, categories: list[str] | None = None,
           genders: list[str] | None = None, warehouse: str | None = None) -> DataFrame:
    """The frame that a number is computed from.

    Every job below takes these options: ``categories`` and ``genders`` keep
    the rows of a slice, and ``warehouse`` reads the marts that a refresh stored
    there instead of building them from the raw tables.
    """
    frame = stored_wide(spark, warehouse) if warehouse else wide(spark, data_dir)
    return an.filter_slice(frame, categories, genders)


def _market_frame(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    """``_frame`` for numbers without product columns: unfiltered ones need no join."""
    return _frame(spark, data_dir, **chosen) if chosen else market_rows(spark, data_dir)


def market_comparison(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    """Mean effective USD price per market, highest first."""
    return an.market_comparison(_market_frame(spark, data_dir, **chosen))


def filter_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard frame restricted to the default slice."""
    return an.filter_slice(wide(spark, data_dir), DEFAULT_CATEGORIES, DEFAULT_GENDERS)


def filter_options(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.filter_options(_frame(spark, data_dir, **chosen))


def kpi_summary(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.kpi_summary(_frame(spark, data_dir, **chosen))


def price_volatility(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.price_volatility(_market_frame(spark, data_dir, **chosen))


def market_reach(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.market_reach(_market_frame(spark, data_dir, **chosen))


def avg_discount(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.avg_discount(_market_frame(spark, data_dir, **chosen))


def avg_price_by_category_gender(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.avg_price_by_category_gender(_frame(spark, data_dir, **chosen))


def price_trend(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.price_trend(_market_frame(spark, data_dir, **chosen))


def gender_share(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.gender_share(_frame(spark, data_dir, **chosen))


def latest_snapshot_avg(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.latest_snapshot_avg(_market_frame(spark, data_dir, **chosen))


def top_premium_products(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.top_premium_products(_frame(spark, data_dir, **chosen))


def category_leader(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.category_leader(_frame(spark, data_dir, **chosen))


def top_gender(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.top_gender(_frame(spark, data_dir, **chosen))


def row_sample(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.row_sample(_frame(spark, data_dir, **chosen))


def dashboard_kpis(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return an.dashboard_kpis(_frame(spark, data_dir, **chosen))


def dashboard_slices(spark: SparkSession, data_dir: str, warehouse: str | None = None, **chosen) -> DataFrame:
    """The headline numbers for every category and gender that the filters offer.

    They come from the marts stored under ``warehouse``.  Without one, the marts
    are stored below the storage root first.
    """
    if not warehouse:
        warehouse = fresh_folder(spark, "dashboard-marts")
        build_and_store(spark, raw_prices(spark, data_dir), usd_rates(spark, data_dir), warehouse)
    return an.dashboard_slices(_frame(spark, data_dir, warehouse=warehouse, **chosen))


def monthly_price_quartiles(spark: SparkSession, data_dir: str, summaries: str | None = None, **chosen) -> DataFrame:
    """The price spread per month for every filter choice, from summaries stored under ``summaries``.

    Summaries of days that changed since the last call are renewed first.
    Without a folder, new ones are stored below the storage root.
    """
    folder = summaries or fresh_folder(spark, "price-summaries") + "/days"
    frame = store_working_copy(_frame(spark, data_dir, **chosen).select("category", "gender", "effective_price_usd", "date_day"),
                               "priced-days", partition="date_day")
    days.refresh_summaries(frame, folder)
    return days.monthly_price_quartiles(days.stored_summaries(spark, folder))


# ---------------------------------------------------------------- result SQL

MARKET_COMPARISON_SQL = with_star_schema("""SELECT country_code,
  avg(effective_price_usd) AS avg_effective_price_usd
FROM wide WHERE country_code IS NOT NULL GROUP BY country_code
ORDER BY avg_effective_price_usd DESC NULLS LAST, country_code ASC""")

FILTER_SLICE_SQL = with_star_schema("""SELECT * FROM wide
WHERE category IN ('FOOTWEAR', 'APPAREL') AND gender IN ('MEN', 'WOMEN', 'UNISEX')""")

FILTER_OPTIONS_SQL = with_star_schema("""SELECT DISTINCT 'category' AS field, category AS value FROM wide
UNION SELECT DISTINCT 'gender' AS field, gender AS value FROM wide""")

KPI_SUMMARY_SQL = with_star_schema("""SELECT count(*) AS n_rows,
  avg(effective_price_usd) AS avg_effective_price_usd, count(DISTINCT category) AS n_categories
FROM wide""")

PRICE_VOLATILITY_SQL = with_star_schema(
    "SELECT stddev_samp(effective_price_usd) AS usd_stddev FROM wide")

MARKET_REACH_SQL = with_star_schema(
    "SELECT count(DISTINCT country_code) AS n_countries FROM wide")

AVG_DISCOUNT_SQL = with_star_schema(
    "SELECT avg(discount_amount_usd) AS avg_discount_usd FROM wide")

AVG_PRICE_BY_CATEGORY_GENDER_SQL = with_star_schema("""SELECT category, gender,
  avg(effective_price_usd) AS avg_effective_price_usd
FROM wide WHERE category IS NOT NULL AND gender IS NOT NULL GROUP BY category, gender""")

PRICE_TREND_SQL = with_star_schema("""SELECT date_day, avg(effective_price_usd) AS avg_effective_price_usd
FROM wide WHERE date_day IS NOT NULL GROUP BY date_day ORDER BY date_day""")

GENDER_SHARE_SQL = with_star_schema("""SELECT gender, count(*) AS n_rows,
  count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM wide) AS share
FROM wide WHERE gender IS NOT NULL GROUP BY gender""")

LATEST_SNAPSHOT_AVG_SQL = with_star_schema("""SELECT date_day, avg(effective_price_usd) AS avg_effective_price_usd
FROM wide WHERE date_day = (SELECT max(date_day) FROM wide) GROUP BY date_day""")

TOP_PREMIUM_PRODUCTS_SQL = with_star_schema("""SELECT product_name,
  max(effective_price_usd) AS max_effective_price_usd
FROM wide WHERE product_name IS NOT NULL GROUP BY product_name
ORDER BY max_effective_price_usd DESC NULLS LAST, product_name ASC LIMIT 10""")

CATEGORY_LEADER_SQL = with_star_schema("""SELECT category, avg(effective_price_usd) AS avg_effective_price_usd
FROM wide WHERE category IS NOT NULL GROUP BY category
HAVING avg(effective_price_usd) IS NOT NULL
ORDER BY avg_effective_price_usd DESC, category ASC LIMIT 1""")

TOP_GENDER_SQL = with_star_schema("""SELECT gender, count(*) AS n_rows FROM wide
WHERE gender IS NOT NULL GROUP BY gender ORDER BY n_rows DESC, gender ASC LIMIT 1""")

ROW_SAMPLE_SQL = with_star_schema("""SELECT * FROM wide
ORDER BY date_day ASC NULLS FIRST, country_code ASC NULLS FIRST, sku ASC NULLS FIRST LIMIT 10""")

DASHBOARD_KPIS_SQL = with_star_schema("""SELECT
  (SELECT count(*) FROM wide) AS n_rows,
  (SELECT avg(effective_price_usd) FROM wide) AS avg_effective_price_usd,
  (SELECT count(DISTINCT category) FROM wide) AS n_categories,
  (SELECT stddev_samp(effective_price_usd) FROM wide) AS usd_stddev,
  (SELECT count(DISTINCT country_code) FROM wide) AS n_countries,
  (SELECT avg(discount_amount_usd) FROM wide) AS avg_discount_usd,
  (SELECT max(date_day) FROM wide) AS latest_date,
  (SELECT avg(effective_price_usd) FROM wide WHERE date_day = (SELECT max(date_day) FROM wide))
    AS latest_avg_usd,
  (SELECT category FROM wide WHERE category IS NOT NULL GROUP BY category
     HAVING avg(effective_price_usd) IS NOT NULL
     ORDER BY avg(effective_price_usd) DESC, category LIMIT 1) AS top_category,
  (SELECT gender FROM wide WHERE gender IS NOT NULL GROUP BY gender
     ORDER BY count(*) DESC, gender LIMIT 1) AS top_gender,
  (SELECT count(*) FROM wide WHERE gender IS NOT NULL GROUP BY gender
     ORDER BY count(*) DESC, gender LIMIT 1) AS top_gender_rows""")

DASHBOARD_SLICES_SQL = with_star_schema(""",
copies AS (SELECT a, CASE WHEN NOT a THEN category END AS c, b, CASE WHEN NOT b THEN gender END AS g,
    concat(a, c IS NULL, c, '/', b, g IS NULL, g) AS slice, wide.*
  FROM wide, (VALUES (true), (false)) x(a), (VALUES (true), (false)) y(b)),
latest AS (SELECT slice, avg(effective_price_usd) AS latest_avg FROM copies
  JOIN (SELECT slice, max(date_day) AS date_day FROM copies GROUP BY slice) USING (slice, date_day) GROUP BY slice),
leader AS (SELECT slice, category AS top_category FROM copies WHERE category IS NOT NULL GROUP BY slice, category
  HAVING avg(effective_price_usd) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY slice ORDER BY avg(effective_price_usd) DESC, category) = 1),
most AS (SELECT slice, gender AS top_gender, count(*) AS top_rows FROM copies WHERE gender IS NOT NULL GROUP BY slice, gender
  QUALIFY row_number() OVER (PARTITION BY slice ORDER BY count(*) DESC, gender) = 1)
SELECT a, c, b, g, count(*), avg(effective_price_usd), count(DISTINCT category), stddev_samp(effective_price_usd),
  count(DISTINCT country_code), avg(discount_amount_usd), max(date_day), any_value(latest_avg), any_value(top_category),
  any_value(top_gender), any_value(top_rows)
FROM copies LEFT JOIN latest USING (slice) LEFT JOIN leader USING (slice) LEFT JOIN most USING (slice)
GROUP BY a, c, b, g""")
