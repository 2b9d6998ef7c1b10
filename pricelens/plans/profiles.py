"""Profiling jobs over the raw feed tables, with result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import profiling as pr
from pricelens.plans.models import raw_prices
from pricelens.sources.catalog import header_columns
from pricelens.sources.tables import read_table

KEY = ["snapshot_date", "country_code", "sku"]


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw category, most frequent first, NULL left out."""
    return pr.value_frequency(raw_prices(spark, data_dir).select("category"), "category", dropna=True)


def gender_segment_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw gender segment spelling, NULL included."""
    return pr.value_frequency(raw_prices(spark, data_dir).select("gender_segment"), "gender_segment")


def top_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.top_values(raw_prices(spark, data_dir), "subcategory", 20)


def rare_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.top_values(raw_prices(spark, data_dir), "subcategory", 20, least=True)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.duplicate_key_audit(raw_prices(spark, data_dir), KEY)


def duplicate_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.duplicate_drilldown(raw_prices(spark, data_dir), KEY, "sku")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.null_profile(raw_prices(spark, data_dir), KEY + ["product_name"])


def sale_above_list_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.sale_above_list_count(raw_prices(spark, data_dir))


def zero_or_null_price_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.zero_or_null_price_count(raw_prices(spark, data_dir))


def approx_distinct_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.approx_distinct(raw_prices(spark, data_dir), "subcategory").withColumnRenamed(
        "n_subcategory", "n_subcategories")


def schema_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of every raw feed table, from the delivered headers."""
    return pr.schema_matrix(header_columns(read_table(spark, data_dir, "feed_files")))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns some raw feed tables lack, with the number of tables lacking each."""
    return pr.schema_drift(header_columns(read_table(spark, data_dir, "feed_files")))


# ---------------------------------------------------------------- result SQL

CATEGORY_FREQUENCY_SQL = """SELECT category, count(*) AS n_rows FROM price_snapshots
WHERE category IS NOT NULL GROUP BY category ORDER BY n_rows DESC, category ASC"""

GENDER_SEGMENT_FREQUENCY_SQL = """SELECT gender_segment, count(*) AS n_rows FROM price_snapshots
GROUP BY gender_segment ORDER BY n_rows DESC, gender_segment ASC NULLS FIRST"""

TOP_SUBCATEGORIES_SQL = """SELECT subcategory, count(*) AS n_rows FROM price_snapshots
GROUP BY subcategory ORDER BY n_rows DESC, subcategory ASC NULLS FIRST LIMIT 20"""

RARE_SUBCATEGORIES_SQL = """SELECT subcategory, count(*) AS n_rows FROM price_snapshots
GROUP BY subcategory ORDER BY n_rows ASC, subcategory ASC NULLS FIRST LIMIT 20"""

DUPLICATE_KEY_AUDIT_SQL = """SELECT count(*) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT snapshot_date, country_code, sku FROM price_snapshots)) AS distinct_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT snapshot_date, country_code, sku FROM price_snapshots))
    AS duplicate_rows
FROM price_snapshots"""

DUPLICATE_DRILLDOWN_SQL = """SELECT * FROM price_snapshots WHERE sku = (
  SELECT min(sku) FROM (SELECT snapshot_date, country_code, sku FROM price_snapshots
                        GROUP BY ALL HAVING count(*) > 1) WHERE sku IS NOT NULL)"""

NULL_PROFILE_SQL = """SELECT column_name, null_pct FROM (
  SELECT 'snapshot_date' AS column_name, 100.0 * count(*) FILTER (WHERE snapshot_date IS NULL) / count(*) AS null_pct FROM price_snapshots
  UNION ALL SELECT 'country_code', 100.0 * count(*) FILTER (WHERE country_code IS NULL) / count(*) FROM price_snapshots
  UNION ALL SELECT 'sku', 100.0 * count(*) FILTER (WHERE sku IS NULL) / count(*) FROM price_snapshots
  UNION ALL SELECT 'product_name', 100.0 * count(*) FILTER (WHERE product_name IS NULL) / count(*) FROM price_snapshots)
WHERE null_pct > 0 ORDER BY null_pct, column_name"""

SALE_ABOVE_LIST_COUNT_SQL = """SELECT count(*) AS n_rows FROM price_snapshots
WHERE CAST(NULLIF(sale_price_local, 'None') AS DECIMAL(18,4)) > CAST(NULLIF(price_local, 'None') AS DECIMAL(18,4))"""

ZERO_OR_NULL_PRICE_COUNT_SQL = """SELECT count(*) AS n_rows FROM price_snapshots
WHERE price_local IS NULL OR CAST(NULLIF(price_local, 'None') AS DECIMAL(18,4)) = 0"""

_HEADER_COLUMNS_SQL = """SELECT lower(regexp_replace(file_name, '\\.csv$', '')) AS table_name,
  unnest(string_split(regexp_replace(header, '\\s+$', ''), ',')) AS column_name
FROM feed_files WHERE file_name LIKE '%.csv'"""

SCHEMA_MATRIX_SQL = f"SELECT column_name, table_name, 'string' AS data_type FROM ({_HEADER_COLUMNS_SQL})"

SCHEMA_DRIFT_SQL = f"""WITH c AS ({_HEADER_COLUMNS_SQL})
SELECT column_name, (SELECT count(DISTINCT table_name) FROM c) - count(DISTINCT table_name) AS n_missing
FROM c GROUP BY column_name HAVING (SELECT count(DISTINCT table_name) FROM c) - count(DISTINCT table_name) > 0"""
