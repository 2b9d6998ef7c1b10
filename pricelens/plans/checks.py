"""Data-quality check jobs, with result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import GENDER_LABELS, surrogate_key
from pricelens.operators import quality as q
from pricelens.operators.currency import normalized_code
from pricelens.plans.models import marts, raw_prices, sk_sql, stg, usd_rates, with_star_schema
from pricelens.session import fresh_folder
from pricelens.sources.tables import materialize_table

KEY = ["snapshot_date", "country_code", "sku"]


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed raw row keys that occur more than once."""
    keyed = raw_prices(spark, data_dir).select(surrogate_key(*KEY).alias("price_id"))
    return q.check_unique(keyed, "price_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose list price is missing."""
    return q.check_not_null(stg(spark, data_dir), "price_local",
                            ["price_id", "snapshot_date", "country_code", "sku", "currency",
                             "effective_price_local"])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed raw gender segments outside the five audience labels."""
    return q.check_accepted_values(raw_prices(spark, data_dir), F.trim("gender_segment"), GENDER_LABELS)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose currency has no row in the rate table."""
    orphans = q.check_relationships(stg(spark, data_dir), normalized_code(F.col("currency")),
                                    usd_rates(spark, data_dir), normalized_code(F.col("currency_code")))
    return orphans.select("price_id", "currency")


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with a negative effective price."""
    return q.check_non_negative(stg(spark, data_dir), "effective_price_local",
                                ["price_id", "effective_price_local"])


def store_models(models: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Store each model as a Parquet table under ``folder`` and return readers."""
    return {name: materialize_table(df, f"{folder}/{name}") for name, df in models.items()}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staging and the marts, then run the 19 declared checks on them.

    Staging is already stored by ``marts``; only the three marts are written here.
    """
    built = marts(spark, data_dir)
    stored = store_models({k: v for k, v in built.items() if k != "stg_prices"},
                          fresh_folder(spark, "quality-report"))
    return q.quality_report(built["stg_prices"], stored["dim_product"], stored["dim_geography"],
                            stored["fct_daily_prices"])


# ---------------------------------------------------------------- result SQL

CHECK_UNIQUE_SQL = f"""SELECT price_id, count(*) AS n_rows FROM (
  SELECT {sk_sql('snapshot_date', 'country_code', 'sku')} AS price_id FROM price_snapshots)
GROUP BY price_id HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = with_star_schema("""SELECT price_id, snapshot_date, country_code, sku, currency,
  effective_price_local FROM stg_prices WHERE price_local IS NULL""")

CHECK_ACCEPTED_VALUES_SQL = """SELECT trim(gender_segment) AS value, count(*) AS n_rows FROM price_snapshots
WHERE gender_segment IS NOT NULL
  AND trim(gender_segment) NOT IN ('MEN', 'WOMEN', 'UNISEX', 'KIDS', 'OTHER')
GROUP BY trim(gender_segment)"""

CHECK_RELATIONSHIPS_SQL = with_star_schema("""SELECT price_id, currency FROM stg_prices s
WHERE currency IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM usd_rates x WHERE upper(trim(x.currency_code)) = upper(trim(s.currency)))""")

CHECK_NON_NEGATIVE_SQL = with_star_schema(
    "SELECT price_id, effective_price_local FROM stg_prices WHERE effective_price_local < 0")


def _unique_sql(model: str, col: str) -> str:
    return (f"SELECT '{model}' AS model, '{col}' AS column_name, 'unique' AS check_name, "
            f"(SELECT count(*) FROM (SELECT {col} FROM {model} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1)) AS failures")


def _not_null_sql(model: str, col: str) -> str:
    return (f"SELECT '{model}', '{col}', 'not_null', "
            f"(SELECT count(*) FROM {model} WHERE {col} IS NULL)")


def _relationships_sql(col: str, parent: str) -> str:
    return (f"SELECT 'fct_daily_prices', '{col}', 'relationships', (SELECT count(*) FROM fct_daily_prices f "
            f"WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = f.{col}))")


_REPORT_PARTS = (
    [_unique_sql("stg_prices", "price_id")]
    + [_not_null_sql("stg_prices", c) for c in ["price_id", "snapshot_date", "country_code", "sku",
                                                "price_local", "effective_price_local", "currency"]]
    + ["SELECT 'stg_prices', 'gender', 'accepted_values', (SELECT count(DISTINCT gender) FROM stg_prices "
       "WHERE gender IS NOT NULL AND gender NOT IN ('MEN', 'WOMEN', 'UNISEX', 'KIDS', 'OTHER'))"]
    + [_unique_sql("dim_product", "product_key"), _not_null_sql("dim_product", "product_key"),
       _unique_sql("dim_geography", "geography_key"), _not_null_sql("dim_geography", "geography_key"),
       _unique_sql("fct_daily_prices", "fact_key")]
    + [_not_null_sql("fct_daily_prices", c) for c in ["fact_key", "product_key", "geography_key"]]
    + [_relationships_sql("product_key", "dim_product"), _relationships_sql("geography_key", "dim_geography")]
)

QUALITY_REPORT_SQL = with_star_schema(
    "SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (\n"
    + "\nUNION ALL ".join(_REPORT_PARTS) + ")")
