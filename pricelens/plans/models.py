"""Jobs for the cleaning steps and the warehouse models, with result SQL.

The ``*_SQL`` constants state the same results in plain SQL over the input
tables (as views named after them); the tests run them in DuckDB and
compare.  ``STAR_SCHEMA_CTES`` builds staging, the marts and the wide frame
as common table expressions that the other statements extend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import functions as fn
from pricelens.operators import cleaning, currency, models
from pricelens.schema import FACT_COLUMNS, RAW_COLUMNS
from pricelens.session import fresh_folder, reading_at_most, store_working_copy
from pricelens.sources.tables import materialize_table, save_bucketed, write_partitioned_clustered
from pricelens.sources.tables import read_table


# Raw prices take about 20 times their room in a Parquet file when a task sorts them.
PRICE_READ_BYTES = 16 << 20


def raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_snapshots").select(*RAW_COLUMNS)


def usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usd_rates")


def stg(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_prices(raw_prices(spark, data_dir), usd_rates(spark, data_dir))


def stored_stg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging computed once and stored as a Parquet table in the shared folder.

    The fact and both dimensions all read staging; without storing it
    each would rerun the scan, sort and de-duplication of the raw rows.  The
    stored table also cuts lineage: a lost executor re-reads it instead of
    recomputing staging.
    """
    with reading_at_most(spark, PRICE_READ_BYTES):
        return store_working_copy(stg(spark, data_dir), "stg-prices")


def marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Staging and the three marts, all over one stored copy of staging."""
    s = stored_stg(spark, data_dir)
    return {"stg_prices": s, "dim_product": models.dim_product(s),
            "dim_geography": models.dim_geography(s), "fct_daily_prices": models.fct_daily_prices(s)}


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard frame built from the raw tables of ``data_dir``.

    The frame shows no hashed keys, so staging is stored without its own, and
    the marts are joined on the 16 bytes that a key's 32 digits stand for.
    """
    with reading_at_most(spark, PRICE_READ_BYTES):
        s = store_working_copy(stg(spark, data_dir).drop("price_id"), "stg-prices")
    product = models.dim_product(s).withColumn("product_key", F.unhex("product_key"))
    geography = models.dim_geography(s).withColumn("geography_key", F.unhex("geography_key"))
    fact = models.fct_daily_prices(s).withColumns({key: F.unhex(key) for key in ("product_key", "geography_key")})
    return models.star_join(fact, product, geography)


def market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard frame without its product columns, straight from staging.

    Every staging row has exactly one product and one market, so numbers that
    need no product attribute need no join.
    """
    return models.market_rows(stg(spark, data_dir))


def publish_bucketed_marts(spark: SparkSession, m: dict[str, DataFrame], database: str,
                           buckets: int = 64, location: str | None = None) -> None:
    """Store the fact and the product dimension bucketed on ``product_key``.

    The fact stays partitioned by day and sorted by its product and market
    keys within each bucket; the product dimension uses the same buckets, so
    the largest join of the serving frame needs no shuffle at any size.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    save_bucketed(m["fct_daily_prices"], f"{database}.fct_daily_prices", buckets, ["product_key"],
                  ["product_key", "geography_key"], partition="date_day")
    save_bucketed(m["dim_product"], f"{database}.dim_product", buckets, ["product_key"])
    m["dim_geography"].write.mode("overwrite").saveAsTable(f"{database}.dim_geography")


def bucketed_wide(spark: SparkSession, database: str) -> DataFrame:
    """The dashboard frame over marts stored by ``publish_bucketed_marts``."""
    return models.star_join(spark.table(f"{database}.fct_daily_prices"),
                            spark.table(f"{database}.dim_product"),
                            spark.table(f"{database}.dim_geography"))


def stored_wide(spark: SparkSession, warehouse: str) -> DataFrame:
    """The dashboard frame over the marts a refresh stored under ``warehouse``.

    This is the serving path: dashboards read the stored, day-partitioned
    fact, so a filter on ``date_day`` prunes whole days before any join.
    """
    w = warehouse.rstrip("/")
    return models.star_join(spark.read.parquet(f"{w}/fct_daily_prices"),
                            spark.read.parquet(f"{w}/dim_product"),
                            spark.read.parquet(f"{w}/dim_geography"))


# ---------------------------------------------------------------- jobs

def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row typed as the staging model reads it."""
    return cleaning.typed_projection(raw_prices(spark, data_dir))


def price_cap_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that pass the local-currency price cap."""
    return cleaning.price_cap_filter(raw_prices(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four hashed keys of every raw row."""
    raw = raw_prices(spark, data_dir)
    return raw.select(
        "snapshot_date", "country_code", "sku", "currency",
        fn.surrogate_key("snapshot_date", "country_code", "sku").alias("price_id"),
        fn.surrogate_key(F.date_format(F.col("snapshot_date").cast("date"), "yyyy-MM-dd"),
                      "country_code", "sku").alias("fact_key"),
        fn.surrogate_key("sku").alias("product_key"),
        fn.surrogate_key("country_code", "currency").alias("geography_key"))


def effective_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, sale and effective price of every raw row."""
    raw = raw_prices(spark, data_dir)
    price = fn.parse_price(F.col("price_local"))
    sale = fn.parse_price(F.col("sale_price_local"))
    return raw.select("source_file", "snapshot_date", "country_code", "sku",
                      price.alias("price_local"), sale.alias("sale_price_local"),
                      fn.effective_price(price, sale).alias("effective_price_local"))


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audience label of each distinct raw gender segment."""
    segments = raw_prices(spark, data_dir).select("gender_segment").distinct()
    return segments.select("gender_segment", fn.normalize_gender(F.col("gender_segment")).alias("gender"))


def fx_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate found for each distinct raw currency spelling."""
    spellings = raw_prices(spark, data_dir).select("currency").distinct()
    return currency.fx_lookup_join(spellings, usd_rates(spark, data_dir)).select("currency", "to_usd_rate")


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD list, sale and effective price of every raw row."""
    raw = raw_prices(spark, data_dir)
    price = fn.parse_price(F.col("price_local"))
    sale = fn.parse_price(F.col("sale_price_local"))
    priced = raw.select("source_file", "snapshot_date", "country_code", "sku", "currency",
                        price.alias("price_local"), sale.alias("sale_price_local"),
                        fn.effective_price(price, sale).alias("effective_price_local"))
    joined = currency.add_usd_prices(currency.fx_lookup_join(priced, usd_rates(spark, data_dir)))
    return joined.select("source_file", "snapshot_date", "country_code", "sku", "currency",
                         "price_usd", "sale_price_usd", "effective_price_usd")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five numeric raw columns read leniently."""
    return cleaning.coerce_numeric(raw_prices(spark, data_dir))


def dedup_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed raw row per key, by the staging rule, without the cap filter."""
    return cleaning.dedup_by_source(cleaning.typed_projection(raw_prices(spark, data_dir)))


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging model."""
    return stg(spark, data_dir)


def discount_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount measures of every staging row."""
    return models.discount_measures(stg(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension, stored (replacing any older version) and read back."""
    out = fresh_folder(spark, "dim-product")
    return materialize_table(models.dim_product(stg(spark, data_dir)), out)


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market dimension, stored (replacing any older version) and read back."""
    out = fresh_folder(spark, "dim-geography")
    return materialize_table(models.dim_geography(stg(spark, data_dir)), out)


def fct_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily price fact, stored partitioned by day and clustered by its keys."""
    out = fresh_folder(spark, "fct-daily-prices")
    stored = write_partitioned_clustered(models.fct_daily_prices(models.dealt_by_fact_keys(stg(spark, data_dir))), out,
                                         "date_day", ["product_key", "geography_key"], dealt=True)
    return stored.select(*FACT_COLUMNS)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard frame."""
    return wide(spark, data_dir)


# ---------------------------------------------------------------- result SQL

_NULL = "'_dbt_utils_surrogate_key_null_'"


def sk_sql(*parts: str) -> str:
    """SQL text of the hashed key over the given expressions."""
    return "md5(concat_ws('-', " + ", ".join(f"coalesce(CAST({p} AS VARCHAR), {_NULL})" for p in parts) + "))"


def price_sql(col: str) -> str:
    return f"CAST(NULLIF({col}, 'None') AS DECIMAL(18,4))"


def usd_sql(amount: str, cur: str, rate: str) -> str:
    return (f"CAST({amount} AS DOUBLE) * coalesce({rate}, CASE WHEN upper(trim({cur})) = 'USD' "
            f"THEN CAST(1.0 AS DOUBLE) END)")


GENDER_SQL = """CASE WHEN {s} = 'MEN' THEN 'MEN' WHEN {s} = 'WOMEN' THEN 'WOMEN'
     WHEN {s} IN ('MEN|WOMEN', 'WOMEN|MEN') THEN 'UNISEX'
     WHEN contains({s}, 'BOYS') OR contains({s}, 'GIRLS') THEN 'KIDS' ELSE 'OTHER' END"""

TYPED_SELECT_SQL = f"""CAST(snapshot_date AS DATE) AS snapshot_date, country_code, sku, product_name,
       category, subcategory, trim(gender_segment) AS gender_segment, currency,
       {price_sql('price_local')} AS price_local, {price_sql('sale_price_local')} AS sale_price_local,
       record_source"""

STAGING_ORDER_SQL = """record_source DESC NULLS FIRST, price_local ASC NULLS LAST,
       sale_price_local ASC NULLS LAST, currency ASC NULLS LAST, product_name ASC NULLS LAST,
       category ASC NULLS LAST, subcategory ASC NULLS LAST, gender_segment ASC NULLS LAST"""

STAR_SCHEMA_CTES = f"""
_typed AS (
  SELECT {sk_sql('snapshot_date', 'country_code', 'sku')} AS price_id, {TYPED_SELECT_SQL}
  FROM price_snapshots
  WHERE price_local IS NULL OR {price_sql('price_local')} < 100000
),
_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, country_code, sku
    ORDER BY {STAGING_ORDER_SQL}, price_id ASC NULLS LAST) AS _rn
  FROM _typed
),
stg_prices AS (
  SELECT r.price_id, r.snapshot_date, r.country_code, r.sku, r.product_name, r.category,
         r.subcategory, {GENDER_SQL.format(s='r.gender_segment')} AS gender, r.currency,
         r.price_local, r.sale_price_local,
         least(r.price_local, r.sale_price_local) AS effective_price_local,
         {usd_sql('r.price_local', 'r.currency', 'x.to_usd_rate')} AS price_usd,
         {usd_sql('r.sale_price_local', 'r.currency', 'x.to_usd_rate')} AS sale_price_usd,
         {usd_sql('least(r.price_local, r.sale_price_local)', 'r.currency', 'x.to_usd_rate')}
           AS effective_price_usd,
         r.record_source
  FROM _ranked r LEFT JOIN usd_rates x ON upper(trim(r.currency)) = upper(trim(x.currency_code))
  WHERE r._rn = 1
),
dim_product AS (
  SELECT {sk_sql('sku')} AS product_key, sku, max(product_name) AS product_name,
         max(category) AS category, max(subcategory) AS subcategory, max(gender) AS gender
  FROM stg_prices GROUP BY sku
),
dim_geography AS (
  SELECT {sk_sql('country_code', 'currency')} AS geography_key, country_code, currency
  FROM (SELECT DISTINCT country_code, currency FROM stg_prices)
),
fct_daily_prices AS (
  SELECT {sk_sql("strftime(snapshot_date, '%Y-%m-%d')", 'country_code', 'sku')} AS fact_key,
         {sk_sql('sku')} AS product_key, {sk_sql('country_code', 'currency')} AS geography_key,
         snapshot_date AS date_day, price_local, sale_price_local, effective_price_local,
         price_usd, sale_price_usd, effective_price_usd,
         CAST(price_local - effective_price_local AS DECIMAL(18,4)) AS discount_amount,
         price_usd - effective_price_usd AS discount_amount_usd,
         CASE WHEN price_local > 0 THEN CAST(price_local - effective_price_local AS DOUBLE)
              / CAST(price_local AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS discount_percentage_local
  FROM stg_prices
),
wide AS (
  SELECT f.date_day, p.category, p.product_name, p.sku, p.gender, g.country_code, f.price_local,
         f.effective_price_local, f.price_usd, f.effective_price_usd, f.discount_amount,
         f.discount_amount_usd, f.discount_percentage_local
  FROM fct_daily_prices f JOIN dim_product p ON f.product_key = p.product_key
       JOIN dim_geography g ON f.geography_key = g.geography_key
)"""


def with_star_schema(body: str) -> str:
    """A statement over the star schema CTEs."""
    return f"WITH {STAR_SCHEMA_CTES}\n{body}"


TYPED_PROJECTION_SQL = f"SELECT {TYPED_SELECT_SQL} FROM price_snapshots"

PRICE_CAP_FILTER_SQL = (f"SELECT * FROM price_snapshots WHERE price_local IS NULL "
                        f"OR {price_sql('price_local')} < 100000")

SURROGATE_KEYS_SQL = f"""SELECT snapshot_date, country_code, sku, currency,
  {sk_sql('snapshot_date', 'country_code', 'sku')} AS price_id,
  {sk_sql("strftime(CAST(snapshot_date AS DATE), '%Y-%m-%d')", 'country_code', 'sku')} AS fact_key,
  {sk_sql('sku')} AS product_key, {sk_sql('country_code', 'currency')} AS geography_key
FROM price_snapshots"""

EFFECTIVE_PRICE_SQL = f"""SELECT source_file, snapshot_date, country_code, sku,
  {price_sql('price_local')} AS price_local, {price_sql('sale_price_local')} AS sale_price_local,
  least({price_sql('price_local')}, {price_sql('sale_price_local')}) AS effective_price_local
FROM price_snapshots"""

NORMALIZE_GENDER_SQL = f"""SELECT gender_segment, {GENDER_SQL.format(s='trim(gender_segment)')} AS gender
FROM (SELECT DISTINCT gender_segment FROM price_snapshots)"""

FX_LOOKUP_JOIN_SQL = """SELECT c.currency, x.to_usd_rate
FROM (SELECT DISTINCT currency FROM price_snapshots) c
LEFT JOIN usd_rates x ON upper(trim(c.currency)) = upper(trim(x.currency_code))"""

CONVERT_TO_USD_SQL = f"""SELECT source_file, snapshot_date, country_code, sku, currency,
  {usd_sql(price_sql('p.price_local'), 'p.currency', 'x.to_usd_rate')} AS price_usd,
  {usd_sql(price_sql('p.sale_price_local'), 'p.currency', 'x.to_usd_rate')} AS sale_price_usd,
  {usd_sql(f"least({price_sql('p.price_local')}, {price_sql('p.sale_price_local')})", 'p.currency', 'x.to_usd_rate')}
    AS effective_price_usd
FROM price_snapshots p LEFT JOIN usd_rates x ON upper(trim(p.currency)) = upper(trim(x.currency_code))"""

_LENIENT = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"


def lenient_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{_LENIENT}') "
            f"THEN CAST(regexp_extract({col}, '{_LENIENT}', 1) AS DOUBLE) END")


COERCE_NUMERIC_SQL = f"""SELECT source_file, snapshot_date, country_code, sku,
  {lenient_sql('price_local')} AS price_local, {lenient_sql('sale_price_local')} AS sale_price_local,
  {lenient_sql('discount_pct')} AS discount_pct, {lenient_sql('size_count')} AS size_count,
  {lenient_sql('available_size_count')} AS available_size_count
FROM price_snapshots"""

DEDUP_BY_SOURCE_SQL = f"""SELECT snapshot_date, country_code, sku, product_name, category, subcategory,
  gender_segment, currency, price_local, sale_price_local, record_source
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, country_code, sku
        ORDER BY {STAGING_ORDER_SQL}) AS _rn
      FROM (SELECT {TYPED_SELECT_SQL} FROM price_snapshots))
WHERE _rn = 1"""

STG_PRICES_SQL = with_star_schema("SELECT * FROM stg_prices")

DISCOUNT_MEASURES_SQL = with_star_schema("""SELECT price_id,
  CAST(price_local - effective_price_local AS DECIMAL(18,4)) AS discount_amount,
  price_usd - effective_price_usd AS discount_amount_usd,
  CASE WHEN price_local > 0 THEN CAST(price_local - effective_price_local AS DOUBLE)
       / CAST(price_local AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS discount_percentage_local
FROM stg_prices""")

DIM_PRODUCT_SQL = with_star_schema("SELECT * FROM dim_product")
DIM_GEOGRAPHY_SQL = with_star_schema("SELECT * FROM dim_geography")
FCT_DAILY_PRICES_SQL = with_star_schema("SELECT * FROM fct_daily_prices")
STAR_JOIN_SQL = with_star_schema("SELECT * FROM wide")
