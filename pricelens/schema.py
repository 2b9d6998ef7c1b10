"""Column lists and types shared by the models."""

from pyspark.sql import types as T

# Local-currency amounts: exact decimals wide enough for whole-unit prices in
# currencies such as KRW or VND.
MONEY = T.DecimalType(18, 4)

# The data columns of a raw price feed, in the canonical order.
RAW_DATA_COLUMNS = [
    "snapshot_date", "country_code", "sku", "product_name", "color_description",
    "category", "subcategory", "gender_segment", "currency", "price_local",
    "sale_price_local", "discount_pct", "size_count", "available_size_count",
    "record_source",
]

# A raw table: the delivering file, then the data columns, all strings.
RAW_COLUMNS = ["source_file"] + RAW_DATA_COLUMNS

# The snapshot key: one staging row per day, market and product.
KEY_COLUMNS = ["snapshot_date", "country_code", "sku"]

STG_COLUMNS = [
    "price_id", "snapshot_date", "country_code", "sku", "product_name", "category",
    "subcategory", "gender", "currency", "price_local", "sale_price_local",
    "effective_price_local", "price_usd", "sale_price_usd", "effective_price_usd",
    "record_source",
]

STG_SCHEMA = T.StructType([
    T.StructField(c, T.DateType() if c == "snapshot_date" else MONEY if c.endswith("_local")
                  else T.DoubleType() if c.endswith("_usd") else T.StringType()) for c in STG_COLUMNS])

FACT_COLUMNS = [
    "fact_key", "product_key", "geography_key", "date_day", "price_local",
    "sale_price_local", "effective_price_local", "price_usd", "sale_price_usd",
    "effective_price_usd", "discount_amount", "discount_amount_usd",
    "discount_percentage_local",
]

WIDE_COLUMNS = [
    "date_day", "category", "product_name", "sku", "gender", "country_code",
    "price_local", "effective_price_local", "price_usd", "effective_price_usd",
    "discount_amount", "discount_amount_usd", "discount_percentage_local",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

RATE_SCHEMA = T.StructType([
    T.StructField("currency_code", T.StringType(), True),
    T.StructField("to_usd_rate", T.DoubleType(), True),
])
