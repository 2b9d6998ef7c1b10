"""The warehouse models: staging, the two dimensions, the fact and the star join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import (
    PRICE_CAP,
    PRICE_SENTINEL,
    effective_price,
    normalize_gender,
    surrogate_key,
)
from pricelens.operators.cleaning import (
    DEDUP_TIES,
    dedup_by_source,
    price_cap_filter,
    spelled_key,
    typed_projection,
    with_spelling,
)
from pricelens.operators.currency import add_usd_prices, fx_lookup_join
from pricelens.schema import MONEY, STG_COLUMNS, WIDE_COLUMNS

# Staging ties: the de-duplication ties, then the hashed raw key, which
# differs when one date is spelled two ways ('2025-3-3' and '2025-03-03').
STG_TIES = DEDUP_TIES + ["price_id"]


def stg_prices(raw: DataFrame, rates: DataFrame, cap: int = PRICE_CAP,
               sentinel: str = PRICE_SENTINEL) -> DataFrame:
    """One clean staging row per (snapshot day, market, SKU), priced in USD."""
    return stg_prices_with_segment(raw, rates, cap, sentinel).select(*STG_COLUMNS)


def stg_prices_with_segment(raw: DataFrame, rates: DataFrame, cap: int = PRICE_CAP,
                            sentinel: str = PRICE_SENTINEL) -> DataFrame:
    """Staging rows plus the trimmed ``gender_segment`` the rule breaks ties on.

    Steps, in order: cap filter on the raw text, typing, de-duplication by
    the staging rule, hashed raw key, effective price and gender label,
    rate lookup and USD conversion.  A hashed key does not compress, so rows
    move through the shuffle without it (see ``with_spelling``).  The row-level derivations run after
    de-duplication: they only read columns the rule already carries, so
    every consumer of staging (fact and both dimensions) plans the same
    shuffle below the window and Spark reuses it instead of recomputing
    staging per consumer.  The rate join likewise touches one row per key.
    """
    typed = (raw.transform(lambda d: price_cap_filter(d, cap, sentinel))
                .transform(with_spelling)
                .transform(lambda d: typed_projection(d, sentinel, keep=["spelling"])))
    winners = (dedup_by_source(typed, ties=DEDUP_TIES + ["spelling"])
               .withColumn("price_id", spelled_key())
               .withColumn("effective_price_local",
                           effective_price(F.col("price_local"), F.col("sale_price_local")))
               .withColumn("gender", normalize_gender(F.col("gender_segment"))))
    priced = add_usd_prices(fx_lookup_join(winners, rates))
    return priced.select(*STG_COLUMNS, "gender_segment")


def dim_product(stg: DataFrame) -> DataFrame:
    """One row per SKU with the greatest name, category, subcategory and gender.

    Each maximum is taken independently (binary string order, that is, by
    code point), so one product row may mix values from different rows.
    Partial aggregation reduces a best-selling SKU on the map side.
    """
    return (stg.groupBy("sku")
               .agg(F.max("product_name").alias("product_name"),
                    F.max("category").alias("category"),
                    F.max("subcategory").alias("subcategory"),
                    F.max("gender").alias("gender"))
               .select(surrogate_key("sku").alias("product_key"), "sku", "product_name",
                       "category", "subcategory", "gender"))


def dim_geography(stg: DataFrame) -> DataFrame:
    """One row per distinct (country_code, currency) spelling, with its key."""
    return (stg.select("country_code", "currency").distinct()
               .select(surrogate_key("country_code", "currency").alias("geography_key"),
                       "country_code", "currency"))


def discount_columns(price: Column, effective: Column, price_usd: Column,
                     effective_usd: Column) -> list[Column]:
    """Discount in local currency, in USD, and as a fraction of the list price.

    The fraction is 0 unless the list price is positive; the guard also keeps
    ANSI division from raising on a zero price.
    """
    amount = price - effective
    fraction = F.when(price > 0, amount.cast("double") / price.cast("double")).otherwise(F.lit(0.0))
    return [amount.cast(MONEY).alias("discount_amount"),
            (price_usd - effective_usd).alias("discount_amount_usd"),
            fraction.alias("discount_percentage_local")]


def discount_measures(stg: DataFrame) -> DataFrame:
    """Discount measures of each staging row, keyed by ``price_id``."""
    return stg.select("price_id", *discount_columns(
        F.col("price_local"), F.col("effective_price_local"),
        F.col("price_usd"), F.col("effective_price_usd")))


def fct_daily_prices(stg: DataFrame) -> DataFrame:
    """The daily price fact: keys recomputed from staging, no join, no shuffle."""
    return stg.select(
        surrogate_key(F.date_format("snapshot_date", "yyyy-MM-dd"), "country_code",
                      "sku").alias("fact_key"),
        surrogate_key("sku").alias("product_key"),
        surrogate_key("country_code", "currency").alias("geography_key"),
        F.col("snapshot_date").alias("date_day"),
        "price_local", "sale_price_local", "effective_price_local",
        "price_usd", "sale_price_usd", "effective_price_usd",
        *discount_columns(F.col("price_local"), F.col("effective_price_local"),
                          F.col("price_usd"), F.col("effective_price_usd")),
    )


def dealt_by_fact_keys(stg: DataFrame) -> DataFrame:
    """Staging rows in runs of days, products and markets, in the order of the fact's keys.

    The fact made from them needs no further shuffle before it is stored.  Its
    hashed keys are several times as large as the columns they come from.
    """
    return stg.repartitionByRange("snapshot_date", surrogate_key("sku"), surrogate_key("country_code", "currency"))


def market_rows(stg: DataFrame) -> DataFrame:
    """Staging rows with their market, day, USD price and discount measures."""
    return stg.select("country_code", F.col("snapshot_date").alias("date_day"), "effective_price_usd",
                      *discount_columns(F.col("price_local"), F.col("effective_price_local"),
                                        F.col("price_usd"), F.col("effective_price_usd")))


def star_join(fact: DataFrame, product: DataFrame, geography: DataFrame) -> DataFrame:
    """The dashboard frame ('wide'): the fact with product and market attributes.

    Both joins are inner equi-joins on hashed keys.  No side is hinted: the
    dimensions are aggregates, so AQE sees their real size after their
    shuffle and broadcasts them when small, and otherwise keeps a sort-merge
    join whose skewed fact partitions (a best-selling SKU) it splits.
    """
    p = product.select("product_key", "category", "product_name", "sku", "gender")
    g = geography.select("geography_key", "country_code")
    return (fact.join(p, "product_key").join(g, "geography_key")
                .select(*WIDE_COLUMNS))


def build_marts(raw: DataFrame, rates: DataFrame) -> dict[str, DataFrame]:
    """Staging and the three marts, lazily, from raw rows and a rate table."""
    stg = stg_prices(raw, rates)
    return {"stg_prices": stg, "dim_product": dim_product(stg),
            "dim_geography": dim_geography(stg), "fct_daily_prices": fct_daily_prices(stg)}


def wide_frame(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """The star join built straight from raw rows and rates."""
    m = build_marts(raw, rates)
    return star_join(m["fct_daily_prices"], m["dim_product"], m["dim_geography"])
