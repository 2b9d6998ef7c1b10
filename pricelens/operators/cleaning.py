"""Typing, cap filtering and de-duplication of raw price rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import (
    PRICE_CAP,
    PRICE_SENTINEL,
    lenient_number,
    parse_price,
    staging_order,
    surrogate_key,
)
from pricelens.schema import KEY_COLUMNS

# Tie columns of the staging rule after the record source, in order.
DEDUP_TIES = ["price_local", "sale_price_local", "currency", "product_name",
              "category", "subcategory", "gender_segment"]

# Typed columns kept by the staging model, in output order.
TYPED_COLUMNS = ["snapshot_date", "country_code", "sku", "product_name", "category",
                 "subcategory", "gender_segment", "currency", "price_local",
                 "sale_price_local", "record_source"]

NUMERIC_RAW_COLUMNS = ["price_local", "sale_price_local", "discount_pct", "size_count",
                       "available_size_count"]


def price_cap_filter(raw: DataFrame, cap: int = PRICE_CAP,
                     sentinel: str = PRICE_SENTINEL) -> DataFrame:
    """Keep rows whose list price is below ``cap`` or whose raw price is NULL.

    The test looks at the raw text: a sentinel price parses to NULL, fails
    the comparison and is dropped, while a true NULL is kept (and later
    fails the not-null check).  Zero and negative prices pass.
    """
    price = F.col("price_local")
    return raw.where(price.isNull() | (parse_price(price, sentinel) < F.lit(cap)))


def with_price_id(raw: DataFrame) -> DataFrame:
    """Add ``price_id``, the hashed key over the raw (untyped) key text."""
    return raw.withColumn("price_id", surrogate_key(*KEY_COLUMNS))


def with_spelling(raw: DataFrame) -> DataFrame:
    """Add ``spelling``, which orders the rows of one snapshot key as their ``price_id`` does.

    It is '1' where the date is written as usual, so that the typed key gives
    the hashed one.  Other spellings of a date keep their hashed key, after '0'
    or '2' if it is below or above that of the usual spelling.
    """
    usual = F.col("snapshot_date").cast("date").cast("string")
    key = surrogate_key(*KEY_COLUMNS)
    side = F.when(key < surrogate_key(usual, *KEY_COLUMNS[1:]), "0").otherwise("2")
    return raw.withColumn("spelling", F.when(F.col("snapshot_date").eqNullSafe(usual), "1").otherwise(F.concat(side, key)))


def spelled_key() -> Column:
    """The ``price_id`` of a typed row that has a ``spelling``."""
    return F.when(F.col("spelling") == "1", surrogate_key(*KEY_COLUMNS)).otherwise(F.substring("spelling", 2, 32))


def typed_projection(raw: DataFrame, sentinel: str = PRICE_SENTINEL,
                     keep: list[str] | None = None) -> DataFrame:
    """Type the staging columns: date, trimmed segment and decimal prices.

    ``keep`` names extra raw columns (such as ``price_id``) to carry along.
    """
    extra = [F.col(c) for c in (keep or [])]
    return raw.select(
        *extra,
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        "country_code", "sku", "product_name", "category", "subcategory",
        F.trim("gender_segment").alias("gender_segment"),
        "currency",
        parse_price(F.col("price_local"), sentinel).alias("price_local"),
        parse_price(F.col("sale_price_local"), sentinel).alias("sale_price_local"),
        "record_source",
    )


def dedup_by_source(typed: DataFrame, key: list[str] | None = None,
                    ties: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the winner of the staging rule.

    Planned as a top-1 window, so Spark inserts a partial group limit before
    the shuffle: every map task forwards at most one row per key, and a key
    holding a large share of the rows is reduced before it moves.  Rows are
    sorted by the key's last column first: a product's rows repeat its texts,
    and next to each other they take less room wherever they are written.
    """
    key = key or KEY_COLUMNS
    ties = ties if ties is not None else DEDUP_TIES
    w = Window.partitionBy(*reversed(key)).orderBy(*staging_order(ties))
    return (typed.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def coerce_numeric(raw: DataFrame, columns: list[str] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """Lenient numeric read for profiling: junk text becomes NULL, never an error."""
    columns = columns or NUMERIC_RAW_COLUMNS
    keep = keep if keep is not None else ["source_file", "snapshot_date", "country_code", "sku"]
    return raw.select(*keep, *[lenient_number(F.col(c)).alias(c) for c in columns])
