"""Rate lookup and USD conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import convert_to_usd
from pricelens.operators.joins import broadcast_if_small


def normalized_code(c):
    """Currency code compared without regard to case or surrounding spaces."""
    return F.upper(F.trim(c))


def fx_lookup_join(prices: DataFrame, rates: DataFrame, currency: str = "currency") -> DataFrame:
    """Left join each row to its rate (``to_usd_rate``), NULL when none matches.

    The rate table has one row per currency, so it is broadcast once its size
    is counted; a repeated code would multiply rows, which the uniqueness
    check on the staging key catches.
    """
    lookup = broadcast_if_small(
        rates.select(normalized_code(F.col("currency_code")).alias("_fx_code"), "to_usd_rate"))
    joined = prices.join(lookup, normalized_code(F.col(currency)) == F.col("_fx_code"), "left")
    return joined.drop("_fx_code")


def add_usd_prices(df: DataFrame, rate: str = "to_usd_rate") -> DataFrame:
    """USD columns for the list, sale and effective prices."""
    r, cur = F.col(rate), F.col("currency")
    return (df.withColumn("price_usd", convert_to_usd(F.col("price_local"), cur, r))
              .withColumn("sale_price_usd", convert_to_usd(F.col("sale_price_local"), cur, r))
              .withColumn("effective_price_usd",
                          convert_to_usd(F.col("effective_price_local"), cur, r)))
