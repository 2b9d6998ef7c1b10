"""Prices and products over time: historic rates, matched indexes, versions and losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import convert_to_usd, parse_price
from pricelens.functions.prices import PRICE_CAP, PRICE_SENTINEL
from pricelens.operators.currency import normalized_code
from pricelens.operators.joins import broadcast_if_small
from pricelens.session import store_working_copy


def historic_usd_prices(stg: DataFrame, history: DataFrame) -> DataFrame:
    """Staging rows priced at the last exchange rate known on their own day.

    ``history`` has rate_date, currency_code and to_usd_rate, one row for each
    day and currency.  Without a rate only USD amounts convert.
    Key: snapshot_date, country_code, sku.

    Each rate is repeated for the days it holds, up to the last day of the
    history, whose rates also price all later days.  A row then meets its one
    rate by equality of currency and day.
    """
    history = store_working_copy(history, "rate-history")
    last = F.lit(history.agg(F.max("rate_date")).first()[0]).cast("date")
    following = F.lead("rate_date").over(Window.partitionBy("currency_code").orderBy("rate_date"))
    held = history.withColumn("until", F.coalesce(F.date_sub(following, 1), last))
    daily = broadcast_if_small(held.select("currency_code", "rate_date", "to_usd_rate", F.explode(F.sequence("rate_date", "until")).alias("day")))
    day = F.when(F.col("snapshot_date") > last, last).otherwise(F.col("snapshot_date"))
    holds = (normalized_code(F.col("currency")) == F.col("currency_code")) & (day == F.col("day"))
    usd = lambda name: convert_to_usd(F.col(f"{name}_local"), F.col("currency"), F.col("to_usd_rate")).alias(f"{name}_usd")
    return stg.join(daily, holds, "left").select(
        "snapshot_date", "country_code", "sku", "currency", "rate_date", "to_usd_rate",
        *map(usd, ("price", "sale_price", "effective_price")))


def _offers(stg: DataFrame) -> DataFrame:
    """Rows with a full key and a USD price above 0."""
    return (stg.select(F.col("snapshot_date").alias("date_day"), "country_code", "sku", F.col("effective_price_usd").alias("price"))
            .dropna().where("price > 0"))


def matched_price_index(stg: DataFrame) -> DataFrame:
    """Price index of each market from the products it also had on its previous day.

    ``link`` is the geometric mean of their price ratios, and the index, 100 on
    the first day, is the product of the links.  Key: country_code, date_day.
    Products are reduced to one row for each pair of days before the windows
    over a market's days.
    """
    series = Window.partitionBy("country_code", "sku").orderBy("date_day")
    steps = (_offers(stg).withColumn("since", F.lag("date_day").over(series))
             .withColumn("change", F.log(F.col("price") / F.lag("price").over(series)))
             .groupBy("country_code", "date_day", "since").agg(F.count("*").alias("n"), F.sum("change").alias("change")))
    earlier = Window.partitionBy("country_code").orderBy(F.unix_date("date_day")).rangeBetween(Window.unboundedPreceding, -1)
    matched = F.col("since") == F.col("previous_day")
    days = (steps.withColumn("previous_day", F.max("date_day").over(earlier)).groupBy("country_code", "date_day")
            .agg(F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("n_matched"),
                 F.coalesce(F.sum(F.when(matched, F.col("change"))), F.lit(0.0)).alias("change")))
    link = F.col("change") / F.greatest("n_matched", F.lit(1))
    so_far = Window.partitionBy("country_code").orderBy("date_day")
    return days.select("country_code", "date_day", "n_matched", F.exp(link).alias("link"),
                       (100 * F.exp(F.sum(link).over(so_far))).alias("price_index"))


def market_price_gaps(stg: DataFrame) -> DataFrame:
    """The cheapest and dearest market of each product and day that two markets or more offer.

    Equal prices go to the smaller country code.  Key: date_day, sku.
    """
    low, high = F.col("low_price_usd"), F.col("high_price_usd")
    return (_offers(stg).groupBy("date_day", "sku")
            .agg(F.count("*").alias("n_markets"), F.min(F.struct("price", "country_code")).alias("low"),
                 F.min(F.struct((-F.col("price")).alias("negative"), "country_code")).alias("high"))
            .where("n_markets > 1")
            .select("date_day", "sku", "n_markets", F.col("low.country_code").alias("low_country"),
                    F.col("low.price").alias("low_price_usd"), F.col("high.country_code").alias("high_country"),
                    (-F.col("high.negative")).alias("high_price_usd"))
            .withColumns({"gap_usd": high - low, "gap_ratio": high / low}))


def staging_loss_report(raw: DataFrame, stg: DataFrame) -> DataFrame:
    """What became of the raw rows of each day and market.

    n_raw is the sum of n_none_price, n_over_cap, n_repeated and n_staged.
    n_unconverted counts staged rows without a USD price.
    Key: snapshot_date, country_code, each of which may be NULL.
    """
    no, one = F.lit(0), F.lit(1)
    day = F.col("snapshot_date").cast("date").alias("snapshot_date")
    before = raw.select(
        day, "country_code", one.alias("raw"), (F.col("price_local") == PRICE_SENTINEL).cast("int").alias("none_price"),
        (parse_price(F.col("price_local")) >= PRICE_CAP).cast("int").alias("over_cap"), no.alias("staged"), no.alias("unconverted"))
    after = stg.select("snapshot_date", "country_code", no, no, no, one, F.col("effective_price_usd").isNull().cast("int"))
    total = lambda name: F.coalesce(F.sum(name), no).alias(f"n_{name}")
    counts = (before.union(after).groupBy("snapshot_date", "country_code")
              .agg(*map(total, ("raw", "none_price", "over_cap", "staged", "unconverted"))))
    return counts.select("snapshot_date", "country_code", "n_raw", "n_none_price", "n_over_cap",
                         F.expr("n_raw - n_none_price - n_over_cap - n_staged").alias("n_repeated"), "n_staged", "n_unconverted")


def product_history(stg: DataFrame) -> DataFrame:
    """One row for each period in which a product kept its category, subcategory and gender.

    ``valid_to`` is the day the next version begins, NULL for the last one.
    Of several values on a day the greatest counts.  Key: sku, valid_from.
    """
    state = ("category", "subcategory", "gender")
    days = (stg.where("sku is not null and snapshot_date is not null").groupBy("sku", "snapshot_date")
            .agg(*[F.max(name).alias(name) for name in state]))
    order = Window.partitionBy("sku").orderBy("snapshot_date")
    changed = days.withColumn("before", F.lag(F.struct(*state)).over(order)).where(~F.col("before").eqNullSafe(F.struct(*state)))
    return changed.select("sku", F.col("snapshot_date").alias("valid_from"),
                          F.lead("snapshot_date").over(order).alias("valid_to"), *state)
