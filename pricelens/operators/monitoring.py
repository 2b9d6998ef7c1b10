"""What a price monitor watches: price moves, promotions and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_change_events(stg: DataFrame) -> DataFrame:
    """Rows whose effective USD price differs from the last one seen for the SKU and market.

    Key: date_day, country_code, sku.  Rows lacking one of these or a USD price
    are left out; a series' first row is no event.  ``change_fraction`` is NULL
    unless the previous price is above 0.  A series has one row a week at most,
    so each window stays small.
    """
    rows = stg.select(F.col("snapshot_date").alias("date_day"), "country_code", "sku", "effective_price_usd").dropna()
    series = Window.partitionBy("country_code", "sku").orderBy("date_day")
    previous, price = F.col("previous_price_usd"), F.col("effective_price_usd")
    return (rows.withColumn("previous_date", F.lag("date_day").over(series))
            .withColumn("previous_price_usd", F.lag("effective_price_usd").over(series))
            .where(price != previous)
            .select("date_day", "country_code", "sku", "previous_date", "previous_price_usd", "effective_price_usd",
                    (price - previous).alias("change_usd"),
                    F.when(previous > 0, (price - previous) / previous).alias("change_fraction")))


def discount_depth_by_market(wide: DataFrame) -> DataFrame:
    """Share of discounted rows and mean discount fractions for each market and category.

    Key: country_code, category; rows without one are left out.  A sale price
    above the list price, or a list price that is missing or not positive, is
    no discount.
    """
    fraction = F.col("discount_percentage_local")
    depth = F.when((fraction > 0) & (F.col("price_local") > 0), fraction)
    return (wide.where("country_code is not null and category is not null").groupBy("country_code", "category")
            .agg(F.count("*").alias("n_rows"), (F.count(depth) / F.count("*")).alias("discounted_share"),
                 F.avg(F.coalesce(depth, F.lit(0.0))).alias("avg_discount_fraction"),
                 F.avg(depth).alias("avg_discounted_fraction")))


def feed_freshness(feed_files: DataFrame) -> DataFrame:
    """Hours from the first week that each delivered file covers to its delivery.

    Key: file_name.  The week is the tag in the name, such as _2025W06_, an ISO
    week; it begins on Monday 00:00 UTC.  Without a valid tag both are NULL.
    """
    part = lambda i: F.try_to_number(F.regexp_extract("file_name", r"_([0-9]{4})W([0-9]{2})_", i), F.lit("9999")).cast("int")
    monday = F.date_add(F.trunc(F.make_date("year", F.lit(1), F.lit(4)), "week"), (F.col("week") - 1) * 7)
    tagged = (feed_files.select("file_name", "delivered_at", part(1).alias("year"), part(2).alias("week"))
              .withColumn("first_week", F.when(F.col("year") > 0, monday)))
    valid = (F.col("week") > 0) & (F.extract(F.lit("YEAROFWEEK"), "first_week") == F.col("year"))
    start = F.unix_date("first_week") * F.lit(24)
    return (tagged.withColumn("first_week", F.when(valid, F.col("first_week")))
            .select("file_name", "delivered_at", "first_week",
                    (F.unix_micros("delivered_at") / 3.6e9 - start).alias("delay_hours")))
