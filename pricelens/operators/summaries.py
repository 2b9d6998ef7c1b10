"""Price spreads from small stored summaries, one for each day, category and gender."""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Size of a sketch.  Quantiles of merged sketches are then off by about 0.2 percent of the
# rows; groups of up to this many prices are kept exactly.
SKETCH_SIZE = 1600
PRICE = "effective_price_usd"
SUMMARY_SCHEMA = "category string, gender string, n bigint, prices binary, checksum string, date_day date"


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries stored under ``path``; none if there is no such folder yet."""
    try:
        return spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY_SCHEMA)


def refresh_summaries(frame: DataFrame, path: str) -> list[datetime.date]:
    """Bring the stored summaries up to date with the dashboard frame; return the renewed days.

    ``frame`` needs date_day, category, gender and effective_price_usd; rows
    without a day or price do not count.  Each stored day carries a checksum of
    its rows.  Only days whose checksum differs are summarised and written
    again, so a late delivery or a product's new category renews just the days
    it changes.  A day that lost all its rows keeps an empty entry.  The days,
    a calendar's worth, are the only rows that reach the driver.
    """
    rows = frame.select("category", "gender", PRICE, "date_day").where(f"date_day is not null and {PRICE} is not null")
    mark = F.concat_ws(":", F.count("*"), F.sum(F.xxhash64("category", "gender", PRICE).cast("decimal(38,0)")))
    now = {row["date_day"]: row["checksum"] for row in rows.groupBy("date_day").agg(mark.alias("checksum")).collect()}
    stored = stored_summaries(frame.sparkSession, path).select("date_day", "checksum").distinct().collect()
    before = {row["date_day"]: row["checksum"] for row in stored}
    changed = sorted(day for day in now.keys() | before.keys() if now.get(day, "") != before.get(day))
    if changed:
        checksums = frame.sparkSession.createDataFrame([(day, now.get(day, "")) for day in changed], "date_day date, checksum string")
        # Filtering by the listed days lets a frame that is stored by day be read in part.
        summaries = rows.where(F.col("date_day").isin(changed)).groupBy("date_day", "category", "gender").agg(
            F.count("*").alias("n"), F.kll_sketch_agg_double(PRICE, SKETCH_SIZE).alias("prices"))
        (F.broadcast(checksums).join(summaries, "date_day", "right").unionByName(checksums.where("checksum = ''"), allowMissingColumns=True)
         .select("category", "gender", F.coalesce("n", F.lit(0)).alias("n"), "prices", "checksum", "date_day")
         .repartition("date_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_day").parquet(path))
    return changed


def _spread(groups) -> DataFrame:
    """n and the quartiles of grouped summaries."""
    quartiles = F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("prices"), F.array(*map(F.lit, (0.25, 0.5, 0.75))))
    found = groups.agg(F.sum("n").alias("n"), quartiles.alias("q"))
    return found.select(*[name for name in found.columns if name != "q"], *[F.col("q")[at].alias(name) for at, name in enumerate(("q1", "median", "q3"))])


def price_spread(summaries: DataFrame, since: datetime.date | None = None, until: datetime.date | None = None,
                 categories: list[str] | None = None, genders: list[str] | None = None) -> DataFrame:
    """n, q1, median and q3 of all prices of the chosen days, categories and genders, in one row."""
    chosen = summaries.where("n > 0")
    for column, values in (("category", categories), ("gender", genders)):
        chosen = chosen if values is None else chosen.where(F.col(column).isin(values))
    chosen = chosen if since is None else chosen.where(F.col("date_day") >= F.lit(since))
    chosen = chosen if until is None else chosen.where(F.col("date_day") <= F.lit(until))
    return _spread(chosen.groupBy())


def monthly_price_quartiles(summaries: DataFrame) -> DataFrame:
    """The price spread of each month for every choice of the category and gender filters.

    A choice is all rows or one value, NULL included; ``all_categories`` and
    ``all_genders`` tell them apart.  The quartiles are approximate, n is exact.
    Key: month, all_categories, category, all_genders, gender.
    """
    choice = lambda every, value: F.struct(F.lit(every).alias("every"), value.cast("string").alias("one"))
    choices = lambda name: F.explode(F.array(choice(True, F.lit(None)), choice(False, F.col(name))))
    slices = summaries.where("n > 0").withColumn("c", choices("category")).withColumn("g", choices("gender"))
    return _spread(slices.groupBy(
        F.trunc("date_day", "month").alias("month"), F.col("c.every").alias("all_categories"), F.col("c.one").alias("category"),
        F.col("g.every").alias("all_genders"), F.col("g.one").alias("gender")))
