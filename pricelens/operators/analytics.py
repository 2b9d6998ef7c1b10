"""Dashboard analytics over the star-join frame ('wide').

Every function returns a small DataFrame; nothing is collected.  Group keys
that are NULL are left out of grouped results, as the dashboard does, while
row counts and shares still count those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USD = "effective_price_usd"


def filter_slice(wide: DataFrame, categories: list | None = None,
                 genders: list | None = None) -> DataFrame:
    """Rows whose category and gender are in the chosen lists; None keeps all.

    A NULL category matches only when None is one of the chosen values.
    """
    def member(col: str, values: list | None):
        if values is None:
            return F.lit(True)
        present = [v for v in values if v is not None]
        cond = F.col(col).isin(present) if present else F.lit(False)
        return cond | F.col(col).isNull() if None in values else cond
    return wide.where(member("category", categories) & member("gender", genders))


def filter_options(wide: DataFrame) -> DataFrame:
    """Distinct categories and genders of the whole frame, NULL included."""
    pairs = F.array(F.struct(F.lit("category").alias("field"), F.col("category").alias("value")),
                    F.struct(F.lit("gender").alias("field"), F.col("gender").alias("value")))
    return wide.select(F.explode(pairs).alias("o")).select("o.field", "o.value").distinct()


def kpi_summary(wide: DataFrame) -> DataFrame:
    """Row count, mean effective USD price and number of categories."""
    return wide.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.avg(USD).alias("avg_effective_price_usd"),
                    F.count_distinct("category").alias("n_categories"))


def price_volatility(wide: DataFrame) -> DataFrame:
    """Sample standard deviation of effective USD prices (NULL below two values)."""
    return wide.agg(F.stddev_samp(USD).alias("usd_stddev"))


def market_reach(wide: DataFrame) -> DataFrame:
    """Number of distinct markets."""
    return wide.agg(F.count_distinct("country_code").alias("n_countries"))


def avg_discount(wide: DataFrame) -> DataFrame:
    """Mean USD discount per row, undiscounted rows included."""
    return wide.agg(F.avg("discount_amount_usd").alias("avg_discount_usd"))


def avg_price_by_category_gender(wide: DataFrame) -> DataFrame:
    """Mean effective USD price per (category, gender)."""
    return (wide.where(F.col("category").isNotNull() & F.col("gender").isNotNull())
                .groupBy("category", "gender")
                .agg(F.avg(USD).alias("avg_effective_price_usd")))


def price_trend(wide: DataFrame) -> DataFrame:
    """Mean effective USD price per day, ascending; missing days are not filled."""
    return (wide.where(F.col("date_day").isNotNull())
                .groupBy("date_day").agg(F.avg(USD).alias("avg_effective_price_usd"))
                .orderBy("date_day"))


def gender_share(wide: DataFrame) -> DataFrame:
    """Rows and share of all rows per gender label.

    The total is summed over the grouped rows (one per label, at most six),
    so the unpartitioned window runs on a handful of rows.
    """
    counts = wide.groupBy("gender").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("n_rows") / total)
                  .where(F.col("gender").isNotNull())
                  .select("gender", "n_rows", "share"))


def latest_snapshot_avg(wide: DataFrame) -> DataFrame:
    """Mean effective USD price on the latest day; no row for an empty frame."""
    return (wide.where(F.col("date_day").isNotNull())
                .groupBy("date_day").agg(F.avg(USD).alias("avg_effective_price_usd"))
                .orderBy(F.col("date_day").desc()).limit(1))


def market_comparison(wide: DataFrame) -> DataFrame:
    """Mean effective USD price per market, highest first, NULL means last."""
    return (wide.where(F.col("country_code").isNotNull())
                .groupBy("country_code").agg(F.avg(USD).alias("avg_effective_price_usd"))
                .orderBy(F.col("avg_effective_price_usd").desc_nulls_last(),
                         F.col("country_code").asc()))


def top_premium_products(wide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest maximum effective USD price."""
    return (wide.where(F.col("product_name").isNotNull())
                .groupBy("product_name").agg(F.max(USD).alias("max_effective_price_usd"))
                .orderBy(F.col("max_effective_price_usd").desc_nulls_last(),
                         F.col("product_name").asc())
                .limit(k))


def category_leader(wide: DataFrame) -> DataFrame:
    """The category with the highest mean effective USD price."""
    return (wide.where(F.col("category").isNotNull())
                .groupBy("category").agg(F.avg(USD).alias("avg_effective_price_usd"))
                .where(F.col("avg_effective_price_usd").isNotNull())
                .orderBy(F.col("avg_effective_price_usd").desc(), F.col("category").asc())
                .limit(1))


def top_gender(wide: DataFrame) -> DataFrame:
    """The most frequent gender label and its row count."""
    return (wide.where(F.col("gender").isNotNull())
                .groupBy("gender").agg(F.count(F.lit(1)).alias("n_rows"))
                .orderBy(F.col("n_rows").desc(), F.col("gender").asc())
                .limit(1))


def row_sample(wide: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """A preview: the first ``n`` rows in ``order`` (default the frame's key), NULLs first.

    Planned as a top-k (each task keeps its best ``n`` rows), never a full sort.
    """
    order = order or ["date_day", "country_code", "sku"]
    return wide.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


# grouping_id() of each grouping set below, with the grouping columns
# (date_day, category, gender, country_code): a bit is 1 when not grouped.
_ALL, _BY_DAY, _BY_CATEGORY, _BY_GENDER, _BY_COUNTRY = 15, 7, 11, 13, 14
_DIMENSIONS = ["date_day", "category", "gender", "country_code"]


def _headline_numbers() -> list[Column]:
    """The headline numbers from the partial results of the grouping sets."""
    gid = F.col("gid")
    is_all = gid == _ALL
    day = (gid == _BY_DAY) & F.col("date_day").isNotNull()
    cat = (gid == _BY_CATEGORY) & F.col("category").isNotNull()
    cat_ranked = cat & F.col("avg_usd").isNotNull()
    gen = (gid == _BY_GENDER) & F.col("gender").isNotNull()
    country = (gid == _BY_COUNTRY) & F.col("country_code").isNotNull()
    cat_order = F.when(cat_ranked, F.struct((-F.col("avg_usd")).alias("a"), F.col("category").alias("c")))
    gen_order = F.when(gen, F.struct((-F.col("n")).alias("a"), F.col("gender").alias("c")))
    return [
        F.coalesce(F.max(F.when(is_all, F.col("n"))), F.lit(0)).cast("bigint").alias("n_rows"),
        F.max(F.when(is_all, F.col("avg_usd"))).alias("avg_effective_price_usd"),
        F.count(F.when(cat, F.lit(1))).alias("n_categories"),
        F.max(F.when(is_all, F.col("sd_usd"))).alias("usd_stddev"),
        F.count(F.when(country, F.lit(1))).alias("n_countries"),
        F.max(F.when(is_all, F.col("avg_disc"))).alias("avg_discount_usd"),
        F.max(F.when(day, F.col("date_day"))).alias("latest_date"),
        F.max_by(F.col("avg_usd"), F.when(day, F.col("date_day"))).alias("latest_avg_usd"),
        F.min_by(F.col("category"), cat_order).alias("top_category"),
        F.min_by(F.col("gender"), gen_order).alias("top_gender"),
        F.min_by(F.col("n"), gen_order).cast("bigint").alias("top_gender_rows"),
    ]


def dashboard_kpis(wide: DataFrame) -> DataFrame:
    """All headline numbers in one row, from a single pass over the frame.

    One grouping-sets aggregate computes the overall measures and the
    per-day, per-category, per-gender and per-market partial results at
    once; a second aggregate over that small result picks the latest day,
    the leading category and the leading gender.
    """
    parts = (wide.groupingSets([[], *([name] for name in _DIMENSIONS)], *_DIMENSIONS)
                 .agg(F.grouping_id().alias("gid"),
                      F.count(F.lit(1)).alias("n"),
                      F.avg(USD).alias("avg_usd"),
                      F.stddev_samp(USD).alias("sd_usd"),
                      F.avg("discount_amount_usd").alias("avg_disc")))
    return parts.agg(*_headline_numbers())


def dashboard_slices(wide: DataFrame) -> DataFrame:
    """The headline numbers for every choice of the category and gender filters.

    A choice is all rows or one value, NULL included; ``all_categories`` and
    ``all_genders`` tell them apart.  Key: all_categories, category,
    all_genders, gender.

    The frame is first reduced to one cell for each day, market, category and
    gender, so that only cells are copied into the slices they belong to.
    """
    cells = wide.groupBy(*_DIMENSIONS).agg(
        F.count("*").alias("rows"), F.count(USD).alias("n_usd"), F.sum(USD).alias("sum_usd"), F.var_pop(USD).alias("var_usd"),
        F.count("discount_amount_usd").alias("n_disc"), F.sum("discount_amount_usd").alias("sum_disc"))
    choice = lambda every, value: F.struct(F.lit(every).alias("all"), value.cast("string").alias("one"))
    choices = lambda name: F.explode(F.array(choice(True, F.lit(None)), choice(False, F.col(name))))
    chosen = ["all_categories", "chosen_category", "all_genders", "chosen_gender"]
    slices = (cells.withColumn("c", choices("category")).withColumn("g", choices("gender"))
              .withColumns(dict(zip(chosen, map(F.col, ("c.all", "c.one", "g.all", "g.one"))))))
    mean = lambda total, n: F.sum(total) / F.nullif(F.sum(n), F.lit(0))
    whole = Window.partitionBy(*chosen)
    centre = F.sum("sum_usd").over(whole) / F.nullif(F.sum("n_usd").over(whole), F.lit(0))
    from_centre = F.col("sum_usd") / F.nullif("n_usd", F.lit(0)) - centre
    slices = slices.withColumn("squares", F.col("n_usd") * (F.col("var_usd") + from_centre * from_centre))
    parts = (slices.groupingSets([chosen, *([*chosen, name] for name in _DIMENSIONS)], *chosen, *_DIMENSIONS)
             .agg(F.grouping_id().alias("gid"), F.sum("rows").alias("n"), mean("sum_usd", "n_usd").alias("avg_usd"),
                  F.when(F.sum("n_usd") > 1, F.sqrt(F.sum("squares") / F.nullif(F.sum("n_usd") - 1, F.lit(0)))).alias("sd_usd"),
                  mean("sum_disc", "n_disc").alias("avg_disc")))
    return (parts.groupBy(*chosen).agg(*_headline_numbers())
            .withColumnsRenamed({"chosen_category": "category", "chosen_gender": "gender"}))
