"""Profiling of raw feed tables: frequencies, duplicates, missing values, schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import lenient_number, parse_price
from pricelens.schema import KEY_COLUMNS


def value_frequency(raw: DataFrame, col: str, dropna: bool = False) -> DataFrame:
    """Rows per value, most frequent first, ties by value (NULL first)."""
    rows = raw.where(F.col(col).isNotNull()) if dropna else raw
    return (rows.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
                .orderBy(F.col("n_rows").desc(), F.col(col).asc_nulls_first()))


def top_values(raw: DataFrame, col: str, k: int = 20, least: bool = False) -> DataFrame:
    """The ``k`` most (or least) frequent values; NULL is one group."""
    n = F.col("n_rows").asc() if least else F.col("n_rows").desc()
    return (raw.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
               .orderBy(n, F.col(col).asc_nulls_first()).limit(k))


def duplicate_key_audit(raw: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Total rows, distinct keys (NULL parts equal) and the excess."""
    key = key or KEY_COLUMNS
    per_key = raw.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                        F.count(F.lit(1)).alias("distinct_keys"))
                   .withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_keys")))


def duplicate_drilldown(raw: DataFrame, key: list[str] | None = None, by: str = "sku") -> DataFrame:
    """Every row of the smallest ``by`` value that has a repeated key.

    The chosen value is a scalar subquery, so the drill-down is a filter on
    the scan rather than a join.
    """
    key = key or KEY_COLUMNS
    chosen = (raw.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                 .where((F.col("n") > 1) & F.col(by).isNotNull())
                 .agg(F.min(by)).scalar())
    return raw.where(F.col(by) == chosen)


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Percent of NULLs per column, non-zero ones only, ascending."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    longer = counts.unpivot("_total", columns, "column_name", "n_null")
    return (longer.where(F.col("n_null") > 0)
                  .select("column_name", (F.lit(100.0) * F.col("n_null") / F.col("_total")).alias("null_pct"))
                  .orderBy("null_pct", "column_name"))


def sale_above_list_count(raw: DataFrame) -> DataFrame:
    """Rows whose parsed sale price exceeds the parsed list price."""
    sale, price = parse_price(F.col("sale_price_local")), parse_price(F.col("price_local"))
    return raw.agg(F.count_if(sale > price).alias("n_rows"))


def zero_or_null_price_count(raw: DataFrame) -> DataFrame:
    """Rows whose raw list price is NULL or parses to exactly zero."""
    price = F.col("price_local")
    return raw.agg(F.count_if(price.isNull() | (parse_price(price) == 0)).alias("n_rows"))


def approx_distinct(raw: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct non-NULL values (relative error ``rsd``)."""
    return raw.agg(F.approx_count_distinct(col, rsd).alias(f"n_{col}"))


def lenient_values(raw: DataFrame, col: str = "price_local") -> DataFrame:
    """The non-NULL lenient numeric values of a raw column, as ``v``."""
    v = lenient_number(F.col(col))
    return raw.select(v.alias("v")).where(F.col("v").isNotNull())


def schema_matrix(columns: DataFrame) -> DataFrame:
    """One row per (column_name, table_name) present, with its type."""
    return columns.select("column_name", "table_name", "data_type")


def schema_pivot(columns: DataFrame, tables: list[str]) -> DataFrame:
    """The catalog as a matrix: one row per column name, one type column per table.

    ``tables`` names the pivot columns explicitly, so no extra pass is needed
    to discover them; a table lacking a column shows NULL.
    """
    return (columns.groupBy("column_name").pivot("table_name", tables)
                   .agg(F.first("data_type")).orderBy("column_name"))


def schema_drift(columns: DataFrame) -> DataFrame:
    """Columns missing from some tables, with the number of tables lacking each.

    The table count is a scalar subquery over the (small) catalog listing.
    """
    n_tables = columns.select(F.count_distinct("table_name")).scalar()
    present = columns.groupBy("column_name").agg(F.count_distinct("table_name").alias("n_present"))
    return (present.select("column_name", (n_tables - F.col("n_present")).alias("n_missing"))
                   .where(F.col("n_missing") > 0))
