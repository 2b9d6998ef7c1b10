"""Column catalogs of raw feed tables: (table_name, column_name, data_type)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("data_type", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
])


def table_name_of(file_name):
    """Raw table name of a delivered file: the name without '.csv', lower-cased."""
    return F.lower(F.regexp_replace(file_name, r"\.csv$", ""))


def header_fields(header):
    """Column names of a CSV header line: end white space removed, split at commas."""
    return F.split(F.regexp_replace(header, r"\s+$", ""), ",", -1)


def header_columns(feed_files: DataFrame) -> DataFrame:
    """The raw-table catalog implied by each delivered file's header line.

    Every raw column is text, so the type is 'string'.  This runs as a Spark
    job over the delivery log, so it grows with the number of files.
    """
    files = feed_files.where(F.col("file_name").endswith(".csv"))
    return files.select(table_name_of(F.col("file_name")).alias("table_name"),
                        F.posexplode(header_fields(F.col("header"))).alias("position", "column_name")
                        ).select("table_name", "column_name", F.lit("string").alias("data_type"),
                                 (F.col("position") + 1).cast("int").alias("position"))


def catalog_columns(spark: SparkSession, database: str, like: str = "*") -> DataFrame:
    """The catalog of tables registered in ``database`` whose names match ``like``.

    Reads table metadata only (names and column types), never rows.  Session
    views, which every database listing includes, are skipped.
    """
    rows = []
    for t in spark.catalog.listTables(database, like):
        if t.isTemporary:
            continue
        for i, c in enumerate(spark.catalog.listColumns(f"{database}.{t.name}")):
            rows.append((t.name, c.name, c.dataType, i + 1))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
