"""Reading and storing Parquet tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a transformation as a (lazy) session view and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Fully rebuild a stored Parquet table and return a reader of it.

    The write replaces every file of the old version, so a rerun gives the
    same table; reading it back cuts the lineage for later steps.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned_clustered(df: DataFrame, path: str, partition: str = "date_day",
                                cluster: list[str] | None = None,
                                max_records_per_file: int = 5_000_000, dealt: bool = False) -> DataFrame:
    """Store ``df`` partitioned by ``partition``, rows ordered by ``cluster`` in each file.

    Rows are range-partitioned on (partition, cluster keys): each task writes
    a contiguous run of days and keys, so files stay few, and a large day is
    cut across several tasks by the sampled range bounds instead of landing
    in one.  ``maxRecordsPerFile`` caps the file size.  Readers prune whole
    days and use the Parquet min/max statistics of the sorted keys.  ``dealt``
    says that the rows are range-partitioned so already.
    """
    cluster = cluster or ["product_key", "geography_key"]
    runs = df if dealt else df.repartitionByRange(F.col(partition), *[F.col(c) for c in cluster])
    out = runs.sortWithinPartitions(partition, *cluster)
    (out.write.mode("overwrite").partitionBy(partition)
        .option("maxRecordsPerFile", max_records_per_file).parquet(path))
    # An empty table has no files to take a schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_bucketed(df: DataFrame, table: str, buckets: int, by: list[str],
                  sort_by: list[str] | None = None, partition: str | None = None) -> DataFrame:
    """Store ``df`` as a catalog table bucketed (and sorted) by ``by``.

    Two tables bucketed the same way on their join key join without a
    shuffle, which matters once neither side is small enough to broadcast.
    """
    writer = df.write.mode("overwrite").format("parquet").bucketBy(buckets, *by)
    writer = writer.sortBy(*(sort_by or by))
    if partition:
        writer = writer.partitionBy(partition)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
