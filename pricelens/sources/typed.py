"""One typed table from CSV files whose columns differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import store_working_copy
from pricelens.sources.csv import file_layouts, list_files, read_raw_csv

# The types a column can get, narrowest first, with the text that belongs to each.
# Text must match whole, so padding or a word such as 'None' leaves a column text.
TYPE_PATTERNS = {"bigint": "^[+-]?[0-9]+$", "double": r"^[+-]?[0-9]+(\.[0-9]+)?$", "date": "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"}


def _fits(name: str, kind: str) -> Column:
    """Whether all values of a text column have a type; true for a column without values."""
    value = F.col(f"`{name}`")
    # '$' also matches before a line break at the end, which no number or date has.
    fits = value.rlike(TYPE_PATTERNS[kind]) & ~value.contains("\n") & ~value.contains("\r")
    return F.coalesce(F.bool_and(F.when(value.isNotNull(), fits & value.try_cast(kind).isNotNull())), F.lit(True))


def infer_types(text: DataFrame) -> dict[str, tuple[str, int]]:
    """The narrowest type that fits every value of each text column, and its number of values.

    All columns are tested in one aggregate, whose partial results merge, so
    the rows are read once and one row reaches the driver.  A column without
    values stays text.
    """
    if not text.columns:
        return {}
    tests = [F.struct(F.count(f"`{name}`").alias("n"), *[_fits(name, kind).alias(kind) for kind in TYPE_PATTERNS]).alias(f"c{at}")
             for at, name in enumerate(text.columns)]
    found = text.agg(*tests).first()
    return {name: (next((kind for kind in TYPE_PATTERNS if row["n"] and row[kind]), "string"), row["n"])
            for name, row in zip(text.columns, found)}


def load_typed(spark: SparkSession, pattern: str, table_path: str) -> DataFrame:
    """Load all CSV files matching ``pattern`` into one typed table, replacing its rows.

    The table has every column that any file names, matched by exact name;
    where a file lacks one, its rows are NULL there.  No value is lost to its
    type and text stays as it is.  The files are parsed once, into a working
    copy.  Returns column_name, data_type and n_values, the values that are not
    NULL.  Key: column_name.
    """
    names = list(dict.fromkeys(name for layout, _ in file_layouts(spark, list_files(spark, pattern)) for name in layout if name))
    shape = "column_name string, data_type string, n_values bigint"
    if not names:
        return spark.createDataFrame([], shape)
    text = store_working_copy(read_raw_csv(spark, pattern, names, with_source=False), "feed-text")
    types = infer_types(text)
    (text.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, (kind, _) in types.items()])
     .write.mode("overwrite").parquet(table_path))
    return spark.createDataFrame([(name, kind, count) for name, (kind, count) in types.items()], shape)
