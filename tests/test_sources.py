"""CSV, payload and rate-file sources on small hand-written files."""

import json
import os

import pytest


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def _payloads(spark, items):
    return spark.createDataFrame(items, "fetch_id long, fetched_at timestamp, status_code int, body string")


def test_schema_pivot_and_drift(spark):
    from pricelens.operators.profiling import schema_drift, schema_pivot
    cols = spark.createDataFrame(
        [("t1", "sku", "string", 1), ("t1", "sale_price_local", "string", 2),
         ("t2", "sku", "string", 1), ("t2", "sale_price_local", "string", 2), ("t3", "sku", "string", 1)],
        "table_name string, column_name string, data_type string, position int")
    assert [tuple(r) for r in schema_drift(cols).collect()] == [("sale_price_local", 1)]
    wide = schema_pivot(cols, ["t1", "t2", "t3"]).collect()
    assert [tuple(r) for r in wide] == [("sale_price_local", "string", "string", None),
                                        ("sku", "string", "string", "string")]


def test_columns_get_the_narrowest_type_that_fits_all_files(spark, scratch):
    from pricelens.sources.typed import load_typed
    folder, table = os.path.join(scratch, "feeds"), os.path.join(scratch, "typed")
    os.makedirs(folder)
    # Made-up columns: each list holds the values of one column in two files.
    columns = {"whole": ["7", "+08", "", "-9223372036854775808"], "large": ["9223372036854775808", "1", "2", "3"], "real": ["1", "2.50", "-3", ""],
               "day": ["2024-2-29", "2025-12-01", "", ""], "no_day": ["2025-2-29", "2025-01-01", "", ""], "padded": [" 1", "2", "3", "4"],
               "word": ["1", "None", "2", "3"], "broken": ['"1\n"', "2", "3", "4"], "blank": ['""', "1", "", ""], "none": [""] * 4, "point": ["1.", "2", "3", "4"]}
    for at in (0, 2):
        names = list(columns)[::1 if at else -1]
        lines = [",".join(names)] + [",".join(columns[name][row] for name in names) for row in (at, at + 1)]
        _write(folder, f"{at}.csv", "\n".join(lines) + "\n")
    _write(folder, "extra.csv", "only_here,whole\n5,6\n")
    for _ in range(2):
        found = {row.column_name: (row.data_type, row.n_values) for row in load_typed(spark, folder, table).collect()}
    assert found == {"whole": ("bigint", 4), "large": ("double", 4), "real": ("double", 3), "day": ("date", 2), "no_day": ("string", 2),
                     "padded": ("string", 4), "word": ("string", 4), "broken": ("string", 4), "blank": ("string", 2), "none": ("string", 0),
                     "point": ("string", 4), "only_here": ("bigint", 1)}
    stored = spark.read.parquet(table)
    assert dict(stored.dtypes) == {name: kind for name, (kind, _) in found.items()} and stored.count() == 5
    assert {name: stored.where(f"{name} is not null").count() for name in found} == {name: count for name, (_, count) in found.items()}
    assert load_typed(spark, os.path.join(scratch, "*.nothing"), table).count() == 0
