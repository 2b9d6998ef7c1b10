"""Near-duplicate embeddings by tiled comparison in the order of principal components.

Vectors are scaled to length one and rotated so that the leading dimensions
hold most of their variance.  The product over the leading dimensions, plus
the product of the lengths of what remains, bounds the cosine from above; only
pairs whose bound reaches the threshold are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import components
from pricelens.session import store_working_copy

TILE = 8192                 # vectors compared with as many others in one task
STRIP = 256                 # rows of a tile compared at once, which bounds a task's memory
STEP = 8                    # dimensions added between two looks at the bound
SLACK = 1e-9                # rounding of the bound; pairs within it are computed in full


def _moments(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The matrix of second moments of the unit vectors, summed by the tasks."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            unit = _unit(batch.column("vector"))
            total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(rows, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    table = cells.toPandas().sort_values("cell")
    return table["value"].to_numpy().reshape(dimensions, dimensions)


def _unit(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)      # keeps very large and small ones in range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _linked(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose unit vectors x and y have the cosine or more; a and b are rotated."""
    products = a[:, :STEP] @ b[:, :STEP].T
    rest = lambda v, at: np.sqrt(np.maximum((v[:, at:] ** 2).sum(axis=1), 0))
    i, j = np.nonzero(products + np.outer(rest(a, STEP), rest(b, STEP)) >= cosine - SLACK)
    partial = products[i, j]
    for at in range(STEP, a.shape[1], STEP):
        if not len(i):
            break
        partial = partial + np.einsum("ij,ij->i", a[i, at:at + STEP], b[j, at:at + STEP])
        open_ = partial + rest(a, at + STEP)[i] * rest(b, at + STEP)[j] >= cosine - SLACK
        i, j, partial = i[open_], j[open_], partial[open_]
    exact = np.einsum("ij,ij->i", x[i], y[j]) >= cosine
    return i[exact], j[exact]


def _smallest_reachable(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` places, the smallest place that links i-j lead to."""
    label = np.arange(count)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def _compare(basis: np.ndarray, cosine: float):
    """A task that compares the vectors of two tiles, or of one with itself.

    Returns for each vector with links their number, copies included, and the
    smallest id that they lead to.
    """
    def group(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, tiles = (table.column(name).to_numpy() for name in ("id", "copies", "tile"))
        unit = _unit(table.column("vector").combine_chunks())
        rotated = unit @ basis
        left, right = (np.flatnonzero(tiles == side.as_py()) for side in key)
        same = key[0] == key[1]
        links = np.zeros(len(ids), np.int64)
        spanning = [(left[:0], left[:0])]
        for at in range(0, len(left), STRIP):
            rows = left[at:at + STRIP]
            i, j = _linked(rotated[rows], rotated[right], unit[rows], unit[right], cosine)
            i, j = rows[i], right[j]
            if same:
                i, j = i[i < j], j[i < j]
            if len(i):
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
                links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
                label = _smallest_reachable(len(ids), i, j)
                moved = np.flatnonzero(label != np.arange(len(ids)))
                spanning.append((moved, label[moved]))
        label = _smallest_reachable(len(ids), *map(np.concatenate, zip(*spanning)))
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "to": ids[label[found]]})
    return group


def _tiled_links(vectors: DataFrame, dimensions: int, cosine: float) -> DataFrame:
    """(id, links, to) for each pair of tiles in which a vector of (id, copies, vector) has links."""
    _, axes = np.linalg.eigh(_moments(vectors, dimensions))
    basis = np.ascontiguousarray(axes[:, ::-1])
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + SLACK

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_unit(batch.column("vector")) @ basis[:, 0])],
                                             [*batch.schema.names, "lead"])

    kind = vectors.schema["vector"].dataType.simpleString()
    shape = f"id long, copies long, vector {kind}, lead double"
    led = store_working_copy(vectors.mapInArrow(leading, shape), "leading-components")
    tiles = -(-led.count() // TILE)
    cuts = np.array(led.agg(F.percentile_approx("lead", [i / tiles for i in range(1, tiles)], max(10_000, 20 * tiles)))
                    .first()[0] if tiles > 1 else [])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in [whole.slice(i, 500) for i in range(0, whole.num_rows, 500)]:
                lead = batch.column("lead").to_numpy()
                own = np.searchsorted(cuts, lead)
                # Vectors further apart in one dimension than the threshold allows need no comparison.
                low, high = np.searchsorted(cuts, lead - reach), np.searchsorted(cuts, lead + reach)
                row = np.repeat(np.arange(len(lead)), high - low + 1)
                other = np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high)])
                pair = batch.select(["id", "copies", "vector"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(own[row], other)), pa.array(np.maximum(own[row], other)),
                     pa.array(own[row]), *pair.columns], ["a", "b", "tile", "id", "copies", "vector"])

    return (led.mapInArrow(deal, f"a long, b long, tile long, id long, copies long, vector {kind}")
            .groupBy("a", "b").applyInArrow(_compare(basis, cosine), "id long, links long, to long"))


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Group vectors with a cosine of ``cosine`` or more, computed in double precision.

    ``embeddings`` needs vec_id and embedding, an array of numbers; other
    columns are ignored.  vec_id should be unique.  Vectors that are null,
    empty or zero, or that hold a null, NaN or infinite component, link with
    nothing; vectors of different lengths do not link.

    Returns (vec_id, n_links, component_id, kept), one row for each row: how
    many other vectors are linked directly, the smallest vec_id reachable over
    links, and whether that is the vector itself.

    Equal vectors are compared once and counted as often as they occur.  Tiles
    are cut along the first principal component, and only those within reach
    of each other are compared.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = store_working_copy(
        rows.filter(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    found = None
    for row in distinct.select(F.size("vector").alias("n")).distinct().collect():
        part = distinct.filter(F.size("vector") == row["n"]).select("id", "copies", "vector")
        links = store_working_copy(_tiled_links(part, row["n"], cosine), "vector-links")
        found = links if found is None else found.union(links)
    if found is None:
        found = distinct.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("to"))
    classes = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(components(found.select("id", "to")), "id", "left")
               .select(F.col("vector").alias("class"), F.coalesce("component", "id").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    joined = rows.join(classes, usable & (F.col("vector") == F.col("class")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
