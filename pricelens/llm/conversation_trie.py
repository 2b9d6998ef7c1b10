"""The tree of shared beginnings of conversations, found by hashing blocks of turns.

Every prefix of a conversation has a 128-bit key.  Conversations are grouped by
whole blocks of turns first, which folds all copies of a block into one row.
Only where a block has siblings, blocks that begin after the same turns but
differ, are its single turns grouped as well.  Texts are hashed before anything
is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import store_working_copy

BLOCK = 4                   # turns hashed and grouped at once
ID_TEXT = 1 << 16           # characters of joined ids in one row


def _prefixes(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """(conv_id, depth, key, parent, bytes, n_turns) for each prefix, the empty one included."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    known = turns.filter("conv_id is not null")
    steps = known.select("conv_id", F.lit(1).alias("is_turn"), "turn", F.octet_length(text).cast("long").alias("bytes"),
                         *[F.xxhash64(F.lit(seed), role, text).alias(f"h{seed}") for seed in (1, 2)])
    starts = known.select("conv_id").union(ids.select("conv_id").filter("conv_id is not null") if ids else known.select("conv_id").limit(0))
    starts = starts.distinct().select("conv_id", F.lit(0), F.lit(None).cast(turns.schema["turn"].dataType), F.lit(0).cast("long"),
                                      *[F.lit(0).cast("long")] * 2)
    order = Window.partitionBy("conv_id").orderBy("is_turn", F.col("turn").asc_nulls_first(), "h1", "h2")
    whole = Window.partitionBy("conv_id")
    placed = steps.union(starts).withColumn("depth", F.row_number().over(order) - 1)
    # Hashes depend on the place as well, so their running exclusive-or identifies the sequence.
    halves = [F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", f"h{seed}")).otherwise(F.lit(0)))
              .over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"k{seed}") for seed in (1, 2)]
    keyed = placed.select("conv_id", "is_turn", "turn", "h1", "h2", "depth", "bytes", *halves).withColumn("key", F.struct("k1", "k2"))
    return keyed.select("conv_id", "depth", "key", F.lag("key").over(order).alias("parent"), "bytes",
                        (F.count("*").over(whole) - 1).alias("n_turns"))


def _nodes(prefixes: DataFrame) -> DataFrame:
    """(depth, key, parent, bytes, conv_id, n_convs, deepest) for each distinct prefix."""
    step = F.struct("depth", "key", "parent", "bytes")
    blocks = (prefixes.groupBy("conv_id", "n_turns", F.floor(F.col("depth") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(step)).alias("steps"))
              .groupBy("block", "steps").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_turns").alias("deepest"))
              .withColumn("start", F.col("steps")[0]["parent"]))
    blocks = store_working_copy(blocks, "turn-blocks")
    # All first blocks are siblings, so only later ones need to be looked up.
    later = blocks.filter("block > 0")
    divided = later.groupBy("block", "start").agg(F.count("*").alias("siblings")).filter("siblings > 1")
    refined = later.join(divided, ["block", "start"], "left_semi").select(*blocks.columns).union(blocks.filter("block = 0"))
    single = later.join(divided, ["block", "start"], "left_anti").select(*blocks.columns)

    def steps(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode("steps").alias("step"), "conv_id", "n_convs", "deepest").select("step.*", "conv_id", "n_convs", "deepest")

    merged = steps(refined).groupBy("depth", "key", "parent", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("deepest").alias("deepest"))
    return merged.union(steps(single))


def _hashed_ends(prefixes: DataFrame) -> DataFrame:
    """(depth, key, ends_sha256) for the prefixes at which conversations end.

    Sorted ids are joined to long texts by many tasks first; the task that
    hashes the ids of one prefix then streams few rows, however many copies
    end there.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["depth", "key", "first", "ids"]
        current, first, ids, length = None, None, [], 0
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                at = (row[0], row[1]["k1"], row[1]["k2"])
                if current is not None and (at != current or length > ID_TEXT):
                    yield packed(current, first, ids, names)
                    ids, length = [], 0
                if not ids:
                    current, first = at, row[2]
                ids.append(str(row[2]))
                length += len(ids[-1]) + 1
        if ids:
            yield packed(current, first, ids, names)

    def packed(at: tuple, first: int, ids: list[str], names: list[str]) -> pa.RecordBatch:
        key = pa.array([{"k1": at[1], "k2": at[2]}], pa.struct([("k1", pa.int64()), ("k2", pa.int64())]))
        return pa.RecordBatch.from_arrays([pa.array([at[0]], pa.int32()), key, pa.array([first]), pa.array([",".join(ids)])], names)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for depth, key, _, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if (depth, key) != current:
                    if current:
                        done.append((*current, running.hexdigest()))
                    current, running = (depth, key), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield hashed(done)
        if current:
            yield hashed([(*current, running.hexdigest())])

    def hashed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.struct([("k1", pa.int64()), ("k2", pa.int64())]), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                          ["depth", "key", "ends_sha256"])

    key = "depth int, key struct<k1: long, k2: long>"
    ends = prefixes.filter("depth = n_turns").select("depth", "key", "conv_id")
    joined = (ends.repartitionByRange("depth", "key", "conv_id").sortWithinPartitions("depth", "key", "conv_id")
              .mapInArrow(join, f"{key}, first long, ids string"))
    return (joined.repartition("depth", "key").sortWithinPartitions("depth", "key", "first")
            .mapInArrow(digest, f"{key}, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations.

    ``turns`` needs conv_id (a whole number), turn, role and text; other columns
    are ignored.  Turns follow each other by turn, null first; equal ones in a
    fixed order.  A null role or text counts as empty, and a row without conv_id
    is left out.  ``conversations`` may list further ids in conv_id, of which
    those without turns belong to the root alone.

    A node stands for the first ``depth`` turns.  Returns conv_id (the smallest
    member), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves, saved_tokens (bytes of text in the node's subtree that need no
    second computation, when each node is computed once) and ends_sha256 (a
    digest of the ids of conversations that end here).  Without conversations
    there are no rows.

    The smallest member of a node is also the smallest of all deeper nodes on
    its path.  Each node is therefore counted once along the path of that
    conversation, and subtree totals are plain sums over such paths.
    """
    prefixes = store_working_copy(_prefixes(turns, conversations), "conversation-prefixes")
    nodes = store_working_copy(_nodes(prefixes), "trie-nodes")
    # The paths of all conversations that are the smallest member of some node.
    own = nodes.select("conv_id", "depth", "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
                       (F.col("deepest") == F.col("depth")).cast("long").alias("leaf"))
    paths = (prefixes.select("conv_id", "depth", "key", "parent")
             .join(own.select("conv_id").distinct(), "conv_id", "left_semi").join(own, ["conv_id", "depth"], "left"))
    along = Window.partitionBy("conv_id").orderBy("depth")
    below = along.rowsBetween(0, Window.unboundedFollowing)
    totals = paths.select(
        "depth", "key", "parent", F.when(F.col("n_convs").isNotNull(), F.col("conv_id")).alias("conv_id"), "n_convs",
        F.lead("n_convs").over(along).isNotNull().cast("long").alias("n_children"),
        F.coalesce(F.sum("leaf").over(below), F.lit(0)).alias("n_leaves"),
        F.coalesce(F.sum("saved").over(below), F.lit(0)).alias("saved_tokens"), F.lit(None).cast("string").alias("ends_sha256"))
    nothing = F.lit(None).cast("long")
    ends = _hashed_ends(prefixes).select("depth", "key", F.lit(None).cast(prefixes.schema["parent"].dataType), nothing, nothing,
                                         *[F.lit(0).cast("long")] * 3, "ends_sha256")
    trie = totals.union(ends).groupBy("depth", "key").agg(
        F.max("parent").alias("parent"), F.max("conv_id").alias("conv_id"), F.max("n_convs").alias("n_convs"),
        *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return trie.join(parents, ["depth", "parent"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
