"""Groups of linked ids, with Spark joins and aggregates."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import store_working_copy


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two id columns; direction, repeats, self-links and null ids
    do not matter.  Returns (id, component) for every id that is linked to
    another one; an empty table gives an empty result.

    Every round first links each id's larger neighbours to its smallest one,
    then its smaller neighbours likewise, until nothing changes; every group
    then is a star around its smallest id.  The number of links never grows,
    neighbours are only aggregated, never gathered, and rounds grow with the
    logarithm of the longest chain.  Each round is stored, which cuts lineage.
    """
    a, b = links.columns
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct())
    edges = store_working_copy(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("id", F.col("to").alias("component")).union(
                edges.select("to", "to")).distinct()
        before = state
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("least")).withColumn("least", F.least("id", "least"))
        larger = (both.filter(F.col("to") > F.col("id")).join(least, "id")
                  .select(F.col("to").alias("id"), F.col("least").alias("to")).distinct())
        least = larger.groupBy("id").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "id")
        edges = (smaller.select("id", F.col("least").alias("to"))
                 .union(smaller.filter(F.col("to") != F.col("least")).select("to", "least")).distinct())
        edges = store_working_copy(edges, "links")


def linked_groups(keys: DataFrame, confirm: Callable[[DataFrame], DataFrame], percent: int = 0,
                  traits: Callable[[DataFrame], DataFrame] | None = None,
                  can_link: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Group ids that share a key and are confirmed to be alike, as ``components`` does.

    ``keys`` holds one id and the columns of a key in each row.  ``confirm``
    takes distinct pairs (a, b) with a < b and returns those that are links.
    If alike ids have similar sizes, ``keys`` can hold a size as well; pairs whose
    smaller size is below ``percent`` of the larger one are then never formed.
    ``traits`` can give (id, traits) for a table of ids.  It is called for those that
    are compared at last, and ``can_link`` then rules out pairs by the traits of both.

    Each id is first compared with one partner only.  Every key proposes, for ids
    of about one size, the id that shares most keys with any other: in a group of
    altered copies that is the least altered one, and most others are alike to
    it.  The partner is the id that most keys propose, so large groups are joined
    without forming their pairs.  Under keys that still hold several groups, each
    id is then compared with such an id of the first and of the last group.  Ids
    that share a key and are even then in different groups are all compared, so
    no link between groups is lost.
    """
    key = [name for name in keys.columns if name not in ("id", "size")]
    size = [name for name in keys.columns if name == "size"]
    near = F.floor(F.log("size") / math.log(100 / percent)) if size and 0 < percent < 100 else F.lit(0)

    def still_mixed(grouped: DataFrame) -> DataFrame:
        """The rows of keys that hold several groups."""
        mixed = (grouped.groupBy(*key).agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .filter("low < high").select(*key))
        return store_working_copy(grouped.join(mixed, key), "shared-keys")

    def regroup(rows: DataFrame, groups: DataFrame) -> DataFrame:
        return (rows.drop("component").join(groups, "id", "left")
                .withColumn("component", F.coalesce("component", "id")))

    def ordered(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    # Most keys belong to one id only.  They are dropped in the shuffle that finds them.
    of_key = Window.partitionBy(*key)
    shared = keys.withColumn("low", F.min("id").over(of_key)).withColumn("high", F.max("id").over(of_key)).filter("low < high")
    shared = store_working_copy(shared.select(*keys.columns, F.col("id").alias("component")), "shared-keys")
    shared = shared.join(shared.groupBy("id").agg(F.count("*").alias("degree")), "id").withColumn("near", near)
    best = shared.groupBy(*key, "near").agg(F.max(F.struct("degree", "id")).alias("best"))
    first = (shared.join(best, [*key, "near"]).groupBy("id").agg(F.mode("best.id", True).alias("best")).filter("best <> id")
             .select(*ordered("id", "best")).distinct())
    first = store_working_copy(first, "first-pairs")
    groups = components(store_working_copy(confirm(first), "first-links"))

    shared = still_mixed(regroup(shared, groups))
    ends = shared.groupBy(*key, "near").agg(F.min(F.struct("component", -F.col("degree"), "id")).alias("low"),
                                            F.max(F.struct("component", "degree", "id")).alias("high"))
    ends = shared.join(ends.filter("low.component < high.component"), [*key, "near"])
    second = (ends.filter("component > low.component").select(*ordered("id", "low.id"))
              .union(ends.filter("component < high.component").select(*ordered("id", "high.id"))).distinct())
    second = store_working_copy(second.join(first, ["a", "b"], "left_anti"), "second-pairs")
    groups = components(groups.union(store_working_copy(confirm(second), "second-links")))

    shared = still_mixed(regroup(shared, groups))
    similar = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size") if size else F.lit(True)
    if traits:
        shared = shared.join(store_working_copy(traits(shared.select("id").distinct()), "traits"), "id")
        similar &= can_link(F.col("traits"), F.col("other_traits"))
    compared = ["id", *size, *(["traits"] if traits else [])]
    other = shared.select(*[F.col(name).alias(f"key_{name}") for name in key], F.col("component").alias("other"),
                          *[F.col(name).alias(f"other_{name}") for name in compared])
    rest = (shared.join(other, [F.col(name) == F.col(f"key_{name}") for name in key] + [F.col("component") < F.col("other"), similar])
            .select(*ordered("id", "other_id")).distinct().join(first.union(second), ["a", "b"], "left_anti"))
    return components(groups.union(confirm(rest)))
