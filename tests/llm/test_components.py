"""Grouping by shared keys against a comparison of all pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pricelens.llm.components import linked_groups


@pytest.mark.parametrize("sized", [False, True])
def test_groups_match_a_comparison_of_all_pairs(spark, sized):
    choose = random.Random(5)
    # Altered copies of a few sets, which all hold one common key, and unrelated sets that hold it as well.
    origins = [set(choose.sample(range(1, 400), 12)) for _ in range(4)]
    sets = [{0} | set(choose.sample(sorted(choose.choice(origins)), 9)) | set(choose.sample(range(400, 900), 3)) for _ in range(90)]
    sets += [{0} | set(choose.sample(range(900, 2000), choose.randrange(1, 20))) for _ in range(40)]
    alike = {(a, b) for a, b in combinations(range(len(sets)), 2)
             if len(sets[a] & sets[b]) >= 8 and min(len(sets[a]), len(sets[b])) >= .8 * max(len(sets[a]), len(sets[b]))}
    expected = list(range(len(sets)))
    for _ in sets:
        for a, b in alike:
            expected[a] = expected[b] = min(expected[a], expected[b])

    rows = [(i, key, len(keys)) for i, keys in enumerate(sets) for key in keys]
    keys = spark.createDataFrame(rows, "id long, key long, size int")
    links = spark.createDataFrame(sorted(alike), "a long, b long")
    found = linked_groups(keys if sized else keys.drop("size"), lambda pairs: pairs.join(F.broadcast(links), ["a", "b"]), 80 if sized else 0)
    groups = {row.id: row.component for row in found.collect()}
    assert alike and [groups.get(i, i) for i in range(len(sets))] == expected
