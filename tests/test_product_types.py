"""Free-text subcategories become few product types that agree with the categories."""

from pricelens.operators.product_types import product_types
from pricelens.plans.product_types import SUBCATEGORY_CONSOLIDATION_SQL, subcategory_consolidation
from tests.oracle import assert_same, duck


def test_types_match_the_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert assert_same(subcategory_consolidation(spark, folder), duck(folder), SUBCATEGORY_CONSOLIDATION_SQL) > 0


def test_types_are_few_and_hold_together(spark, odd_dir):
    found = subcategory_consolidation(spark, odd_dir).toPandas()
    assert found["subcategory"].is_unique and found["product_type"].notna().all()
    assert found["product_type"].nunique() < len(found) / 3
    types = found.drop_duplicates("product_type")
    assert (types["category_share"] * types["type_rows"]).sum() / types["type_rows"].sum() > 0.95


def test_each_text_joins_the_most_common_name_in_it(spark):
    # Made-up subcategories: two names, spellings of them, a word of one name, a type without a plain name, and noise.
    rows = [("Trail Running", 4000), ("TRAIL-running", 30), ("Shoes: Trail  Running 17", 2), ("Socks", 3000), ("Socks - Halo 5", 1),
            ("Trail Running Socks", 1), ("For the trail", 1), ("Parkas - Halo 1", 9), ("Parkas - Vista 2", 9), ("Vista Socks", 1), ("Running Vista", 1),
            ("qwerty", 1), ("--", 1), ("", 1), (None, 5)]
    raw = spark.createDataFrame([(text, " a" if text and "ocks" in text else "B") for text, n in rows for _ in range(n)],
                                "subcategory string, category string")
    found = {row.subcategory: row for row in product_types(raw).collect()}
    assert {text: row.product_type for text, row in found.items()} == {
        "Trail Running": "Trail Running", "TRAIL-running": "Trail Running", "Shoes: Trail  Running 17": "Trail Running",
        "Socks": "Socks", "Socks - Halo 5": "Socks", "Trail Running Socks": "Trail Running", "For the trail": "Trail Running",
        "Parkas - Halo 1": "Parkas", "Parkas - Vista 2": "Parkas", "Vista Socks": "Socks", "Running Vista": "Trail Running",
        "qwerty": "Other", "--": "Other", "": "Other"}
    assert (found["Socks"].type_rows, found["Socks"].category_share) == (3002, 1.0)
    assert product_types(raw.limit(0)).count() == 0
