"""A short list of product types from free-text subcategories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import broadcast_if_small
from pricelens.session import store_working_copy

NAME_WORDS = 4              # a type's name has at most this many words
LEAST_SHARE = 500           # and heads at least one row in this many
OTHER = "Other"


def _words(text: Column) -> Column:
    """Lower-case words and numbers of a text, without signs."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _phrases(words: Column) -> Column:
    """Every run of up to NAME_WORDS neighbouring words, once each."""
    def runs(n: int) -> Column:
        return F.transform(words, lambda _, at: F.when(at + n <= F.size(words), F.array_join(F.slice(words, at + 1, n), " ")))

    return F.array_compact(F.array_distinct(F.concat(*map(runs, range(1, NAME_WORDS + 1)))))


def product_types(raw: DataFrame) -> DataFrame:
    """One product type for each distinct subcategory text.

    1. A text belongs to the name it contains that the most texts contain.  A name
       is itself a whole subcategory of up to four words that holds at least one
       row in 500, so there are 500 names at most.  A longer text such as
       'Tights - Halo Series 151' thus joins 'Tights'.
    2. A text without such a name joins the type that alone has one of its words
       in its name.  Failing that, it forms a type with the texts that share a
       word no named type uses, if they hold one row in 500 together.
    3. What then remains is 'Other'.

    Case, signs and spaces do not matter, ties go to the name that sorts last,
    and NULL subcategories have no row.  Returns subcategory, product_type, n_rows, type_rows
    (rows of the whole type) and category_share: the part of the type's rows,
    among those with a category, that lie in its main category.  It tells how
    well a type holds together; NULL without any category.  Key: subcategory.
    """
    counts = store_working_copy(
        raw.where("subcategory is not null").groupBy("subcategory", F.upper(F.trim("category")).alias("category"))
        .agg(F.count("*").alias("n_rows")), "subcategories")
    texts = counts.groupBy("subcategory").agg(F.sum("n_rows").alias("n_rows")).withColumn("words", _words(F.col("subcategory")))
    least = (counts.agg(F.sum("n_rows")).first()[0] or 0) / LEAST_SHARE

    names = (texts.where(F.size("words").between(1, NAME_WORDS)).groupBy(F.array_join("words", " ").alias("phrase"))
             .agg(F.sum("n_rows").alias("weight"), F.max_by("subcategory", F.struct("n_rows", "subcategory")).alias("type"))
             .where(F.col("weight") >= least))
    held = texts.select("subcategory", F.explode(_phrases(F.col("words"))).alias("phrase")).join(F.broadcast(names), "phrase")
    spread = held.groupBy("phrase").agg(F.count("*").alias("n_texts"))
    named = (held.join(F.broadcast(spread), "phrase").groupBy("subcategory")
             .agg(F.max_by("type", F.struct("n_texts", "weight", "phrase")).alias("type")))
    texts = store_working_copy(texts.join(named, "subcategory", "left"), "named-subcategories")

    words = texts.select("subcategory", "type", "n_rows", F.explode(F.array_distinct("words")).alias("phrase"))
    types = words.groupBy("phrase").agg(F.min("type").alias("type"), F.max("type").alias("last"),
                                        F.sum(F.when(F.col("type").isNull(), F.col("n_rows"))).alias("weight"))
    known = (F.col("type") == F.col("last")) & F.array_contains(_words(F.col("type")), F.col("phrase"))
    new = F.col("type").isNull() & (F.col("weight") >= least)
    telling = types.where(F.col("weight").isNotNull() & (known | new)).select(
        "phrase", F.col("type").isNotNull().alias("known"), "weight", F.coalesce("type", F.initcap("phrase")).alias("type"))
    placed = (words.where("type is null").select("subcategory", "phrase").join(broadcast_if_small(telling), "phrase")
              .groupBy("subcategory").agg(F.max_by("type", F.struct("known", "weight", "phrase")).alias("placed")))
    typed = texts.join(placed, "subcategory", "left").select(
        "subcategory", F.coalesce("type", "placed", F.lit(OTHER)).alias("product_type"), "n_rows")

    per_category = (counts.select("subcategory", "category", F.col("n_rows").alias("n")).join(typed, "subcategory")
                    .groupBy("product_type", "category").agg(F.sum("n").alias("n")))
    with_category = F.when(F.col("category").isNotNull(), F.col("n"))
    quality = per_category.groupBy("product_type").agg(
        F.sum("n").alias("type_rows"), (F.max(with_category) / F.sum(with_category)).alias("category_share"))
    return typed.join(quality, "product_type").select("subcategory", "product_type", "n_rows", "type_rows", "category_share")
