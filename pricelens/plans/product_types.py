"""The product types of a folder's raw prices, with result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import product_types
from pricelens.plans.models import raw_prices


def subcategory_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product type of every distinct subcategory, for reports to group by."""
    return product_types.product_types(raw_prices(spark, data_dir))


SUBCATEGORY_CONSOLIDATION_SQL = r"""
WITH texts AS (SELECT subcategory, count(*) AS n_rows, sum(count(*)) OVER () / 500 AS least,
    list_filter(regexp_split_to_array(lower(subcategory), '[^\p{L}\p{N}]+'), lambda w: w <> '') AS words
  FROM price_snapshots WHERE subcategory IS NOT NULL GROUP BY subcategory),
names AS (SELECT array_to_string(words, ' ') AS phrase, sum(n_rows) AS weight, arg_max(subcategory, (n_rows, subcategory)) AS type
  FROM texts WHERE len(words) BETWEEN 1 AND 4 GROUP BY phrase HAVING sum(n_rows) >= any_value(least)),
held AS (SELECT subcategory, n.*, count(*) OVER (PARTITION BY phrase) AS n_texts FROM texts t JOIN names n
  ON contains(' ' || array_to_string(t.words, ' ') || ' ', ' ' || n.phrase || ' ')),
named AS (SELECT t.*, h.type FROM texts t LEFT JOIN
  (SELECT subcategory, arg_max(type, (n_texts, weight, phrase)) AS type FROM held GROUP BY subcategory) h USING (subcategory)),
words AS (SELECT subcategory, type, n_rows, least, unnest(list_distinct(words)) AS word FROM named),
types AS (SELECT word, min(type) AS type, max(type) AS last, sum(n_rows) FILTER (type IS NULL) AS weight, any_value(least) AS least
  FROM words GROUP BY word),
telling AS (SELECT word, type IS NOT NULL AS known, weight, coalesce(type, upper(word[1]) || word[2:]) AS type FROM types
  WHERE weight IS NOT NULL AND CASE WHEN type IS NULL THEN weight >= least
    ELSE type = last AND list_contains(regexp_split_to_array(lower(type), '[^\p{L}\p{N}]+'), word) END),
placed AS (SELECT subcategory, arg_max(t.type, (known, weight, word)) AS type FROM words w JOIN telling t USING (word)
  WHERE w.type IS NULL GROUP BY subcategory),
typed AS (SELECT n.subcategory, coalesce(n.type, p.type, 'Other') AS product_type, n_rows
  FROM named n LEFT JOIN placed p USING (subcategory)),
categories AS (SELECT product_type, upper(trim(category)) AS category, count(*) AS n
  FROM price_snapshots JOIN typed USING (subcategory) GROUP BY ALL),
quality AS (SELECT product_type, sum(n) AS type_rows,
    max(n) FILTER (category IS NOT NULL) / sum(n) FILTER (category IS NOT NULL) AS category_share
  FROM categories GROUP BY product_type)
SELECT subcategory, product_type, n_rows, type_rows, category_share FROM typed JOIN quality USING (product_type)"""
