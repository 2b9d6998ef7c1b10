"""The staging rule: which of several rows for one key survives.

The rule is a total order.  The greatest ``record_source`` wins and a NULL
source beats every other; remaining ties go to the least value of each tie
column in turn, NULLs last.  It is written once here and used two ways:

* ``staging_order`` gives sort columns for a ``row_number`` window, and
* ``winner_struct`` gives a struct whose minimum is the winner, so the rule
  can run as an ordinary, partially aggregated ``min`` (batch or streaming).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_COLUMN = "record_source"


def staging_order(tie_columns: list[str], source: str = SOURCE_COLUMN) -> list[Column]:
    """Sort columns putting the winning row of a key first."""
    return [F.col(source).desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in tie_columns]


def descending_text_key(text: Column) -> Column:
    """A string whose ascending order is the descending order of ``text``.

    Each UTF-8 byte is written as two hex digits with every digit d replaced
    by 15 - d, and 'G' (above every hex digit) is appended, so a prefix sorts
    after the longer strings that extend it.
    """
    inverted = F.translate(F.hex(F.encode(text, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.concat(inverted, F.lit("G"))


def winner_struct(tie_columns: list[str], payload: list[str],
                  source: str = SOURCE_COLUMN) -> Column:
    """Struct whose minimum over a key's rows is that key's winning row.

    Every ordering field is preceded by a NULL flag so that NULLs land where
    the rule wants them: first for the source, last for the tie columns.
    """
    src = F.col(source)
    fields = [src.isNotNull().alias("_src_present"),
              descending_text_key(src).alias("_src_desc")]
    for i, c in enumerate(tie_columns):
        fields.append(F.col(c).isNull().alias(f"_tie{i}_null"))
        fields.append(F.col(c).alias(f"_tie{i}"))
    fields += [F.col(c).alias(c) for c in payload]
    return F.struct(*fields)
