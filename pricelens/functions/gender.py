"""Audience labels from raw pipe-joined gender segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five audience labels a staging row can carry.
GENDER_LABELS = ["MEN", "WOMEN", "UNISEX", "KIDS", "OTHER"]


def normalize_gender(segment: Column) -> Column:
    """Map a segment to a label; the first rule that matches wins.

    Matching is on the space-trimmed text and is case-sensitive, so 'men'
    and NULL fall through to OTHER, and an adult and child mix is KIDS.
    """
    s = F.trim(segment)
    return (F.when(s == "MEN", "MEN")
            .when(s == "WOMEN", "WOMEN")
            .when(s.isin("MEN|WOMEN", "WOMEN|MEN"), "UNISEX")
            .when(s.contains("BOYS") | s.contains("GIRLS"), "KIDS")
            .otherwise("OTHER"))
