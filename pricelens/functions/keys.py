"""Deterministic, NULL-safe hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL key part before hashing; it must match the
# value used by the warehouse's published keys so that keys stay comparable.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by '-'.

    A NULL part is written as NULL_TOKEN first, because concat_ws would
    silently skip it and make ('a', NULL) and (NULL, 'a') collide.
    """
    texts = [F.coalesce(_as_column(p).cast("string"), F.lit(NULL_TOKEN)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
