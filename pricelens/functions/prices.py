"""Price parsing, the effective price and USD conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.schema import MONEY

# The literal text feeds write for a missing price.
PRICE_SENTINEL = "None"
# List prices at or above this many units of local currency are dropped as
# scraping errors before de-duplication.
PRICE_CAP = 100000

# A plain decimal number with optional sign and surrounding white space.
_DECIMAL_TEXT = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"


def parse_price(text: Column, sentinel: str = PRICE_SENTINEL) -> Column:
    """Strict price parse: the sentinel becomes NULL, other text must be a number.

    The cast runs under ANSI mode, so junk raises instead of passing as NULL.
    """
    return F.nullif(text, F.lit(sentinel)).cast(MONEY)


def lenient_number(text: Column) -> Column:
    """Profiling parse: decimal text becomes a double, anything else NULL."""
    return F.when(text.rlike(_DECIMAL_TEXT),
                  F.regexp_extract(text, _DECIMAL_TEXT, 1).cast("double"))


def effective_price(price: Column, sale: Column) -> Column:
    """The lower of list and sale price, ignoring a NULL one."""
    return F.least(price, sale)


def convert_to_usd(amount: Column, currency: Column, rate: Column) -> Column:
    """Amount times its USD rate; USD itself converts 1:1 when it has no rate."""
    is_usd = F.upper(F.trim(currency)) == F.lit("USD")
    return amount.cast("double") * F.coalesce(rate, F.when(is_usd, F.lit(1.0)))
