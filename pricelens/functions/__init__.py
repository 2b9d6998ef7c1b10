"""Column -> Column helpers used by the operators."""

from pricelens.functions.gender import GENDER_LABELS, normalize_gender
from pricelens.functions.keys import NULL_TOKEN, surrogate_key
from pricelens.functions.prices import (
    PRICE_CAP,
    PRICE_SENTINEL,
    convert_to_usd,
    effective_price,
    lenient_number,
    parse_price,
)
from pricelens.functions.ordering import (
    descending_text_key,
    staging_order,
    winner_struct,
)

__all__ = [
    "GENDER_LABELS", "NULL_TOKEN", "PRICE_CAP", "PRICE_SENTINEL", "convert_to_usd",
    "descending_text_key", "effective_price", "lenient_number", "normalize_gender",
    "parse_price", "staging_order", "surrogate_key", "winner_struct",
]
