"""Expressions for parsing shop names and normalizing shop IDs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps duplicate IDs to canonical IDs for shops that were listed twice.
DUPLICATE_SHOP_IDS = {0: 57, 1: 58, 11: 10, 40: 39}

_WORD = r"\P{IsWhite_Space}+"


def has_name(name_col: str) -> Column:
    """Check that the name is not null, empty or only Unicode whitespace."""
    return F.col(name_col).isNotNull() & F.col(name_col).rlike(_WORD)


def extract_city(name_col: str) -> Column:
    """Extract the city as the first word of the shop name, lowercased and stripped of leading '!' characters."""
    return F.ltrim(F.lower(F.regexp_extract(name_col, _WORD, 0)), F.lit("!"))


def canonical_shop_id(
    shop_id_col: str, mapping: Mapping[int, int] = DUPLICATE_SHOP_IDS
) -> Column:
    """Map duplicate shop IDs to their canonical IDs, leaving other IDs unchanged."""
    shop_id = F.col(shop_id_col)
    return F.coalesce(
        *(
            F.when(shop_id == int(old_id), int(new_id))
            for old_id, new_id in mapping.items()
        ),
        shop_id
    )
