"""Id normalization to the hyphenated 8-4-4-4-12 form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunning.functions.text import strip_space

_UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def normalize_id(col: Column) -> Column:
    """Null becomes ''; stripped; a hyphenated uuid is kept; else exactly 32
    hex digits left after dropping other characters are regrouped; else the
    stripped text. Letter case is kept."""
    s = strip_space(F.coalesce(col, F.lit("")))
    hexes = F.regexp_replace(s, "[^0-9a-fA-F]", "")
    grouped = F.concat_ws(
        "-",
        F.substring(hexes, 1, 8), F.substring(hexes, 9, 4), F.substring(hexes, 13, 4),
        F.substring(hexes, 17, 4), F.substring(hexes, 21, 12),
    )
    return (
        F.when(s.rlike(_UUID), s)
        .when(F.length(hexes) == 32, grouped)
        .otherwise(s)
    )
