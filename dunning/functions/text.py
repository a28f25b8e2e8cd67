"""Text cleaning expressions."""

from __future__ import annotations

import re
import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing white space of any Unicode kind: (?U) makes \s match
# tabs, line breaks, no-break spaces and the other White_Space characters.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def clean_name(col: Column | str) -> Column:
    """Stripped name, or null when the name is null or only white space."""
    stripped = strip_space(col)
    return F.when(stripped != "", stripped)


def base_name(col: Column | str) -> Column:
    """Text after the last '/' or '\\' of a path (the whole text without one)."""
    return F.regexp_extract(F.col(col) if isinstance(col, str) else col, r"([^/\\]*)\z", 1)


def folder_name(col: Column | str) -> Column:
    """Text before the last '/' or '\\' of a path; null without a separator."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"[/\\]"), F.regexp_extract(c, r"(?s)^(.*)[/\\][^/\\]*\z", 1))


# The folding helper ships to Python workers by value, so workers need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE_RUN = re.compile(r"\s+")


def _fold_one(text: str | None) -> str | None:
    if text is None:
        return None
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFC", text).casefold())


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFC form, Unicode default case folding, white-space runs as one space.

    Spark has no Unicode normalization or full case folding built in, so this
    small vectorised helper does only that, one Arrow batch at a time.
    """
    return names.map(_fold_one)
