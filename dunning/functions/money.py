"""Money parsing: numbers, plain text and Brazilian currency text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunning.functions.text import strip_space

MONEY_TYPE = "decimal(18,2)"

# What is left after cleaning must be a plain number: optional sign, digits
# with an optional fraction, optional exponent, nothing else.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def money_text(col: Column) -> Column:
    """The cleaned text that is parsed: 'R$' removed, stripped, and when a
    comma remains, dots dropped and commas turned into decimal points."""
    s = strip_space(F.replace(col, F.lit("R$"), F.lit("")))
    return F.when(s.contains(","), F.translate(s, ",.", ".")).otherwise(s)


def is_brazilian(col: Column) -> Column:
    """True when a comma remains after removing 'R$' and stripping."""
    return strip_space(F.replace(col, F.lit("R$"), F.lit(""))).contains(",")


def parse_money(col: Column) -> Column:
    """Exact two-place decimal, rounded half away from zero; null when the
    text does not parse or needs more than 16 integer digits."""
    s = money_text(col)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(MONEY_TYPE))
