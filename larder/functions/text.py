"""Text cleaning expressions used to match typed values against lookup tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: "str | Column") -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_key(col: "str | Column") -> Column:
    """Upper-case and strip surrounding spaces: ``' chicago '`` -> ``'CHICAGO'``."""
    return F.upper(F.trim(_c(col)))


def clean_ingredient(col: "str | Column") -> Column:
    """Ingredient list element as matched against nutrition: double quotes
    removed, then trimmed and upper-cased."""
    return normalize_key(F.replace(_c(col), F.lit('"'), F.lit("")))


def food_key(col: "str | Column") -> Column:
    """Food name of a nutrition entry ``"food, qualifier"``: the text up to and
    including the first comma with commas removed, trimmed and upper-cased.

    A name without a comma yields the empty key, because the company's
    nutrition report takes ``substring(name, 1, position of ',')`` and that
    position is 0 when there is no comma.
    """
    name = _c(col)
    head = F.substring(name, F.lit(1), F.instr(name, ","))
    return normalize_key(F.replace(head, F.lit(","), F.lit("")))


def food_qualifier(col: "str | Column") -> Column:
    """Text after the first comma, trimmed; null when there is no comma."""
    name = _c(col)
    pos = F.instr(name, ",")
    return F.when(pos > 0, F.trim(F.substring(name, pos + 1, F.length(name))))


def parse_grams(col: "str | Column") -> Column:
    """Numeric grams of a text like ``'2.5g'``; null when the text is not a
    number followed by ``g`` (or is null)."""
    text = F.trim(_c(col))
    number = F.regexp_extract(text, r"^([+-]?(\d+(\.\d*)?|\.\d+))g$", 1)
    return F.when(number != "", number.cast("double"))

