"""String expressions: recoding, substring and keyword flags, leading digits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact (case-sensitive) matches by their mapped value; others pass through."""
    col = _col(c)
    out = None
    for source, target in mapping.items():
        cond = col == F.lit(source)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return col if out is None else out.otherwise(col)


def contains_flag(c: Column | str, needle: str, dtype: str = "double") -> Column:
    """1 when the text contains ``needle`` ignoring case, else 0; null text gives 0."""
    hit = F.lower(_col(c)).contains(needle.lower())
    return F.coalesce(hit, F.lit(False)).cast(dtype)


def keyword_flag(c: Column | str, keywords: Iterable[str], dtype: str = "double") -> Column:
    """1 when the text contains any keyword ignoring case, else 0; null text gives 0."""
    lowered = F.lower(_col(c))
    hit = None
    for k in keywords:
        cond = lowered.contains(k.lower())
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(hit, F.lit(False)).cast(dtype)


def night_flag(c: Column | str) -> Column:
    """Integer 1 when a day/night column says night (any case), else 0; null gives 0."""
    return contains_flag(c, "night", dtype="int")


def leading_int(c: Column | str) -> Column:
    """Integer value of the leading run of digits 0-9; null without digits or beyond the int range."""
    digits = F.regexp_extract(_col(c), r"^[0-9]+", 0)
    return digits.try_cast("int")


# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def trim_to_null(c: Column | str) -> Column:
    """Trim leading and trailing white space; an empty result becomes null."""
    trimmed = F.btrim(_col(c), F.lit(WHITESPACE))
    return F.when(trimmed != "", trimmed)
