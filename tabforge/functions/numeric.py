"""Numeric clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing: NaN becomes null, every other value is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def bool_to_double(c: Column | str) -> Column:
    """Boolean to 1.0 / 0.0; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")
