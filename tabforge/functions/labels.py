"""Label encodings of the classifier jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.presets import CLASS_CODES, NORMAL_CLASS, OTHER_CLASS_CODE, SEVERITY_CLASSES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_label(c: Column | str, negative: str = NORMAL_CLASS) -> Column:
    """0.0 when the class text equals ``negative`` exactly, else 1.0."""
    return F.when(_col(c) == F.lit(negative), F.lit(0.0)).otherwise(F.lit(1.0))


def severity_class(c: Column | str) -> Column:
    """Severity level to its class name; other values give their decimal text, null stays null."""
    col = _col(c)
    out = None
    for level, name in SEVERITY_CLASSES.items():
        cond = col == F.lit(level)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(col.cast("string"))


def class_code(c: Column | str) -> Column:
    """Severity class name to its numeric code; unknown names share the last code."""
    col = _col(c)
    out = None
    for name, code in CLASS_CODES.items():
        cond = col == F.lit(name)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(OTHER_CLASS_CODE))
