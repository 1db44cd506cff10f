"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none runs Python per row.
"""

from tabforge.functions.datetime import (
    calendar_columns,
    day_of_year_noleap,
    parse_wallclock,
)
from tabforge.functions.labels import (
    binary_label,
    class_code,
    severity_class,
)
from tabforge.functions.text import (
    contains_flag,
    keyword_flag,
    leading_int,
    night_flag,
    recode_values,
    trim_to_null,
)
from tabforge.functions.numeric import bool_to_double, nan_to_null

__all__ = [
    "binary_label",
    "bool_to_double",
    "calendar_columns",
    "class_code",
    "contains_flag",
    "day_of_year_noleap",
    "keyword_flag",
    "leading_int",
    "nan_to_null",
    "night_flag",
    "parse_wallclock",
    "recode_values",
    "severity_class",
    "trim_to_null",
]
