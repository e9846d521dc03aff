"""Column expressions: text cleaning, parsing and exact rounding.

All functions return ``pyspark.sql.Column`` built from Spark's own functions, so
they stay inside whole-stage code generation.
"""

from contrail.functions.text import (
    blank,
    normalize_code,
    parse_int_text,
    parse_timestamp,
    strip_spaces,
)
from contrail.functions.metrics import (
    delay_bucket,
    ratio_rounded,
    rounded_units,
    route_label,
)

__all__ = [
    "blank",
    "normalize_code",
    "parse_int_text",
    "parse_timestamp",
    "strip_spaces",
    "delay_bucket",
    "ratio_rounded",
    "rounded_units",
    "route_label",
]
