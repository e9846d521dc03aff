"""Exact rounding of ratios, route labels and delay buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.config import CANCELLED, ROUTE_ARROW


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_units(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as an
    integer count of ``10**-places`` units (a long); NULL when ``den`` is 0 or NULL.

    Integer arithmetic only, so the result is exact whatever the size of the
    counts: ``floor((2*|num|*s + den) / (2*den))`` with ``s = 10**places``.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    scale = F.lit(10**places).cast("long")
    magnitude = F.call_function("div", F.abs(n) * 2 * scale + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed)


def ratio_rounded(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero on the exact ratio, as a double."""
    return rounded_units(num, den, places) / F.lit(float(10**places))


def route_label(origin: str | Column = "origin", dest: str | Column = "dest") -> Column:
    """``'<origin> → <dest>'``."""
    return F.concat(_col(origin), F.lit(ROUTE_ARROW), _col(dest))


def delay_bucket(
    status: str | Column = "status",
    delay: str | Column = "delay_min",
    on_time_limit: int = 15,
    long_delay: int = 60,
) -> Column:
    """First match wins: cancelled, early, on time, delayed, long delayed."""
    s, d = _col(status), _col(delay)
    return (
        F.when(s == F.lit(CANCELLED), F.lit("Cancelled"))
        .when(d < 0, F.lit("Early"))
        .when(d <= on_time_limit, F.lit(f"On time (<={on_time_limit}m)"))
        .when(d <= long_delay, F.lit(f"Delayed ({on_time_limit + 1}-{long_delay}m)"))
        .otherwise(F.lit(f"Delayed ({long_delay}m+)"))
    )
