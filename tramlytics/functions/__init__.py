"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tramlytics.functions.columns import (
    add_months_twice,
    fold_text,
    full_years,
    hms_seconds,
    month_start,
    seconds_hms,
    utc_date,
)

__all__ = [
    "add_months_twice",
    "fold_text",
    "full_years",
    "hms_seconds",
    "month_start",
    "seconds_hms",
    "utc_date",
]
