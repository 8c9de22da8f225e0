"""Column expressions shared by the marts, reports and gates (all JVM built-ins)."""

from tessera.functions.scalars import (
    PAYMENT_LABELS,
    file_name_from_url,
    month_span,
    payment_label,
    require_finite,
    round_decimal,
    seconds_between,
    utc_date,
    utc_instant,
    utc_midnight,
    wall_clock,
)

__all__ = [
    "PAYMENT_LABELS",
    "file_name_from_url",
    "month_span",
    "payment_label",
    "require_finite",
    "round_decimal",
    "seconds_between",
    "utc_date",
    "utc_instant",
    "utc_midnight",
    "wall_clock",
]
