"""Column expressions shared by every analysis."""
from trip_analytics.functions.numbers import as_double, as_int, code_text, null_markers_to_null
from trip_analytics.functions.payment import PAYMENT_LABELS, VOIDED_LABEL, payment_label
from trip_analytics.functions.time import (
    duration_seconds,
    hour_of_day,
    to_timestamp_ntz,
    to_whole_second,
    trip_date,
    weekday_name,
    weekday_number,
)

__all__ = [
    "PAYMENT_LABELS",
    "VOIDED_LABEL",
    "as_double",
    "as_int",
    "code_text",
    "duration_seconds",
    "hour_of_day",
    "null_markers_to_null",
    "payment_label",
    "to_timestamp_ntz",
    "to_whole_second",
    "trip_date",
    "weekday_name",
    "weekday_number",
]
