"""Column expressions shared by the reports."""

from railgrid.functions.numeric import percent_half_up
from railgrid.functions.text import contains_any_ascii_ci, strip_spaces
from railgrid.functions.times import (
    clock_hour,
    is_valid_time,
    leading_int,
    parse_date,
    service_minutes,
)

__all__ = [
    "clock_hour",
    "contains_any_ascii_ci",
    "is_valid_time",
    "leading_int",
    "parse_date",
    "percent_half_up",
    "service_minutes",
    "strip_spaces",
]
