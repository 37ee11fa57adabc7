"""Column expressions shared by the jobs: text cleaning, parsing, time and rounding."""

from slicewise.functions.delivery import (
    distance_value,
    duration_value,
    is_cancelled,
    line_price,
    pickup_time_value,
)
from slicewise.functions.numeric import div_trunc, round_ratio_half_up, to_micros
from slicewise.functions.text import (
    blank_missing,
    distinct_id_list,
    has_change,
    id_list,
    is_missing,
    list_tokens,
)
from slicewise.functions.timeutil import at_micros, day_of, micros_of, minutes_between

__all__ = [
    "at_micros",
    "blank_missing",
    "day_of",
    "div_trunc",
    "distance_value",
    "distinct_id_list",
    "duration_value",
    "has_change",
    "id_list",
    "is_cancelled",
    "is_missing",
    "line_price",
    "list_tokens",
    "micros_of",
    "minutes_between",
    "pickup_time_value",
    "round_ratio_half_up",
    "to_micros",
]
