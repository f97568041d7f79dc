"""Column-to-column functions: report bands, motion measures, dates and number formatting.

Every function returns a built-in Spark expression, so it stays inside whole-stage code generation.
"""
from cabsafe.functions.dates import age_calendar_years, age_elapsed_years, car_age, parse_date
from cabsafe.functions.formatting import (
    coalesce_default,
    format_fixed,
    percent_ratio,
    round_half_away,
    stringify,
)
from cabsafe.functions.measures import (
    clamp,
    elapsed_hours,
    gyro_deviation,
    nan_to_null,
    net_acceleration,
    speed_to_kmh,
    vector_magnitude,
)

__all__ = [
    "age_calendar_years",
    "age_elapsed_years",
    "car_age",
    "clamp",
    "coalesce_default",
    "elapsed_hours",
    "format_fixed",
    "gyro_deviation",
    "nan_to_null",
    "net_acceleration",
    "parse_date",
    "percent_ratio",
    "round_half_away",
    "speed_to_kmh",
    "stringify",
    "vector_magnitude",
]
