"""Column expressions shared by the views, reports and features."""

from farebox.functions.calendar import (
    day_of_month,
    fractional_minutes,
    hour_of,
    month_of,
    month_end,
    quarter_label,
    season,
    sunday_week,
    trip_date,
    weekday_monday0,
    weekday_sunday1,
    whole_minutes,
    year_of,
)
from farebox.functions.codes import (
    AIRPORT_ZONES,
    airport_of,
    passenger_category,
    payment_method,
    rate_code_description,
)
from farebox.functions.money import (
    cents,
    exact_sum,
    int_div,
    round_half_away_ratio,
    rounded_mean,
    rounded_percentage,
)

__all__ = [
    "AIRPORT_ZONES",
    "airport_of",
    "cents",
    "day_of_month",
    "exact_sum",
    "int_div",
    "fractional_minutes",
    "hour_of",
    "month_end",
    "month_of",
    "passenger_category",
    "payment_method",
    "quarter_label",
    "rate_code_description",
    "round_half_away_ratio",
    "rounded_mean",
    "rounded_percentage",
    "season",
    "sunday_week",
    "trip_date",
    "weekday_monday0",
    "weekday_sunday1",
    "whole_minutes",
    "year_of",
]
