"""Column expressions shared by the operators."""

from geotwin.functions.expressions import (
    CALENDAR_START,
    calendar_week,
    clean_text,
    round_score,
    safe_ratio,
    strict_least,
    strict_sum,
    syntactic_name,
)

__all__ = [
    "CALENDAR_START",
    "calendar_week",
    "clean_text",
    "round_score",
    "safe_ratio",
    "strict_least",
    "strict_sum",
    "syntactic_name",
]
