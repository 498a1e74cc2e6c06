"""Column expressions shared by the operators."""

from tickframe.functions.columns import (
    clean_currency,
    nan_to_null,
    present,
    safe_div,
)
from tickframe.functions.metrics import error_metric_aggs, pearson_r_aggs

__all__ = [
    "clean_currency",
    "error_metric_aggs",
    "nan_to_null",
    "pearson_r_aggs",
    "present",
    "safe_div",
]
