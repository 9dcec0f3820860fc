"""Column expressions shared by the operators."""

from hourfold.functions.exact import exact_decimal, mean, r2
from hourfold.functions.timestamps import parse_iso_minute, is_iso_minute, micros_between, ntz_literal
from hourfold.functions.compare import rows_equal_null_safe

__all__ = ["r2", "mean", "exact_decimal", "parse_iso_minute", "is_iso_minute", "micros_between",
           "rows_equal_null_safe", "ntz_literal"]
