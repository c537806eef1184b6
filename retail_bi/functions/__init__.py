"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from retail_bi.functions.calendar import days_between, month_abbr, order_month, order_year
from retail_bi.functions.money import as_money, as_total, exact_mean, exact_sum, exact_total, safe_ratio

__all__ = [
    "as_money",
    "as_total",
    "days_between",
    "exact_mean",
    "exact_sum",
    "exact_total",
    "month_abbr",
    "order_month",
    "order_year",
    "safe_ratio",
]
