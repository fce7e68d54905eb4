"""Column expressions shared by the reports (all JVM-side, codegen friendly)."""

from tillroll.functions.lines import (
    HOME_COUNTRY,
    LINE_COLUMNS,
    RETURN_PREFIX,
    is_return,
    is_sale,
    line_revenue,
    year_month_label,
)
from tillroll.functions.money import mean_half_up, pct_half_up, round_money

__all__ = [
    "HOME_COUNTRY",
    "LINE_COLUMNS",
    "RETURN_PREFIX",
    "is_return",
    "is_sale",
    "line_revenue",
    "mean_half_up",
    "pct_half_up",
    "round_money",
    "year_month_label",
]
