"""Column-level functions: exact money arithmetic and batch field parsing."""

from orderlens.functions.money import exact_ratio, growth_percent, line_amount, money_sum, month_label

__all__ = ["exact_ratio", "growth_percent", "line_amount", "money_sum", "month_label"]
