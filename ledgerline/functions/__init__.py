"""Column expressions shared by the queries."""
from ledgerline.functions.money import money, round_money, sum_or_zero

__all__ = [
    "money",
    "round_money",
    "sum_or_zero",
]
