"""Column expressions shared by the operators: text, money and dates."""

from ledgerlens.functions.dates import fiscal_year_label, month_start, parse_payment_date
from ledgerlens.functions.money import (amount_is_readable, millions, parse_amount,
                                        percent, round_half_up)
from ledgerlens.functions.text import fill_blank, normalize_name, trim_spaces

__all__ = [
    "amount_is_readable", "fill_blank", "fiscal_year_label", "millions", "month_start",
    "normalize_name", "parse_amount", "parse_payment_date", "percent", "round_half_up",
    "trim_spaces",
]
