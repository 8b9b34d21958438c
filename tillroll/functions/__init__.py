"""Column expressions shared by every operator: parsing, money, calendar and text keys."""

from tillroll.functions.calendar import iso_weekday, month_label, utc_day, utc_hour, utc_hour_start
from tillroll.functions.money import AMOUNT_TYPE, line_amount, money_sum, to_money
from tillroll.functions.parsing import parse_invoice_time, parse_price, parse_quantity

__all__ = [
    "AMOUNT_TYPE",
    "iso_weekday",
    "line_amount",
    "money_sum",
    "month_label",
    "parse_invoice_time",
    "parse_price",
    "parse_quantity",
    "to_money",
    "utc_day",
    "utc_hour",
    "utc_hour_start",
]
