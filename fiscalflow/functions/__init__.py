"""Scalar column functions, all built from Spark's own expressions so they stay in codegen."""

from fiscalflow.functions.money import amount_is_valid, clean_amount, to_money
from fiscalflow.functions.text import error_text, is_key_bound, month_text, timestamp_text

__all__ = [
    "amount_is_valid",
    "clean_amount",
    "is_key_bound",
    "month_text",
    "timestamp_text",
    "to_money",
]
