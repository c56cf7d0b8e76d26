"""Exact money parsing for amounts that arrive as document text.

Amounts are never routed through floating point: text is validated against a plain decimal
pattern and converted straight to ``decimal(16,2)``. Spark's string-to-decimal conversion rounds
half away from zero (``1.005`` becomes ``1.01``, ``-1.005`` becomes ``-1.01``), and ``try_cast``
yields null when the rounded value needs more than 14 integer digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscalflow.fieldmap import MONEY

# Surrounding white space (Java regex \s) is not part of an amount.
_SURROUNDING_SPACE = r"^\s+|\s+$"
# An optional minus, ASCII digits, and optionally a dot followed by ASCII digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# The same shape with surrounding white space allowed, or white space only (an empty amount).
AMOUNT_OR_BLANK = r"^\s*(-?[0-9]+(\.[0-9]+)?)?\s*$"
# Shortest text that can exceed decimal(16,2) once rounded: 15 integer digits.
OVERFLOW_MIN_LENGTH = 15


def clean_amount(raw: Column) -> Column:
    """Amount text without surrounding white space; empty text becomes null."""
    trimmed = F.regexp_replace(raw, _SURROUNDING_SPACE, "")
    return F.when(trimmed != "", trimmed)


def to_money(raw: Column) -> Column:
    """``decimal(16,2)`` value of amount text, or null when absent, empty or invalid."""
    text = clean_amount(raw)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY))


def amount_is_valid(raw: Column) -> Column:
    """True when the text is absent, empty, or a well-formed amount that fits ``decimal(16,2)``."""
    text = clean_amount(raw)
    return text.isNull() | (text.rlike(AMOUNT_PATTERN) & text.try_cast(MONEY).isNotNull())
