"""Text helpers for run bounds, ledger error descriptions and time rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters swapped in ledger error messages so they can sit inside SQL string literals:
# apostrophe U+0027 -> acute accent U+00B4, double quote U+0022 -> diaeresis U+00A8.
QUOTE_FROM = "'\""
QUOTE_TO = "´¨"


def is_key_bound(bound: Column) -> Column:
    """True when a run bound is an invoice key: non-empty and ASCII digits 0-9 only.

    Null gives false. Signs, dots, dates, white space and non-ASCII digits are not keys.
    """
    return F.coalesce(bound.rlike(r"\A[0-9]+\z"), F.lit(False))


def error_text(log_name: Column, message: Column) -> Column:
    """``<log name> - <message>`` with quotes in the message swapped for look-alikes."""
    return F.concat(log_name, F.lit(" - "), F.translate(message, QUOTE_FROM, QUOTE_TO))


def timestamp_text(ts: Column) -> Column:
    """Render a timestamp as ``YYYY-MM-DD hh:mm:ss[.f]``, trailing fraction zeros dropped.

    Reading the text back as ``timestamp_ntz`` gives the same value, microseconds included.
    """
    return ts.cast("string")


def month_text(ts: Column) -> Column:
    """``YYYY-MM`` of a timestamp; null stays null."""
    return F.date_format(ts, "yyyy-MM")
