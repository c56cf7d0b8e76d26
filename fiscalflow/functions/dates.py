"""Date-time helpers for document times written with a UTC offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emission time as written in invoices: local date-time and its UTC offset.
EMISSION_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"


def emitted_utc(text: Column) -> Column:
    """``YYYY-MM-DDThh:mm:ss±hh:mm`` as UTC wall-clock ``timestamp_ntz``; null otherwise.

    The local part is read without any session zone and the written offset is subtracted,
    so the result does not depend on where the job runs.
    """
    local = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8)).try_cast(
        "timestamp_ntz"
    )
    sign = F.when(F.substring(text, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(text, 21, 2).try_cast("int")
    minutes = F.substring(text, 24, 2).try_cast("int")
    offset = F.make_dt_interval(F.lit(0), hours * sign, minutes * sign, F.lit(0))
    return F.when(text.rlike(EMISSION_PATTERN), local - offset)
