"""Type flattened totals for the target and set aside rows that cannot be typed.

Per amount, one regular-expression test checks the text's shape (optional minus, ASCII digits,
optional dot and digits, surrounding white space allowed, or white space only) and one
conversion to ``decimal(16,2)`` runs only on well-shaped text; Spark's conversion ignores
surrounding white space and rounds half away from zero. The validity of the row is derived
from those two values in a second projection. Because each value is used several times, the
optimizer keeps the projections apart instead of repeating the work in every use, and the
generated code stays small enough for whole-stage code generation with 24 amounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.fieldmap import AMOUNT_COLUMNS, KEY_COLUMN, MONEY
from fiscalflow.functions.money import AMOUNT_OR_BLANK, OVERFLOW_MIN_LENGTH
from fiscalflow.session import spread

OK = "_typable"


def _shape(c: str) -> str:
    return f"_shape_{c}"


def _money(c: str) -> str:
    return f"_money_{c}"


def with_typing(flat: DataFrame, columns=AMOUNT_COLUMNS, require_key: bool = True) -> DataFrame:
    """``flat`` plus each amount as money (``_money_<col>``) and the row's validity (``_typable``).

    A row is typable when its key is present and every amount is absent, empty, or valid money.
    A well-shaped amount whose conversion is null is either blank or too large; only text of at
    least 15 characters can be too large, so the digit test runs only on such rare text.
    """
    flat = spread(flat)
    shaped = flat.select("*", *[F.col(c).rlike(AMOUNT_OR_BLANK).alias(_shape(c)) for c in columns])
    converted = shaped.select(
        *flat.columns,
        *[F.col(_shape(c)) for c in columns],
        *[F.when(F.col(_shape(c)), F.col(c).try_cast(MONEY)).alias(_money(c)) for c in columns],
    )

    def bad(c: str):
        overflow = (
            F.col(_money(c)).isNull()
            & (F.length(F.col(c)) >= OVERFLOW_MIN_LENGTH)
            & F.col(c).rlike("[0-9]")
        )
        return F.col(c).isNotNull() & (~F.col(_shape(c)) | overflow)

    ok = ~reduce(lambda a, b: a | b, [bad(c) for c in columns])
    if require_key:
        ok = F.col(KEY_COLUMN).isNotNull() & ok
    return converted.select(*flat.columns, *[_money(c) for c in columns], ok.alias(OK))


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true.

    Written as a generator (each row yields one copy when the flag is true, none otherwise)
    rather than a filter, so the optimizer cannot substitute the flag's defining expressions
    into a pushed-down predicate: the typing work stays after the spread and is done once.
    """
    copies = F.explode(F.array_repeat(F.lit(0), F.coalesce(F.col(flag), F.lit(False)).cast("int")))
    return df.select("*", copies.alias("_copy")).drop("_copy")


def conform(flat: DataFrame) -> DataFrame:
    """Rows of ``flat`` with a key and 24 valid amounts, amounts converted to ``decimal(16,2)``.

    Other columns of ``flat`` pass through unchanged, in place.
    """
    typed = keep_where(with_typing(flat), OK)
    return typed.select(
        *[F.col(_money(c)).alias(c) if c in AMOUNT_COLUMNS else F.col(c) for c in flat.columns]
    )


def conform_and_quarantine(flat: DataFrame, quarantine_path: str,
                           mode: str = "append") -> DataFrame:
    """:func:`conform`, with the rows it leaves out appended to ``quarantine_path``.

    The typing runs once: its result is written to the work folder, and both the quarantine
    and the returned rows are read from that copy.
    """
    from fiscalflow.session import materialize

    checked = materialize(with_typing(flat), "typed")
    checked.where(~F.col(OK)).select(*flat.columns).write.mode(mode).parquet(quarantine_path)
    return checked.where(F.col(OK)).select(
        *[F.col(_money(c)).alias(c) if c in AMOUNT_COLUMNS else F.col(c) for c in flat.columns]
    )


def quarantine(flat: DataFrame) -> DataFrame:
    """Rows of ``flat`` that :func:`conform` leaves out, as they were."""
    typed = with_typing(flat).withColumn("_bad", ~F.col(OK))
    return keep_where(typed, "_bad").select(*flat.columns)


def amount_failures(flat: DataFrame) -> DataFrame:
    """One row per (row, amount column) whose text cannot become money.

    The 24 amounts are unpivoted with ``stack`` inside the same stage and tested with the same
    rule, so only failing cells leave the scan's stage.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in AMOUNT_COLUMNS)
    cells = spread(flat).select(
        F.col(KEY_COLUMN),
        F.expr(f"stack({len(AMOUNT_COLUMNS)}, {pairs}) AS (`column`, raw)"),
    )
    checked = with_typing(cells, columns=("raw",), require_key=False).withColumn("_bad", ~F.col(OK))
    return keep_where(checked, "_bad").select(KEY_COLUMN, "column", "raw")
