"""SQL text shared by the SQL statements of job results (DuckDB dialect), built from the field map."""

from __future__ import annotations

from fiscalflow.fieldmap import AMOUNTS, AMOUNT_COLUMNS, TOTAL_PREFIX


def clean(expr: str) -> str:
    return f"NULLIF(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '')"


def money(expr: str) -> str:
    c = clean(expr)
    return (
        f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({c} AS DECIMAL(16,2)) END"
    )


def valid(expr: str) -> str:
    c = clean(expr)
    return (
        f"({c} IS NULL OR (regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') "
        f"AND TRY_CAST({c} AS DECIMAL(16,2)) IS NOT NULL))"
    )


# ID_NF3E and the 24 amounts as text, from staged_invoices.
FLAT_SELECT = ",\n  ".join(
    ["_NSU AS ID_NF3E"] + [f"{TOTAL_PREFIX}.{a.path} AS {a.column}" for a in AMOUNTS]
)
FLAT = f"(SELECT\n  {FLAT_SELECT}\nFROM staged_invoices)"
ALL_VALID = " AND ".join(["ID_NF3E IS NOT NULL"] + [valid(c) for c in AMOUNT_COLUMNS])
TYPED_AMOUNTS = ",\n  ".join(f"{money(c)} AS {c}" for c in AMOUNT_COLUMNS)
# Typed rows of the batch before the join: key and 24 decimal amounts.
TYPED = f"(SELECT ID_NF3E,\n  {TYPED_AMOUNTS}\nFROM {FLAT} f WHERE {ALL_VALID})"
AMOUNT_LIST = ", ".join(AMOUNT_COLUMNS)


def batch(as_of: str) -> str:
    """The joined, stamped batch in target column order."""
    return (
        f"(SELECT t.ID_NF3E, {', '.join('t.' + c for c in AMOUNT_COLUMNS)}, "
        f"TIMESTAMP '{as_of}' AS DAT_ULT_ALTERACAO, r.DAT_RECEBIMENTO_ES\n"
        f"FROM {TYPED} t JOIN receipt_index r ON t.ID_NF3E = r.COD_NSU)"
    )
