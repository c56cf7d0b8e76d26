"""Jobs over named tables: each public function takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet table per name (``staged_invoices.parquet``,
``receipt_index.parquet``, ``tax_totals.parquet`` ...). Constants ending in ``_SQL`` state the
same result in plain SQL over views of those tables; the test suite runs them in DuckDB.
"""
