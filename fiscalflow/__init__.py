"""fiscalflow: incremental, re-runnable loading of nested e-invoice documents into typed tables.

The package is organised as:

* ``fieldmap``   - the field map that generates read schemas, projections and sink types;
* ``functions``  - scalar column functions (money, bounds, error text, time text);
* ``sources``    - scans and sinks (staged Parquet, receipt index, tar archives, XML, JDBC);
* ``operators``  - DataFrame operators (flatten, conform, enrich, scopes, replace, merge, ledger);
* ``plans``      - jobs over named tables, composed from the operators;
* ``streaming``  - Structured Streaming versions of staging and merging.
"""

__version__ = "0.1.0"
