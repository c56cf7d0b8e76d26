"""Scans and sinks: staged Parquet, receipt indexes, tar archives, XML documents and JDBC."""
