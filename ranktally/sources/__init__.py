"""Readers and writers: Parquet poll tables, CSV exports, spreadsheet workbooks
and versioned, all-or-nothing named outputs."""
