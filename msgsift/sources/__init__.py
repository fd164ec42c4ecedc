"""Readers and writers for tables, uploaded CSV files, metrics histories and run artifacts."""
