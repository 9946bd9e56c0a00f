"""Readers and writers for tables, semicolon-delimited CSV exports and published output directories."""
