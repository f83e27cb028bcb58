"""Readers and writers for delimited files, Parquet tables and versioned folders."""
