"""Readers and writers for Parquet tables, delimited files and the warehouse folder."""
