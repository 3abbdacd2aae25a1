"""Readers for Parquet tables, yearly text files and lookup files."""
