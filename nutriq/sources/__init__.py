"""Readers and writers for export files, Parquet tables, saved models and relational databases."""
