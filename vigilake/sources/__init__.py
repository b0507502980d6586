"""Readers for the extract tables and the Parquet lake."""
