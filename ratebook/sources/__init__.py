"""Readers for job inputs: Parquet tables, CSV directories, ZIP archives and web pages."""
