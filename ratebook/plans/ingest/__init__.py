"""Ingestion: fetch download pages and archives, extract their files and load the records."""
