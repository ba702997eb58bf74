"""Statistical models of national mortality rates.

Some models are fitted per time series. A series has one row per four-digit year, so it stays small at any data volume.
"""
