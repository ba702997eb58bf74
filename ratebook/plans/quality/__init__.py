"""Data quality checks on the source data: malformed values, duplicates, inconsistent totals and gaps."""
