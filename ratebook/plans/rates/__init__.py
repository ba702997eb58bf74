"""Demographic measures: crude and standardised rates, comparisons, and measures of age at death."""
