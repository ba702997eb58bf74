"""Adjustments to reported data: missing population, ill-defined causes and ages, overlaps and regional undercounts."""
