"""Compact dataset summaries: distinct counts, quantiles, heavy-hitter causes and an audit sample."""
