"""Operators that turn a text corpus into training data for language models.

Each takes DataFrames and selects only the columns it needs, so extra input columns never cause name collisions.
"""
