"""Structured Streaming jobs that incrementally update result tables as files arrive.

Each job is a class that stores its checkpoint and tables in one folder. ``start`` consumes a stream and
``read`` returns the current result. Restarting with the same folder resumes without losing or duplicating
rows. No job sets a watermark, because corrections must be processed no matter how late they arrive.
"""
