"""Batch processing of the corrections feed: merges, version history and incremental percentage refreshes."""
