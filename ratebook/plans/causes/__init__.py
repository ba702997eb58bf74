"""Cause-of-death analysis: hierarchy rollups, concordance across ICD revisions, and country cause profiles."""
