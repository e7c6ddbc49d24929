"""Structured Streaming jobs: live windowed counts, rankings, visitor stores, joins and keyed alerts."""
