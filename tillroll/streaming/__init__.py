"""Structured Streaming jobs over the watched directory and the live feed.

Like the batch analytics, they take enriched lines, so batch and streaming share the same cleaning logic.
"""
