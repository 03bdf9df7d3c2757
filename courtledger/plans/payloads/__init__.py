"""Deduplication, validation and content extraction for landed API responses."""
