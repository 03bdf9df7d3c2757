"""Completeness and consistency checks for the published tables."""
