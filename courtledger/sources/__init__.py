"""Readers and writers for input tables, landing directories, published tables and CSV exports."""
