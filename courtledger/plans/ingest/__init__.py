"""Ingestion jobs that load landing zone responses into published tables."""
