"""Ingestion log analysis: parsed records, traces and run summaries."""
