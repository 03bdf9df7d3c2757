"""The ingestion manifest: completion markers for pulls and games that are already loaded."""
