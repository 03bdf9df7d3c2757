"""Player season and career stats, game logs and tracking data."""
