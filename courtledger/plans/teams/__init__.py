"""Team reports: season stats, game logs, splits, standings and ratings."""
