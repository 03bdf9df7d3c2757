"""Game-level reports: schedule, scoreboard, box scores, play-by-play and clutch time."""
