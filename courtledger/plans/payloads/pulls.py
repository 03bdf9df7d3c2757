"""Selection of the current response for each pull.

A pull is a logical request to the stats API, identified by ``PULL_KEY``. It may be fetched many
times; the latest response supersedes earlier ones, even if an earlier one had better data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.envelope import is_http_ok
from courtledger.operators.rows import first_row

# Stats API endpoints.
GAME_FINDER = "leaguegamefinder"
BOX_SCORE = "boxscoretraditionalv2"
ADVANCED_BOX_SCORE = "boxscoreadvancedv2"
PLAY_BY_PLAY = "playbyplayv2"
TEAM_STATS = "leaguedashteamstats"
PLAYER_STATS = "leaguedashplayerstats"
PLAYER_TRACKING = "leaguedashptstats"
LINEUPS = "leaguedashlineups"

LEAGUE_SEASON_KEY = ["league_id", "season"]
PULL_KEY = [*LEAGUE_SEASON_KEY, "endpoint", "subject"]
ARRIVAL_ORDER = ["received_at", "payload_id"]


def get_latest_responses(responses: DataFrame, by: list[str]) -> DataFrame:
    """Return the most recently received response in each group."""
    return first_row(responses, by, [F.desc(name) for name in ARRIVAL_ORDER])


def get_current_responses(
    payloads: DataFrame, endpoint: str, subject: str | None = None
) -> DataFrame:
    """Return the latest response per pull for an endpoint, optionally filtered by subject."""
    responses = payloads.filter(F.col("endpoint") == endpoint)
    if subject is None:
        return get_latest_responses(responses, [*LEAGUE_SEASON_KEY, "subject"])
    return get_latest_responses(
        responses.filter(F.col("subject") == subject), LEAGUE_SEASON_KEY
    )


def get_successful_responses(payloads: DataFrame) -> DataFrame:
    """Return HTTP 200 responses, deduplicated by ``payload_id``."""
    return payloads.filter(is_http_ok()).dropDuplicates(["payload_id"])


def in_season(df: DataFrame, season: str | None) -> DataFrame:
    """Filter to ``season``, or return all rows if it is ``None``."""
    return df if season is None else df.filter(F.col("season") == season)
