"""Lineup ids: player ids joined by hyphens, such as ``-3-7-12-20-31-``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a player id delimited by hyphens or by the start or end of the string.
PLAYER_ID_PATTERN = r"(?<![^-])\d{1,18}(?![^-])"


def parse_player_ids(group_id: Column | str) -> Column:
    """Extract the distinct valid player ids from a lineup id, in ascending order."""
    raw_ids = F.regexp_extract_all(group_id, F.lit(PLAYER_ID_PATTERN), 0)
    return F.sort_array(F.array_distinct(raw_ids.cast("array<bigint>")))


def format_group_id(ids: Column) -> Column:
    """Format sorted player ids as a canonical lineup id; an empty lineup becomes ``-``."""
    return F.concat_ws("-", F.lit(""), ids.cast("array<string>"), F.lit("")).alias(
        "group_id"
    )
