"""Constants and column expressions for box scores and schedules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import ratio_of_sums
from courtledger.functions.text import matches

REGULAR_SEASON = "Regular Season"

# The game id prefix identifies the season type.
SEASON_TYPES = {
    "Pre Season": "001",
    REGULAR_SEASON: "002",
    "All Star": "003",
    "Playoffs": "004",
}

# Maps each shooting percentage to its (made, attempted) columns.
PERCENTAGES = {
    "fg_pct": ("fgm", "fga"),
    "fg3_pct": ("fg3m", "fg3a"),
    "ft_pct": ("ftm", "fta"),
}

# Stats used to estimate possessions.
POSSESSION_STATS = ("fga", "fta", "oreb", "tov")

PLAYERS_ON_COURT = 5
GAME_MINUTES = 48

# Percentage of free throw attempts that end a possession.
FREE_THROW_TRIPS_PER_100 = 44

# Inclusive date range (MM-DD) of the season segment after the All-Star break.
POST_ALL_STAR = ("02-16", "07-31")


def season_type() -> Column:
    """Derive the season type from ``game_id``; null if the prefix is unknown."""
    cases = [F.when(in_season_type(name), name) for name in SEASON_TYPES]
    return F.coalesce(*cases)


def in_season_type(name: str | None) -> Column:
    """Return whether ``game_id`` belongs to a season type; ``None`` matches every game."""
    if name is None:
        return F.lit(True)
    if name not in SEASON_TYPES:
        raise ValueError(
            f"Unknown season type {name!r}; choose from {list(SEASON_TYPES)}."
        )
    return F.col("game_id").startswith(SEASON_TYPES[name])


def clock_seconds(name: str) -> Column:
    """Parse a ``minutes:seconds`` clock into seconds; null if it is malformed."""
    minutes = F.substring_index(name, ":", 1).try_cast("int")
    seconds = F.substring_index(name, ":", -1).try_cast("int")
    return F.when(matches(F.col(name), r"\d{1,3}:\d\d"), minutes * 60 + seconds)


def is_starter() -> Column:
    """Return whether a box score row has a starting position."""
    return F.coalesce(F.col("start_position") != "", F.lit(False))


def location() -> Column:
    """Derive ``Home`` or ``Road`` from ``matchup``; null if the format is unknown."""
    matchup = F.col("matchup")
    return F.when(matchup.contains(" vs. "), "Home").when(
        matchup.contains(" @ "), "Road"
    )


def season_segment() -> Column:
    """Classify ``game_date`` as ``Pre`` or ``Post`` All-Star break."""
    month_and_day = F.right(F.col("game_date").cast("string"), F.lit(5))
    return F.when(month_and_day.between(*POST_ALL_STAR), "Post").otherwise("Pre")


def won() -> Column:
    """Return whether ``wl`` records a win; never null."""
    return F.col("wl").eqNullSafe("W")


def is_loss() -> Column:
    """Return whether ``wl`` records a loss; never null."""
    return F.col("wl").eqNullSafe("L")


def win_loss_aggregates() -> list[Column]:
    """Return the ``gp``, ``w`` and ``l`` aggregates. Undecided games count in ``gp`` only."""
    return [
        F.count("*").alias("gp"),
        F.count_if(won()).alias("w"),
        F.count_if(is_loss()).alias("l"),
    ]


def win_pct() -> Column:
    """Compute the win percentage over decided games; null if there are none."""
    return F.try_divide("w", F.col("w") + F.col("l")).alias("w_pct")


def percentage(name: str) -> Column:
    """Aggregate a shooting percentage from summed makes and attempts, not as a mean of means."""
    return ratio_of_sums(*PERCENTAGES[name]).alias(name)


def shots_x100() -> Column:
    """Return field goal attempts plus free throw trips, scaled by 100 to keep sums exact."""
    fga = F.col("fga").cast("bigint")
    fta = F.col("fta").cast("bigint")
    return 100 * fga + FREE_THROW_TRIPS_PER_100 * fta


def plays_x100() -> Column:
    """Return shots plus turnovers, scaled by 100."""
    return shots_x100() + 100 * F.col("tov").cast("bigint")


def possessions_x100() -> Column:
    """Estimate possessions from the box score as plays minus offensive rebounds, scaled by 100."""
    return plays_x100() - 100 * F.col("oreb").cast("bigint")


def pace(possessions: Column, player_minutes: Column) -> Column:
    """Compute possessions per regulation game, given a team's total player minutes."""
    return F.try_divide(PLAYERS_ON_COURT * GAME_MINUTES * possessions, player_minutes)


def effective_fg_pct() -> Column:
    """Compute effective field goal percentage, which weights made three-pointers by 1.5."""
    return F.try_divide(F.col("fgm") + 0.5 * F.col("fg3m"), "fga")


def true_shooting_pct() -> Column:
    """Compute true shooting percentage: ``pts / (2 * shots)``, including free throw trips."""
    return F.try_divide(50.0 * F.col("pts"), shots_x100())
