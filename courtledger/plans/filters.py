"""Filters that restrict a report by game, in-game situation or player.

Reports process all the rows they receive, so most filters are applied to their input.
"""

from dataclasses import dataclass, fields, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions import basketball
from courtledger.functions.basketball import REGULAR_SEASON, in_season_type
from courtledger.functions.events import QUARTERS
from courtledger.operators.rows import join_summary, top_n_per_group
from courtledger.plans.games.clutch import EITHER_WAY, Clutch, matches_lead_state
from courtledger.plans.players.lines import PLAYER_SEASON_KEY, ROSTER_KEY, roster
from courtledger.plans.teams.games import (
    GAME_ORDER,
    TEAM_GAME_KEY,
    TEAM_SEASON_KEY,
    paired_lines,
    team_lines,
)

# Non-key schedule columns used by the filters.
FILTER_COLUMNS = ("league_id", "season", "game_date", "matchup", "wl")

# Inclusive period range of each game segment.
GAME_SEGMENTS = {
    "First Half": (1, 2),
    "Second Half": (3, 4),
    "Overtime": (QUARTERS + 1, 2**31 - 1),
}


class _BaseFilter:
    """Base class for filter dataclasses. Fields that are None, empty or 0 are ignored."""

    def __post_init__(self):
        for field in fields(self):
            value = getattr(self, field.name)
            if value is not False and value in ("", "0", 0):
                object.__setattr__(self, field.name, None)


def _all_equal(*criteria: tuple[Column, object]) -> Column:
    condition = F.lit(True)
    for column, value in criteria:
        if value is not None:
            condition &= column == value
    return condition


@dataclass(frozen=True)
class GameFilter(_BaseFilter):
    """Filter criteria for a team's games. Fields that are None, empty or 0 are ignored."""

    season_type: str | None = REGULAR_SEASON
    season: str | None = None
    league_id: int | None = None
    game_id: str | None = None
    team_id: int | None = None
    date_from: date | None = None
    date_to: date | None = None
    month: int | None = None
    season_segment: str | None = None
    location: str | None = None
    outcome: str | None = None
    conference: str | None = None
    division: str | None = None
    opponent_id: int | None = None
    vs_conference: str | None = None
    vs_division: str | None = None
    within_division: bool | None = None
    last_n_games: int | None = None

    def on_ids(self) -> Column:
        """Return a predicate for the criteria that depend only on ``game_id``."""
        return in_season_type(self.season_type) & _all_equal(
            (F.col("game_id"), self.game_id)
        )

    def condition(self) -> Column:
        """Return the predicate on :func:`with_team_attributes` rows, excluding ``last_n_games``."""
        same_division = (F.col("club.league_id") == F.col("rival.league_id")) & (
            F.col("club.division") == F.col("rival.division")
        )
        condition = self.on_ids() & _all_equal(
            (F.col("season"), self.season),
            (F.col("league_id"), self.league_id),
            (F.col("team_id"), self.team_id),
            (F.month("game_date"), self.month),
            (basketball.season_segment(), self.season_segment),
            (basketball.location(), self.location),
            (F.col("wl"), self.outcome),
            (F.col("club.conference"), self.conference),
            (F.col("club.division"), self.division),
            (F.col("opponent.team_id"), self.opponent_id),
            (F.col("rival.conference"), self.vs_conference),
            (F.col("rival.division"), self.vs_division),
            (same_division, self.within_division),
        )
        if self.date_from:
            condition &= F.col("game_date") >= self.date_from
        if self.date_to:
            condition &= F.col("game_date") <= self.date_to
        return condition

    def games(
        self, team_games: DataFrame, teams: DataFrame, *columns: Column
    ) -> DataFrame:
        """Return ``game_id``, ``team_id`` and any extra ``columns`` for the matching games.

        ``last_n_games`` keeps each team's latest matching games per season.
        """
        opponent_criteria = (
            self.opponent_id,
            self.vs_conference,
            self.vs_division,
            self.within_division,
        )
        select_lines = (
            team_lines
            if all(value is None for value in opponent_criteria)
            else paired_lines
        )
        matching_df = with_team_attributes(
            select_lines(team_games, *FILTER_COLUMNS), teams
        ).filter(self.condition())
        if self.last_n_games:
            latest_first = [F.desc(name) for name in GAME_ORDER]
            matching_df = top_n_per_group(
                matching_df, TEAM_SEASON_KEY, latest_first, self.last_n_games
            )
        return matching_df.select(*TEAM_GAME_KEY, *columns)

    def restrict(
        self, df: DataFrame, team_games: DataFrame, teams: DataFrame
    ) -> DataFrame:
        """Filter ``df`` to the matching games.

        Events are kept for whole games, since score margins and lineups depend on all prior events.
        To count only the matching team's side, also pass :meth:`games` to the report. Season
        totals have no ``game_id``, so they can only be filtered by season and team.
        """
        df = df.filter(_all_equal((F.col("season"), self.season)))
        if "game_id" not in df.columns:
            if replace(self, season=None, team_id=None) != GameFilter():
                raise ValueError(
                    "Season totals have no games; build the table from the events."
                )
            return df.filter(_all_equal((F.col("team_id"), self.team_id)))
        df = df.filter(self.on_ids())
        if self == GameFilter(self.season_type, self.season, game_id=self.game_id):
            return df
        join_keys = [name for name in TEAM_GAME_KEY if name in df.columns]
        return df.join(self.games(team_games, teams), join_keys, "left_semi")


@dataclass(frozen=True)
class SituationFilter(_BaseFilter):
    """Filter criteria for a team's games and in-game situations. Empty fields are ignored."""

    games: GameFilter = GameFilter()
    period: int | None = None
    game_segment: str | None = None
    clutch: Clutch | None = None
    standing: str | None = None

    def holds_event(self) -> Column:
        """Return the event predicate. A clutch filter requires ``clock`` and ``margin_before``."""
        condition = _all_equal((F.col("period_no"), self.period))
        if self.game_segment:
            if self.game_segment not in GAME_SEGMENTS:
                raise ValueError(
                    f"Unknown game segment; choose from {list(GAME_SEGMENTS)}."
                )
            condition &= F.col("period_no").between(*GAME_SEGMENTS[self.game_segment])
        return condition & self.clutch.applies() if self.clutch else condition

    def holds_standing(self, location: Column, home_lead: Column) -> Column:
        """Return whether the team at ``location`` is in the requested lead state."""
        lead = F.when(location == "Home", home_lead).when(
            location == "Road", -home_lead
        )
        return matches_lead_state(lead, self.standing or EITHER_WAY)


def filter_by_playoff_round(
    df: DataFrame, playoff_games: DataFrame, round_number: int | None
) -> DataFrame:
    """Filter any table with a ``game_id`` to one playoff round; 0 or None keeps all rows."""
    round_games_df = playoff_games.filter(
        F.col("playoff_round") == round_number
    ).select("game_id")
    return df.join(round_games_df, "game_id", "left_semi") if round_number else df


def with_team_attributes(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add league, conference and division for the team (``club``) and any opponent (``rival``)."""
    attributes = F.struct("team_id", "league_id", "conference", "division")
    join_keys = {"club": "team_id"}
    if "opponent" in df.columns:
        join_keys["rival"] = "opponent.team_id"
    for side, team_id_col in join_keys.items():
        join_condition = F.col(team_id_col) == F.col(f"{side}.team_id")
        df = df.join(teams.select(attributes.alias(side)), join_condition, "left")
    return df


@dataclass(frozen=True)
class PlayerFilter(_BaseFilter):
    """Filter criteria for player box score rows. Fields that are None, empty or 0 are ignored."""

    player_id: int | None = None
    position: str | None = None
    starter: bool | None = None

    def restrict(self, box_scores: DataFrame, players: DataFrame) -> DataFrame:
        """Return the matching box score rows. Positions come from the team's roster."""
        if self.player_id is not None:
            box_scores = box_scores.filter(F.col("player_id") == self.player_id)
        if self.starter is not None:
            box_scores = box_scores.filter(basketball.is_starter() == self.starter)
        if self.position is None:
            return box_scores
        matching_players_df = players.filter(F.col("player_position") == self.position)
        return join_summary(
            box_scores, roster(matching_players_df), ROSTER_KEY, "left_semi"
        )


@dataclass(frozen=True)
class PlayerBioFilter(_BaseFilter):
    """Filter criteria for a player's bio in a season. Empty fields are ignored.

    Tuples are inclusive ranges. String matching ignores case and leading or trailing spaces.
    """

    height_inches: tuple[int, int] | None = None
    weight_lbs: tuple[int, int] | None = None
    experience: tuple[int, int] | None = None
    draft_pick: tuple[int, int] | None = None
    draft_year: int | None = None
    drafted: bool | None = None
    college: str | None = None
    country: str | None = None

    def restrict(self, df: DataFrame, player_bios: DataFrame) -> DataFrame:
        """Filter any table with ``player_id`` and ``season`` columns to the matching players."""
        if self == PlayerBioFilter():
            return df
        draft_year = F.col("draft_year")
        condition = _all_equal(
            (draft_year, self.draft_year), (draft_year.isNotNull(), self.drafted)
        )
        for name in ("height_inches", "weight_lbs", "experience", "draft_pick"):
            if bounds := getattr(self, name):
                condition &= F.col(name).between(*bounds)
        for name in ("college", "country"):
            if text := getattr(self, name):
                condition &= F.lower(F.trim(name)) == text.strip().lower()
        return df.join(player_bios.filter(condition), PLAYER_SEASON_KEY, "left_semi")
