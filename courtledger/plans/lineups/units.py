"""The provider's season totals per five-man lineup. A lineup may appear under several ID variants."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import finite_or_null, total
from courtledger.functions.basketball import (
    GAME_MINUTES,
    PLAYERS_ON_COURT,
    POSSESSION_STATS,
    percentage,
    possessions_x100,
)
from courtledger.functions.lineup_ids import format_group_id, parse_player_ids
from courtledger.operators.ridge import fit_sparse_ridge
from courtledger.operators.rows import (
    join_summary,
    top_n_per_group,
    with_non_inlined_column,
)
from courtledger.operators.running import with_running_aggregates
from courtledger.plans.players.lines import PLAYER_SEASON_KEY, ROSTER_KEY, roster
from courtledger.plans.scaling import PER_MODES, SCALED_STATS, scale_to_modes
from courtledger.plans.teams.games import TEAM_SEASON_KEY
from courtledger.session import checkpoint

# Ridge penalty, equivalent to adding this many zero-impact minutes for each player.
IMPACT_PENALTY = 200.0
IMPACT_TOLERANCE = 0.01


def parse_lineups(lineups: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate lineup rows and parse ``group_id`` into ``members``, keeping ``columns``."""
    deduplicated = with_running_aggregates(
        lineups.select(*TEAM_SEASON_KEY, "group_id", *columns),
        TEAM_SEASON_KEY,
        ["group_id"],
    )
    return with_non_inlined_column(
        deduplicated, "members", parse_player_ids("group_id")
    )


def full_units(lineups: DataFrame, *columns: str) -> DataFrame:
    """Return five-man lineup rows with ``min_played`` (null if not finite) and ``columns``."""
    parsed = parse_lineups(
        lineups, finite_or_null("min_played").alias("min_played"), *columns
    )
    return parsed.filter(F.array_size("members") == PLAYERS_ON_COURT)


def per_48(points: Column | str, minutes: Column | str) -> Column:
    """Scale points to 48 minutes; return null if minutes are zero or null."""
    return GAME_MINUTES * F.try_divide(points, minutes)


def members(lineups: DataFrame, players: DataFrame) -> DataFrame:
    """Explode each lineup row into one row per player, with their roster name and position."""
    player_cols = ("player_name", "player_position")
    return (
        parse_lineups(lineups, "min_played", "plus_minus")
        .withColumn("n_members", F.array_size("members"))
        .select("*", F.posexplode("members").alias("place", "player_id"))
        .join(
            roster(players, *player_cols, F.lit(True).alias("on_roster")),
            ROSTER_KEY,
            "left",
        )
        .fillna({"on_roster": False})
        .select(
            *TEAM_SEASON_KEY,
            "group_id",
            "player_id",
            (F.col("place") + 1).alias("member_no"),
            "n_members",
            *player_cols,
            "on_roster",
            "min_played",
            "plus_minus",
        )
    )


def groups(lineups: DataFrame, sizes: Sequence[int] = (2, 3, 4, 5)) -> DataFrame:
    """Aggregate five-man lineup stats for every player combination of the given sizes.

    A lineup has at most 31 combinations, so the cost is linear in the input size.
    """
    if not sizes or not set(sizes) <= set(range(1, PLAYERS_ON_COURT + 1)):
        raise ValueError(
            f"Groups have 1 to {PLAYERS_ON_COURT} players, not {list(sizes)}."
        )
    sum_cols = ("min_played", "pts", "reb", "ast", "plus_minus")
    player_ids = [F.get("members", i) for i in range(PLAYERS_ON_COURT)]
    subsets = F.array(
        *(
            F.array(*subset)
            for size in set(sizes)
            for subset in combinations(player_ids, size)
        )
    )
    return (
        full_units(lineups, *sum_cols[1:], "fgm", "fga")
        .withColumn("players", F.explode(subsets))
        .groupBy(*TEAM_SEASON_KEY, "players")
        .agg(
            format_group_id(F.col("players")),
            F.array_size("players").alias("group_quantity"),
            F.count("*").alias("n_units"),
            *(total(name).alias(name) for name in sum_cols),
            percentage("fg_pct"),
        )
        .drop("players")
    )


def merge_duplicate_lineups(lineups: DataFrame, *stats: str) -> DataFrame:
    """Sum each five-man lineup's stats across its ID variants, under the canonical ``group_id``."""
    return (
        full_units(lineups, *stats)
        .groupBy(*TEAM_SEASON_KEY, format_group_id(F.col("members")))
        .agg(
            # Round so that floating-point summation order cannot affect thresholds or ties.
            F.round(total("min_played"), 6).alias("min_played"),
            *(total(stat).alias(stat) for stat in stats),
        )
    )


def get_top_lineups(
    lineups: DataFrame, top_n: int = 3, min_minutes: float = 20
) -> DataFrame:
    """Return the top lineups by plus-minus per team and season, breaking ties by fewest minutes."""
    qualified = merge_duplicate_lineups(lineups, "pts", "plus_minus").filter(
        F.col("min_played") >= min_minutes
    )
    order_by = [F.desc("plus_minus"), "min_played", "group_id"]
    return top_n_per_group(qualified, TEAM_SEASON_KEY, order_by, top_n).select(
        *TEAM_SEASON_KEY,
        "place",
        "group_id",
        "min_played",
        "pts",
        "plus_minus",
        per_48("plus_minus", "min_played").alias("plus_minus_per_48"),
    )


def scale_lineup_stats(
    lineups: DataFrame, modes: Sequence[str] = PER_MODES
) -> DataFrame:
    """Scale each five-man lineup's season stats to the given ``modes``, one row per ``per_mode``."""
    totals = merge_duplicate_lineups(
        lineups, *dict.fromkeys(["gp", *SCALED_STATS, *POSSESSION_STATS])
    )
    totals = totals.withColumn(
        "possessions", F.when(possessions_x100() > 0, possessions_x100() / 100)
    )
    return scale_to_modes(totals, [*TEAM_SEASON_KEY, "group_id"], SCALED_STATS, modes)


def compute_ratings(lineups: DataFrame) -> DataFrame:
    """Compute points scored and allowed per 100 possessions for each five-man lineup.

    Only rows with no null input stats contribute to the ratings. Lineups with no possessions in
    those rows are kept with null ratings.
    """
    input_cols = ("pts", "plus_minus", *POSSESSION_STATS)
    is_complete = ~F.exists(F.array(*input_cols), F.isnull)
    points, margin = F.col("pts"), F.col("plus_minus")
    possessions_in_hundreds = F.when(
        possessions_x100() > 0, possessions_x100() / 10_000
    )
    return (
        full_units(lineups, *input_cols)
        .groupBy(*TEAM_SEASON_KEY, format_group_id(F.col("members")))
        .agg(
            total("min_played").alias("min_played"),
            *(
                F.sum(F.when(is_complete, F.col(name))).alias(name)
                for name in input_cols
            ),
        )
        .select(
            *TEAM_SEASON_KEY,
            "group_id",
            "min_played",
            (possessions_x100() / 100).alias("possessions"),
            (points / possessions_in_hundreds).alias("off_rating"),
            ((points - margin) / possessions_in_hundreds).alias("def_rating"),
            (margin / possessions_in_hundreds).alias("net_rating"),
        )
    )


def compute_on_off_splits(lineups: DataFrame) -> DataFrame:
    """Compute team minutes and plus-minus with each player on and off the court."""
    valid_lineups = full_units(lineups, "plus_minus").filter(F.col("min_played") > 0)

    def build_totals_struct(alias: str) -> Column:
        sum_exprs = (total(stat).alias(stat) for stat in ("min_played", "plus_minus"))
        return F.struct(F.count("*").alias("n_units"), *sum_exprs).alias(alias)

    def get_off_court_total(stat: str) -> Column:
        has_off_court_time = F.col("club.n_units") > F.col("on.n_units")
        return F.when(
            has_off_court_time, F.col("club")[stat] - F.col("on")[stat]
        ).otherwise(0)

    return (
        valid_lineups.withColumn("player_id", F.explode("members"))
        .groupBy(*TEAM_SEASON_KEY, "player_id")
        .agg(build_totals_struct("on"))
        .transform(
            join_summary,
            valid_lineups.groupBy(*TEAM_SEASON_KEY).agg(build_totals_struct("club")),
            TEAM_SEASON_KEY,
        )
        .select(
            *TEAM_SEASON_KEY,
            "player_id",
            F.col("on.min_played").alias("on_minutes"),
            F.col("on.plus_minus").alias("on_plus_minus"),
            per_48("on.plus_minus", "on.min_played").alias("on_per_48"),
            get_off_court_total("min_played").alias("off_minutes"),
            get_off_court_total("plus_minus").alias("off_plus_minus"),
            per_48(
                get_off_court_total("plus_minus"), get_off_court_total("min_played")
            ).alias("off_per_48"),
        )
    )


def compute_adjusted_plus_minus(
    lineups: DataFrame,
    penalty: float = IMPACT_PENALTY,
    tolerance: float = IMPACT_TOLERANCE,
) -> DataFrame:
    """Estimate each player's impact per 48 minutes, controlling for teammates.

    Fits a minutes-weighted ridge regression of lineup plus-minus per 48 minutes on player
    indicator variables.
    """
    is_valid = (F.col("min_played") > 0) & F.col("plus_minus").isNotNull()
    valid_lineups = checkpoint(
        full_units(lineups, "plus_minus").filter(is_valid).drop("group_id")
    )
    observations = valid_lineups.select(
        F.col("season").alias("problem"),
        F.col("team_id").alias("cluster"),
        F.map_from_arrays("members", F.lit([1.0] * PLAYERS_ON_COURT)).alias("terms"),
        F.col("min_played").alias("weight"),
        per_48("plus_minus", "min_played").alias("target"),
    )
    impacts = fit_sparse_ridge(observations, penalty, tolerance).toDF(
        *PLAYER_SEASON_KEY, "impact"
    )
    return (
        valid_lineups.withColumn("player_id", F.explode("members"))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.count("*").alias("n_units"), F.sum("min_played").alias("min_played"))
        .join(impacts, PLAYER_SEASON_KEY)
    )
