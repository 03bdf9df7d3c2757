"""Game ID extraction from each league season's schedule response."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.json_values import (
    entries,
    integer_digits,
    get_field,
    string_value,
)
from courtledger.operators.envelope import parse_result_sets, with_body_document
from courtledger.operators.rows import with_non_inlined_column
from courtledger.plans.payloads.pulls import (
    GAME_FINDER,
    LEAGUE_SEASON_KEY,
    get_current_responses,
)

GAME_ID_HEADER = "GAME_ID"


def with_game_ids(documents: DataFrame) -> DataFrame:
    """Add ``game_ids``, an array with one ID per schedule row in ``document`` (null if missing).

    This is more lenient than loading: IDs come from the first result set with a ``GAME_ID``
    header, even if the response is otherwise invalid.
    """
    result_sets = parse_result_sets(get_field(F.col("document"), "resultSets"))
    sets_with_ids = F.filter(
        result_sets, lambda entry: F.array_contains(entry["headers"], GAME_ID_HEADER)
    )
    id_index = (F.array_position("listing.headers", GAME_ID_HEADER) - 1).cast("int")
    cells = F.transform("listing.rows", lambda row: F.get(entries(row), id_index))

    def parse_id(cell: Column) -> Column:
        return F.coalesce(string_value(cell), integer_digits(cell))

    listings = with_non_inlined_column(documents, "listing", F.get(sets_with_ids, 0))
    return with_non_inlined_column(listings, "game_ids", F.transform(cells, parse_id))


def listed_games(payloads: DataFrame) -> DataFrame:
    """Return the games in each league season's latest schedule, numbered by first occurrence."""
    first_seen = (
        with_game_ids(
            with_body_document(get_current_responses(payloads, GAME_FINDER, subject=""))
        )
        .select(
            *LEAGUE_SEASON_KEY, F.posexplode("game_ids").alias("row_pos", "game_id")
        )
        .filter(F.col("game_id").isNotNull())
        .groupBy(*LEAGUE_SEASON_KEY, "game_id")
        .agg(F.min("row_pos").alias("first_row"))
    )
    # Window partitions are small: each holds the games of one response, which fit in a single row.
    game_pos = F.row_number().over(
        Window.partitionBy(*LEAGUE_SEASON_KEY).orderBy("first_row")
    )
    return first_seen.select(
        *LEAGUE_SEASON_KEY, "game_id", game_pos.alias("game_pos"), "first_row"
    )
