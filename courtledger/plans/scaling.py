"""Scaling of season totals to per-game, per-minute and per-possession rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTALS, PER_GAME = "Totals", "PerGame"
SCALED_STATS = ("pts", "reb", "ast", "tov")

# Maps each mode except Totals to its (denominator column, unit size).
_MODE_UNITS = {
    PER_GAME: ("gp", 1),
    "PerMinute": ("min_played", 1),
    "Per36": ("min_played", 36),
    "Per100Possessions": ("possessions", 100),
}
PER_MODES = (TOTALS, *_MODE_UNITS)


def _divisor(totals: DataFrame, mode: str) -> Column:
    valid_modes = [
        TOTALS,
        *(
            name
            for name, (column, _) in _MODE_UNITS.items()
            if column in totals.columns
        ),
    ]
    if mode not in valid_modes:
        raise ValueError(
            f"{mode!r} is none of the modes of this table; choose from {valid_modes}."
        )
    return (
        F.lit(1.0)
        if mode == TOTALS
        else F.col(_MODE_UNITS[mode][0]) / _MODE_UNITS[mode][1]
    )


def scale_to_mode(
    totals: DataFrame, stats: Sequence[str], mode: str = PER_GAME
) -> DataFrame:
    """Scale ``stats`` to ``mode`` using the ``gp``, ``min_played`` or ``possessions`` column."""
    divisor = _divisor(totals, mode)
    return totals.withColumns({stat: F.try_divide(stat, divisor) for stat in stats})


def scale_to_modes(
    totals: DataFrame,
    key_cols: Sequence[str],
    stats: Sequence[str],
    modes: Sequence[str],
) -> DataFrame:
    """Scale ``stats`` as in :func:`scale_to_mode`, with one row per key and ``per_mode``."""
    divisors = F.array(*(_divisor(totals, mode) for mode in modes))
    divisor_by_mode = F.map_from_arrays(F.lit(list(modes)), divisors)
    return totals.select(
        "*", F.explode(divisor_by_mode).alias("per_mode", "divisor")
    ).select(
        *key_cols,
        "per_mode",
        *(F.try_divide(stat, "divisor").alias(stat) for stat in stats),
    )
