"""String helpers for regex matching, names and identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GAME_ID_WIDTH = 10

INTEGER = r"-?\d+"
NUMBER = r"-?\d+(\.\d+)?([eE][-+]?\d+)?"

# Word boundary patterns for mixed-case names, applied in this order.
WORD_BOUNDARIES = (r"(.)([A-Z][a-z]+)", r"([a-z0-9])([A-Z])")


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A(?:{pattern})\z"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including line breaks, matches the pattern."""
    return text.rlike(_anchor_pattern(pattern))


def extract_group(text: Column, pattern: str, group: int) -> Column:
    """Extract a capture group if the text :func:`matches` the pattern; empty otherwise."""
    return F.regexp_extract(text, _anchor_pattern(pattern), group)


def whole_number(text: Column) -> Column:
    """Parse a string such as ``12``, ``12.0`` or ``1e2`` as BIGINT, without rounding."""
    decimal_value = text.try_cast("decimal(38, 18)")
    return F.when(matches(text, INTEGER), text.try_cast("bigint")).when(
        matches(text, NUMBER) & (decimal_value % 1 == 0),
        decimal_value.try_cast("bigint"),
    )


def to_snake_case(name: Column) -> Column:
    """Convert a name to snake case: ``GPSFeed2Info`` becomes ``gps_feed2_info``."""
    for boundary in WORD_BOUNDARIES:
        # With (?d), a line feed is the only character that a dot does not match.
        name = F.regexp_replace(name, f"(?d){boundary}", "$1_$2")
    return F.btrim(F.lower(name), F.lit("_"))


def pad_game_id(name: str = "game_id") -> Column:
    """Left-pad a game id to restore its leading zeros. Longer ids are never truncated."""
    width = F.greatest(F.length(name), F.lit(GAME_ID_WIDTH))
    return F.lpad(name, width, "0").alias(name)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
