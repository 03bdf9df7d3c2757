"""Metric names, labels and values in the Prometheus text exposition format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_NAME = r"[A-Za-z_][A-Za-z0-9_:]*"

# Escape sequences for label values. The backslash must come first to avoid double escaping.
ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"))


def normalize_labels(labels: Column | str) -> Column:
    """Deduplicate and sort labels so that equal label sets compare equal; never null.

    Pairs with a null name or value are dropped.
    """
    valid_pairs = F.filter(
        labels,
        lambda pair: pair["label_name"].isNotNull() & pair["label_value"].isNotNull(),
    )
    return F.coalesce(F.sort_array(F.array_distinct(valid_pairs)), F.array())


def label(name: str, value: Column | str) -> Column:
    """Build the name-value struct for one label."""
    return F.struct(F.lit(name).alias("label_name"), F.lit(value).alias("label_value"))


def with_label(labels: Column, name: str, value: Column) -> Column:
    """Add a label to a label set, keeping the set sorted."""
    return F.sort_array(F.concat(labels, F.array(label(name, value))))


def _format_label_pair(pair: Column) -> Column:
    value = pair["label_value"]
    for character, escape in ESCAPES:
        value = F.replace(value, F.lit(character), F.lit(escape))
    return F.concat(pair["label_name"], F.lit('="'), value, F.lit('"'))


def label_text(labels: Column) -> Column:
    """Format a label set as ``{a="x",b="y"}``, or as an empty string if the set is empty."""
    pairs = F.array_join(F.transform(labels, _format_label_pair), ",")
    text = F.concat(F.lit("{"), pairs, F.lit("}"))
    return F.regexp_replace(text, r"\A\{\}\z", "").alias("label_text")


def format_sample_value(value: Column) -> Column:
    """Format a sample value, omitting the decimal point for whole numbers."""
    return F.when(value % 1 == 0, F.format_string("%.0f", value)).otherwise(
        value.cast("string")
    )
