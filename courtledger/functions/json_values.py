"""Helpers for JSON as VARIANT, which distinguishes ``12``, ``"12"``, ``[1]`` and ``"[1]"``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtledger.functions.text import INTEGER, NUMBER, matches, whole_number

BOOLEANS = ("true", "false")


def get_field(value: Column, name: str) -> Column:
    """An object's member. SQL null means absent; a member that is JSON null is present."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object; never null."""
    return value.try_cast("struct<>").isNotNull()


def is_list(value: Column) -> Column:
    """Return whether the value is a JSON array; never null."""
    return value.try_cast("array<struct<>>").isNotNull()


def is_nested(value: Column) -> Column:
    """Return whether the value is an object or an array, even an empty one."""
    return is_object(value) | is_list(value)


def list_length(value: Column) -> Column:
    """Return the length of a JSON array without decoding its elements; null for non-arrays."""
    return F.array_size(value.try_cast("array<struct<>>"))


def has_nested_entry(value: Column) -> Column:
    """Return whether a JSON array contains an object or array. Other elements cast to null."""
    objects = value.try_cast("array<struct<>>")
    arrays = value.try_cast("array<array<struct<>>>")
    return F.array_max(objects).isNotNull() | F.array_max(arrays).isNotNull()


def entries(value: Column) -> Column:
    """Return the elements of a JSON array; null for non-arrays."""
    return value.try_cast("array<variant>")


def string_value(value: Column) -> Column:
    """Decode a JSON string; null for other types, since only strings can be cast to BINARY."""
    return value.try_cast("binary").cast("string")


def integer_digits(value: Column) -> Column:
    """Return an integer literal (no fraction or exponent) as a string; null for other values."""
    data_type = F.schema_of_variant(value)
    overflows_bigint = (
        data_type.like("DECIMAL(%,0)") & value.try_cast("bigint").isNull()
    )
    return F.when((data_type == "BIGINT") | overflows_bigint, value.try_cast("string"))


def _to_unquoted_json(value: Column) -> Column:
    return F.when(~F.is_variant_null(value), F.btrim(F.to_json(value), F.lit('"')))


def as_integers(values: Column) -> Column:
    """Cast an array of scalars to BIGINT.

    ``"12"`` and ``12.0`` are accepted; ``12.5`` and ``true`` become null.
    """
    return F.transform(F.transform(values, _to_unquoted_json), whole_number)


def as_doubles(values: Column) -> Column:
    """Cast an array of scalars to DOUBLE. Numeric strings are parsed; other text becomes null."""
    texts = F.transform(values, _to_unquoted_json)
    return F.transform(
        texts, lambda text: F.when(matches(text, NUMBER), text.try_cast("double"))
    )


def as_texts(values: Column) -> Column:
    """Losslessly cast an array of scalars to STRING, serializing non-strings as JSON."""

    def as_text(value: Column) -> Column:
        return F.when(
            ~F.is_variant_null(value), F.coalesce(string_value(value), F.to_json(value))
        )

    return F.transform(values, as_text)


def as_strings(values: Column) -> Column:
    """Cast an array of scalars to STRING. Whole numbers become digits, other numbers null."""

    def as_string(value: Column) -> Column:
        text = F.to_json(value)
        digits = F.when(matches(text, INTEGER), text).otherwise(
            whole_number(text).cast("string")
        )
        return F.when(
            ~F.is_variant_null(value), F.coalesce(string_value(value), digits)
        )

    return F.transform(values, as_string)
