"""Turning the rows of a result set into typed columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from courtledger.functions.json_values import (
    as_doubles,
    as_integers,
    as_strings,
    as_texts,
    entries,
)
from courtledger.operators.envelope import primary_result_set
from courtledger.operators.rows import with_non_inlined_column

# The columns that are named differently from the header they are read from.
HEADER_BY_COLUMN = {
    "min_played": "min",
    "period_no": "period",
    "dnp_comment": "comment",
}

# Two arrays of equal length: the headers that no column declares, and their cells as text. However
# many there are, they do not widen a table.
OTHER_HEADERS = "other_headers"
OTHER_CELLS = "other_cells"

_PARSERS_BY_TYPE = {
    "int": lambda cells: as_integers(cells).try_cast("array<int>"),
    "bigint": as_integers,
    "double": as_doubles,
    "string": as_strings,
}


class CellColumn(NamedTuple):
    """A column, the header in lower case under which its cells are found, and their type."""

    name: str
    header: str
    kind: str


def columns_from_schema(schema: str) -> list[CellColumn]:
    """The columns of a schema with their headers."""
    return [
        CellColumn(
            field.name,
            HEADER_BY_COLUMN.get(field.name, field.name),
            field.dataType.simpleString(),
        )
        for field in DataType.fromDDL(schema)
    ]


def flatten_extra_columns(rows: DataFrame) -> DataFrame:
    """Give each of the other headers a text column, and a repeated header as many as it needs.

    Such a column is named like its header, with ``header_`` in front if that name is not free.
    Only these names are collected, as any schema's must be.
    """
    repeats = (
        rows.select(OTHER_HEADERS)
        .distinct()
        .withColumn("layout", F.xxhash64(OTHER_HEADERS))
        .withColumn("header", F.explode(OTHER_HEADERS))
        .groupBy("layout", "header")
        .count()
    )

    def cells_under(header: str) -> Column:
        return F.filter(
            OTHER_CELLS, lambda _, place: F.col(OTHER_HEADERS)[place] == header
        )

    taken, columns = {"", *rows.columns}, []
    for header, count in sorted(repeats.groupBy("header").max("count").collect()):
        for number in range(count):
            name = f"{header}_{number + 1}" if number else header
            while name in taken or name.startswith("_"):
                name = f"header_{name}"
            taken.add(name)
            columns.append(F.get(cells_under(header), number).alias(name))
    return rows.select("*", *columns).drop(OTHER_HEADERS, OTHER_CELLS)


def _header_index(header: Column) -> Column:
    return (F.array_position("_headers", header) - 1).cast("int")


def explode_primary_rows(
    responses: DataFrame,
    keep: Sequence[Column | str],
    columns: Sequence[CellColumn],
    defaults: Mapping[str, Column] | None = None,
    keep_empty: bool = False,
    keep_others: bool = False,
) -> DataFrame:
    """One row per row of each response's primary set, with ``keep`` and ``columns``.

    ``keep`` may name the response's columns and ``row_pos``, the row's place from 0.
    A column is read under the first header that matches, case aside, which is looked up once
    per response. Where a set lacks the header the column is null, or its entry in ``defaults``.
    With ``keep_empty``, a set without rows gives one row of nulls. With ``keep_others``, the
    cells that no column takes are added with their headers in lower case.
    """
    defaults = defaults or {}
    explode = F.posexplode_outer if keep_empty else F.posexplode

    # The columns of a type are read as one array, so a wide table needs no more code than a
    # narrow one.
    headers_by_kind: dict[str, list[str]] = {}
    for column in columns:
        headers_by_kind.setdefault(column.kind, []).append(column.header)
    places, values = {}, {}
    for kind, headers in headers_by_kind.items():
        places[f"_{kind}_places"] = F.transform(F.lit(headers), _header_index)
        cells = F.transform(f"_{kind}_places", lambda place: F.get("_cells", place))
        values[f"_{kind}_values"] = _PARSERS_BY_TYPE[kind](cells)

    others = {}
    if keep_others:
        unused = F.array_except(
            F.transform("_headers", lambda _, place: place), F.concat(*places)
        )
        others["_other_places"] = unused
        others[OTHER_HEADERS] = F.transform(
            unused, lambda place: F.get("_headers", place)
        )
        values[OTHER_CELLS] = as_texts(
            F.transform("_other_places", lambda at: F.get("_cells", at))
        )
        keep = [*keep, OTHER_HEADERS, OTHER_CELLS]

    def value(column: CellColumn) -> Column:
        kind = column.kind
        number = headers_by_kind[column.kind].index(column.header)
        cell = F.expr(f"_{kind}_values[{number}]")
        if column.name in defaults:
            is_absent = F.expr(f"_{kind}_places[{number}] < 0")
            cell = F.when(is_absent, defaults[column.name]).otherwise(cell)
        return cell.alias(column.name)

    rows = explode(F.transform(primary_result_set()["rows"], entries))
    headers = F.transform(
        primary_result_set()["headers"], lambda header: F.lower(header)
    )
    return (
        with_non_inlined_column(responses, "_headers", headers)
        .withColumns(places)
        .withColumns(others)
        .select("*", rows.alias("row_pos", "_cells"))
        .withColumns(values)
        .select(*keep, *map(value, columns))
    )
