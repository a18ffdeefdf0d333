"""Conversion between the position log's JSON messages and flat ping columns."""

import re
import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

# Maps each ping column to its JSON path and the type it is parsed as.
MESSAGE_FIELDS = {
    "entity_id": ("id", "string"),
    "trip_id": ("vehicle.trip.tripId", "string"),
    "route_id": ("vehicle.trip.routeId", "string"),
    "direction_id": ("vehicle.trip.directionId", "string"),
    "lat": ("vehicle.position.latitude", "double"),
    "lon": ("vehicle.position.longitude", "double"),
    "bearing": ("vehicle.position.bearing", "double"),
    "odometer": ("vehicle.position.odometer", "double"),
    "speed": ("vehicle.position.speed", "double"),
    "timestamp": ("vehicle.timestamp", "string"),
    "stop_id": ("vehicle.stopId", "string"),
    "current_status": ("vehicle.currentStatus", "string"),
    "current_stop_sequence": ("vehicle.currentStopSequence", "int"),
    "vehicle_id": ("vehicle.vehicle.id", "string"),
    "label": ("vehicle.vehicle.label", "string"),
}
PING_COLUMNS = tuple(MESSAGE_FIELDS)

# The key is random so that a message cannot spoof its wrapper object.
_WRAPPER_KEY = f"w{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def parse_messages(
    messages: DataFrame, columns: Sequence[str] = PING_COLUMNS
) -> DataFrame:
    """Add ping columns parsed from the JSON in ``value``. Selecting fewer columns makes parsing cheaper.

    A type mismatch nulls only that field; a message that is not a single well-formed JSON object
    yields all nulls. A valid timestamp has one to ten digits, which excludes epoch milliseconds.
    """
    # from_json stops after the first value and returns partial results for malformed JSON. To detect both, wrap
    # the message in an array ending in a sentinel, and reparse the rare corrupt record to check only its syntax.
    text = try_validate_utf8(col("value").cast("string"))
    wrapped = concat(
        lit(f'{{"{_WRAPPER_KEY}":['), text, lit(f',{{"{_WRAPPER_KEY}":true}}]}}')
    )
    item_type = f"{_build_struct_type(_build_field_tree(columns)).removesuffix('>')}, {_WRAPPER_KEY}: boolean>"
    parsed = from_json(
        wrapped,
        f"{_WRAPPER_KEY} array<{item_type}>, flawed string",
        _STRICT_JSON_OPTIONS,
    )
    items = col("_json")[_WRAPPER_KEY]
    is_valid_json = isnull(
        from_json("_json.flawed", "unused int, flawed string", _STRICT_JSON_OPTIONS)[
            "flawed"
        ]
    )
    message = when(get(items, 1)[_WRAPPER_KEY] & is_valid_json, get(items, 0))

    def build_field_expr(name: str) -> str:
        expr = f"_message.{MESSAGE_FIELDS[name][0]}"
        if name == "timestamp":
            expr = (
                rf"try_cast(regexp_extract({expr}, r'\A[0-9]{{1,10}}\z', 0) AS bigint)"
            )
        return f"{expr} AS {name}"

    # explode blocks predicate pushdown. With a plain projection, each pushed-down filter would reparse the JSON.
    return (
        messages.withColumn("_json", explode(array(parsed)))
        .withColumn("_message", explode(array(message)))
        .selectExpr(*messages.columns, *map(build_field_expr, columns))
    )


def may_contain(column: str, values: Sequence[str]) -> Column:
    """Build a cheap prefilter on the raw ``value`` that keeps every message whose ``column`` is in ``values``.

    Most other messages are dropped before parsing. Messages with Unicode-escaped ASCII always pass.
    """
    text = col("value").cast("string")
    json_key = MESSAGE_FIELDS[column][0].rpartition(".")[2]
    values_pattern = "|".join(map(re.escape, values))
    return text.rlike(rf'"{json_key}"\s*:\s*"?({values_pattern})') | text.rlike(
        r"\\u00[2-7]"
    )


def build_message_json() -> Column:
    """Serialize a row's ping columns to a JSON message, keeping their types and including null fields."""
    return to_json(
        _build_struct_column(_build_field_tree(PING_COLUMNS)),
        {"ignoreNullFields": "false"},
    )


def _build_field_tree(columns: Iterable[str]) -> dict:
    """Build the message structure as nested dicts with ping column names at the leaves."""
    tree: dict = {}
    for column in columns:
        *parents, leaf = MESSAGE_FIELDS[column][0].split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = column
    return tree


def _build_struct_type(node: dict | str) -> str:
    if isinstance(node, str):
        return MESSAGE_FIELDS[node][1]
    fields = ", ".join(
        f"{name}: {_build_struct_type(child)}" for name, child in node.items()
    )
    return f"struct<{fields}>"


def _build_struct_column(node: dict | str) -> Column:
    if isinstance(node, str):
        return col(node)
    return struct(
        *(_build_struct_column(child).alias(name) for name, child in node.items())
    )
