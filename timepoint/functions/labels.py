"""Column expressions for map labels and colours."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, conv, lit, substring, when


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def css_color(color: Column) -> Column:
    """Prefix a route colour with ``#``, or return null if it is null or empty."""
    return concat(lit("#"), null_if_empty(color))


def rgb_color(color: Column) -> Column:
    """Parse six hex digits, ignoring leading ``#`` signs, into ``[red, green, blue]``, or null if invalid."""
    channels = [
        conv(substring(color, pos, 2), 16, 10).try_cast("int") for pos in (-6, -4, -2)
    ]
    return when(color.rlike(r"\A#*[0-9A-Fa-f]{6}\z"), array(*channels))
