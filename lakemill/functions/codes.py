"""ERP code helpers. An item code is a nine-character prefix (blank for standard items) plus the drawing number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_PREFIX_LENGTH = 9
DRAWING_LENGTH = 40
ORDER_NUMBER_LENGTH = 10


def part_number(item: Column | str) -> Column:
    """Strip the blank prefix from an item code to get the part number that planners use."""
    return F.ltrim(item)


def drawing_number(item: Column | str) -> Column:
    """Extract the drawing number that follows the prefix in a raw item code."""
    return F.substring(item, ITEM_PREFIX_LENGTH + 1, DRAWING_LENGTH)


def has_prefix(item: Column | str) -> Column:
    """Return whether a raw item code starts with a non-space character, as project items do."""
    return F.rtrim(F.substring(item, 1, 1)) != ""


def is_set(code: Column) -> Column:
    """Return whether a code is neither null nor empty. The result is never null."""
    return code.isNotNull() & (code != "")


def order_line_id(order_number: Column, position: Column) -> Column:
    """Build `<order>_<position>` with the order number truncated to its standard length; null if either is null."""
    return F.concat(
        F.substring(order_number, 1, ORDER_NUMBER_LENGTH),
        F.lit("_"),
        position.cast("string"),
    )
