"""Parsing of the delimited string fields in the complaint export."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse_coordinate(token: Column) -> Column:
    """Parse a number or NaN. A plain cast would also accept Java's ``3d``, ``1f`` and ``0x1p3``."""
    return F.when(~token.rlike(r"(?i)\A[^dfpn]*+[dfp]"), token).try_cast("double")


def parse_longitude(coords: Column) -> Column:
    """Parse the longitude from ``"longitude,latitude"``.

    Returns null if it is not numeric. NaN is preserved.
    """
    return _parse_coordinate(F.substring_index(coords, ",", 1))


def parse_latitude(coords: Column) -> Column:
    """Parse the latitude from ``"longitude,latitude"``.

    Returns null if it is missing or not numeric. NaN is preserved.
    """
    first_two = F.substring_index(F.concat(coords, F.lit(",")), ",", 2)
    return _parse_coordinate(F.substring_index(first_two, ",", -1))


def parse_category_list(text: Column) -> Column:
    """Parse the comma-separated items between the outermost braces.

    Items are trimmed of spaces and empty ones are dropped, so ``{b, a,,b}`` becomes ``[b, a, b]``.
    Text without braces returns an empty array, and null returns null.
    """
    inner = F.regexp_extract(text, r"(?s)\A[^{]*+\{(.*)\}", 1)
    return F.regexp_extract_all(inner, F.lit(r"[^ ,](?:[^,]*[^ ,])?"), 0)


def has_category(text: Column) -> Column:
    """Check whether :func:`parse_category_list` would find any item, without building the array."""
    return text.rlike(r"(?s)\A[^{]*+\{[ ,]*+[^ ,].*\}")
