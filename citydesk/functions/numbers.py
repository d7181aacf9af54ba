"""Parsing of human-formatted numbers from open-data files and web pages."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept Java numeric literals such as "3d", "1f" and "0x1p3".
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, ignoring surrounding whitespace; null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def parse_grouped_number(text: Column) -> Column:
    """Parse a number like :func:`parse_number`, ignoring commas used as thousands separators."""
    return parse_number(F.replace(text, F.lit(",")))


def parse_grouped_count(text: Column) -> Column:
    """Parse an integer such as ``1,024`` or ``3.0`` as a bigint; null if invalid."""
    digits = F.regexp_extract(
        F.replace(text, F.lit(",")), r"^\s*([+-]?\d+)(?:\.0*)?\s*$", 1
    )
    return digits.try_cast("bigint")


def ascii_digits(text: Column) -> Column:
    """Convert Unicode decimal digits, such as Thai ``๒๕``, to ASCII 0-9."""
    digits = _non_ascii_digits()
    return F.translate(
        text, digits, "".join(str(unicodedata.decimal(d)) for d in digits)
    )


@cache
def _non_ascii_digits() -> str:
    return "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1))))
