"""Cleaning of names and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Thai words for "district" and "subdistrict", which sources use as area name prefixes.
DISTRICT_WORD = "เขต"
SUBDISTRICT_WORD = "แขวง"

# Missing-value markers in the directory files, and the Thai word for "none" that replaces them.
MISSING_MARKERS = ("", "[]", "na", "NA", "-", "NaN")
NONE_LABEL = "ไม่มี"


def trim_white_space(text: Column) -> Column:
    """Trim surrounding Unicode whitespace. Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def strip_area_word(name: Column, word: str) -> Column:
    """Remove every occurrence of ``word`` from an area name and trim the result."""
    return trim_white_space(F.replace(name, F.lit(word)))


def drop_name_prefix(name: Column, length: int) -> Column:
    """Trim a name, then unconditionally drop its first ``length`` characters."""
    return F.substr(trim_white_space(name), F.lit(length + 1))


def fill_placeholder(text: Column, label: str = NONE_LABEL) -> Column:
    """Replace nulls and missing-value markers with ``label``. Other values are not trimmed."""
    is_missing = text.isNull() | trim_white_space(text).isin(*MISSING_MARKERS)
    return F.when(is_missing, label).otherwise(text)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def first_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of ``pattern``, or null. Uses Unicode character classes."""
    return empty_to_null(F.regexp_extract(text, f"(?U){pattern}", 1))


def character_ngrams(text: Column, length: int) -> Column:
    """Extract the distinct n-grams of ``length`` code points in a single pass over the text."""
    if length == 0:
        return F.when(text.isNotNull(), F.array(F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )
