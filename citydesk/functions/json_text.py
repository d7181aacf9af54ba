"""Strict validation of JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "end_of_checked_text"


def is_json_object(text: Column) -> Column:
    """Check whether the entire string is a single valid JSON object. Never returns null.

    Spark's JSON functions stop after the first value and so accept trailing garbage. To detect it,
    the text is parsed as the first of two array elements. The parser reaches the second, a
    sentinel holding a hash of the text, only if everything before it is valid.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"'), sentinel, F.lit('"}]')
    )
    elements = F.from_json(
        wrapped, f"array<struct<{_END_SENTINEL}:string>>", STRICT_JSON
    )

    def is_valid(element: Column, index: Column) -> Column:
        return F.when(index == 0, element.isNotNull()).otherwise(
            element[_END_SENTINEL] == sentinel
        )

    return F.transform(elements, is_valid).eqNullSafe(F.lit([True, True]))
