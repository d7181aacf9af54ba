"""Parsing of stringified lists in CSV fields, such as ``['a', "b's"]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citydesk.functions.text import trim_white_space

_ITEM_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_PATTERN = (
    rf"(?s)\A\[\s*+(?:{_ITEM_PATTERN}(?:\s*+,\s*+{_ITEM_PATTERN})*+\s*+)?\]\z"
)

# Encode backslashes as JSON Unicode escapes so later replacements cannot read them as a new escape.
_BACKSLASH = r"\\u005c"
_LITERAL_BACKSLASH_PATTERN = r"""\\\\|\\(?!['"bfnrt]|x\p{XDigit}{2}|u\p{XDigit}{4})"""


def parse_printed_list(text: Column) -> Column:
    """Parse a stringified list of quoted strings into an array; null if malformed.

    Spark's JSON reader accepts single and double quotes, so only ``\\xNN`` escapes need rewriting.
    A backslash that does not start a recognized escape sequence is preserved.
    """
    trimmed = trim_white_space(text)
    validated = F.when(trimmed.rlike(_LIST_PATTERN), trimmed)
    escaped = F.regexp_replace(validated, _LITERAL_BACKSLASH_PATTERN, _BACKSLASH)
    as_json = F.replace(escaped, F.lit("\\x"), F.lit("\\u00"))
    return F.from_json(as_json, "array<string>", {"allowUnquotedControlChars": "true"})
