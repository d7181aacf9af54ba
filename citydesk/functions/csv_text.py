"""Parsing of whole CSV files stored in a string column.

Spark's CSV reader requires files on storage, and ``from_csv`` parses one record of a known schema.
Downloads are stored in a table and each has its own header, so they are parsed with the standard
library's reader. Quoted fields may contain commas, line breaks and doubled quotes. Backslash is
not an escape character, and blank lines are skipped.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from citydesk.functions.documents import map_documents

_MAX_FIELD_LENGTH = 2**31 - 1
_RECORDS_PER_BATCH = 2_000

# Python's reader treats a bare CR (one not followed by LF) as a record terminator. During parsing
# it is replaced with a lone surrogate, which cannot occur in valid text.
_BARE_CR_PATTERN = re.compile("\r(?!\n)")
_CR_PLACEHOLDER = chr(0xD800)


def _read_lines(body: str) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_FIELD_LENGTH)
    text, cr_count = _BARE_CR_PATTERN.subn(
        _CR_PLACEHOLDER, body.removeprefix("\N{BYTE ORDER MARK}")
    )
    rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    if cr_count:
        return ([field.replace(_CR_PLACEHOLDER, "\r") for field in row] for row in rows)
    return rows


def csv_lines(body: Column) -> Column:
    """Parse a CSV file into one array of fields per record, starting with the header."""
    return map_documents(
        body, lambda text: list(_read_lines(text)), "array<array<string>>"
    )


def csv_header(body: Column) -> Column:
    """Return the column names of a CSV file, or null if the file is empty.

    Only the first line is sent to the Python worker, unless it is blank or contains a quote, which
    may start a multiline field.
    """
    first_line = F.substring_index(body, "\n", 1)
    is_full_header = first_line.rlike(r"[^\r\uFEFF]") & ~first_line.contains('"')
    prefix = F.when(is_full_header, F.left(body, F.length(first_line) + 1)).otherwise(
        body
    )
    return map_documents(
        prefix, lambda text: next(_read_lines(text), None), "array<string>"
    )


def read_columns(body: str, columns: Sequence[str]) -> Iterator[list[pa.Array]]:
    """Yield ``columns`` in batches, skipping records whose field count differs from the header's.

    Empty fields, quoted or not, and missing columns are null. A repeated name in ``columns`` maps
    to the next occurrence of that name in the header.
    """
    rows = _read_lines(body)
    header = next(rows, [])
    indices_by_name = defaultdict(list)
    for index, name in enumerate(header):
        indices_by_name[name].append(index)
    indices = [
        indices_by_name[name].pop(0) if indices_by_name[name] else -1
        for name in columns
    ]
    for batch in batched(
        (row for row in rows if len(row) == len(header)), _RECORDS_PER_BATCH
    ):
        fields = [*zip(*batch), [""] * len(batch)]
        yield [
            pa.array([text or None for text in fields[index]], pa.string())
            for index in indices
        ]


def deduplicate_column_names(columns: Sequence[str]) -> list[str]:
    """Suffix duplicate column names with their index, ignoring case as Spark does."""
    names = []
    seen = set()
    original_names = {name.lower() for name in columns}
    for index, name in enumerate(columns):
        if name.lower() in seen:
            while name.lower() in seen or name.lower() in original_names:
                name = f"{name}_{index}"
        names.append(name)
        seen.add(name.lower())
    return names
