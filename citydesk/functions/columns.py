"""Small helpers for building expressions."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark SQL treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.col(quote_identifier(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def literal_array(values: Iterable, item_type: str) -> Column:
    """Build a constant array from a single JSON string instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{item_type}>")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is evaluated only once per row.

    The optimizer inlines an expression into every filter on its result, but never a generator.
    """
    return F.explode(F.array(value))


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a number in [0, 1) that is independent of partitioning and retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns with SHA-256, so that 32 bytes are shuffled instead of long strings."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
