"""Conversion of a multi-label model's logits to predictions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def probability_to_logit(probability: float) -> float:
    if not 0 < probability < 1:
        raise ValueError(
            f"probability must lie strictly between 0 and 1, not {probability}"
        )
    return math.log(probability / (1 - probability))


def threshold_logits(logits: Column, probability: float = 0.5) -> Column:
    """Return the zero-based indices whose sigmoid is at least ``probability``, or an empty array.

    The threshold is converted to a logit once, which avoids an exponential per element and stops
    a tiny negative logit from rounding up to a probability of 0.5.
    """
    threshold = probability_to_logit(probability)
    return F.array_compact(
        F.transform(logits, lambda logit, i: F.when(logit >= threshold, i))
    )
