"""Score threshold calibration from labelled data."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_THRESHOLD_STEPS = 1_000


def find_best_threshold_range(
    df: DataFrame, score: Column, is_positive: Column
) -> tuple[float, float]:
    """Return the bounds of the first threshold range that minimises misclassified rows.

    ``score`` must be between 0 and 1, and a row is predicted positive if its score is at least the
    threshold. All rows are used, but only a 1,000-bin histogram is collected to the driver. For
    empty input, every threshold is optimal.
    """
    score_bin = F.least(
        F.floor(score * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    signed_label = F.when(is_positive, 1).otherwise(-1).alias("vote")
    histogram_df = df.select(score_bin, signed_label).groupBy("step").sum("vote")
    error_deltas = np.zeros(_THRESHOLD_STEPS + 1, np.int64)
    for bin_index, net_positives in histogram_df.collect():
        error_deltas[bin_index + 1] = net_positives
    errors = np.cumsum(error_deltas)
    first = last = int(errors.argmin())
    while last < _THRESHOLD_STEPS and errors[last + 1] == errors[first]:
        last += 1
    return first / _THRESHOLD_STEPS, last / _THRESHOLD_STEPS
