"""A linear text model stored as a table of ``(output_no, term, weight)``."""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import evaluate_once
from citydesk.functions.logits import probability_to_logit
from citydesk.operators.joins import VALUE_ID, compute_per_distinct_value, lookup_join
from citydesk.operators.substrings import TermFinder, join_contained_terms
from citydesk.settings import MAX_BROADCAST_BYTES

_BYTES_PER_ROW = 32
_BYTES_PER_AUTOMATON_NODE = 48


class _Weights(NamedTuple):
    """Model weights grouped by term. ``places`` holds indices into ``outputs``."""

    outputs: np.ndarray
    biases: np.ndarray
    terms: list[str]
    places: pa.ListArray
    weights: pa.ListArray


class TermModel:
    """A linear model in which each output's logit is the sum of its matching terms' weights.

    A term counts once regardless of frequency. The empty term matches every text and holds the
    bias. A model within the broadcast limit is compiled into an Aho-Corasick automaton that finds
    all terms in one pass over each text, with no shuffle. Larger models fall back to a join. Null
    text is treated as an empty string.
    """

    def __init__(self, terms: DataFrame):
        self.terms = terms
        self._compiled = None
        row_bytes = _BYTES_PER_ROW + F.octet_length("term") * _BYTES_PER_AUTOMATON_NODE
        if (terms.agg(F.sum(row_bytes)).first()[0] or 0) < MAX_BROADCAST_BYTES.get(
            terms.sparkSession
        ):
            self._compiled = terms.sparkSession.sparkContext.broadcast(
                [*_compile_weights(terms.toArrow())]
            )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``logits`` array with one value per output, ordered by ``output_no``."""
        if self._compiled is not None:
            return df.withColumn(
                "logits", self._in_place(_all_logits, "array<double>")(text_col)
            )

        def build_logit_map(texts: DataFrame) -> DataFrame:
            logit_map = F.map_from_entries(
                F.collect_list(F.struct("output_no", "logit"))
            )
            return (
                _sums_by_join(texts, self.terms)
                .groupBy(VALUE_ID)
                .agg(logit_map.alias("_sums"))
            )

        outputs = self.terms.agg(F.sort_array(F.collect_set("output_no"))).scalar()
        logits = F.transform(
            "_outputs", lambda n: F.coalesce(F.col("_sums")[n], F.lit(0.0))
        )
        scored_df = compute_per_distinct_value(
            df, text_col, build_logit_map
        ).withColumn("_outputs", outputs)
        return scored_df.withColumn("logits", evaluate_once(logits)).drop(
            "_sums", "_outputs"
        )

    def predict(self, df: DataFrame, text_col: str, threshold: float) -> DataFrame:
        """Add ``predicted_idx``, the sorted outputs whose probability is at least ``threshold``.

        The cost per text scales with the outputs of its matching terms, not with the total number
        of outputs in the model.
        """
        min_logit = probability_to_logit(threshold)
        if self._compiled is not None:
            predict_udf = self._in_place(
                lambda *args: _outputs_meeting_threshold(*args, min_logit), "array<int>"
            )
            return df.withColumn("predicted_idx", predict_udf(text_col))

        is_bias = F.col("term") == ""
        bias = F.sum(F.when(is_bias, F.col("weight")).otherwise(0.0)).alias("bias")
        biases = self.terms.groupBy("output_no").agg(bias)
        # Outputs whose bias alone meets the threshold must be evaluated for every text.
        placeholder_terms = biases.filter(F.col("bias") >= min_logit).select(
            "output_no", F.lit(""), F.lit(0.0)
        )
        terms = (
            self.terms.filter(~is_bias)
            .select("output_no", "term", "weight")
            .union(placeholder_terms)
        )

        def select_outputs(texts: DataFrame) -> DataFrame:
            return (
                lookup_join(_sums_by_join(texts, terms), biases, ["output_no"])
                .filter(F.col("logit") + F.col("bias") >= min_logit)
                .groupBy(VALUE_ID)
                .agg(
                    F.sort_array(F.collect_list(F.col("output_no").cast("int"))).alias(
                        "_chosen"
                    )
                )
            )

        predictions = compute_per_distinct_value(df, text_col, select_outputs)
        return predictions.withColumn(
            "predicted_idx", F.coalesce("_chosen", F.array())
        ).drop("_chosen")

    def _in_place(
        self, aggregate_fn: Callable[..., pa.Array], return_type: str
    ) -> Callable[..., Column]:
        """Build an Arrow UDF that passes the model and each batch's matches to ``aggregate_fn``."""
        broadcast_model = self._compiled

        def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _Weights(*broadcast_model.value)
            finder = TermFinder(model.terms)
            for texts in batches:
                matches = [finder.find(text or "") for text in texts.to_pylist()]
                term_idx = np.fromiter(chain.from_iterable(matches), np.int64)
                output_idx = model.places.take(term_idx)
                weights = model.weights.take(term_idx)
                row_idx = np.repeat(np.arange(len(matches)), list(map(len, matches)))
                row_idx = np.repeat(row_idx, output_idx.value_lengths())
                cells = row_idx * len(model.outputs) + output_idx.flatten().to_numpy()
                yield aggregate_fn(
                    model, len(texts), cells, weights.flatten().to_numpy()
                )

        return F.arrow_udf(match_terms, return_type)


def _compile_weights(table: pa.Table) -> _Weights:
    table = table.sort_by("term")
    outputs, output_idx = np.unique(table["output_no"].to_numpy(), return_inverse=True)
    terms = table["term"].to_numpy()
    weights = table["weight"].to_numpy()
    is_bias = terms == ""
    biases = np.bincount(output_idx[is_bias], weights[is_bias], len(outputs))
    unique_terms, starts = np.unique(terms[~is_bias], return_index=True)
    offsets = pa.array([*starts, np.count_nonzero(~is_bias)], pa.int32())
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[~is_bias])
        for values in (output_idx, weights)
    )
    return _Weights(outputs, biases.astype(float), unique_terms.tolist(), *list_arrays)


def _all_logits(
    model: _Weights, texts: int, cells: np.ndarray, weights: np.ndarray
) -> pa.Array:
    num_outputs = len(model.outputs)
    logits = np.tile(model.biases, texts) + np.bincount(
        cells, weights, texts * num_outputs
    )
    return pa.ListArray.from_arrays(
        np.arange(texts + 1, dtype=np.int32) * num_outputs, logits
    )


def _outputs_meeting_threshold(
    model: _Weights,
    texts: int,
    cells: np.ndarray,
    weights: np.ndarray,
    min_logit: float,
) -> pa.Array:
    stride = max(len(model.outputs), 1)
    bias_cells = np.add.outer(
        np.arange(texts) * stride, np.flatnonzero(model.biases >= min_logit)
    )
    cells, inverse_idx = np.unique(np.append(cells, bias_cells), return_inverse=True)
    weight_sums = np.bincount(inverse_idx[: len(weights)], weights, len(cells))
    cells = cells[model.biases[cells % stride] + weight_sums >= min_logit]
    offsets = cells.searchsorted(np.arange(texts + 1) * stride).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, model.outputs[cells % stride].astype(np.int32)
    )


def _sums_by_join(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Sum the weights of the matching ``terms`` into a ``logit`` per text and output."""
    weights = terms.groupBy("term").agg(
        F.collect_list(F.struct("output_no", "weight")).alias("all")
    )
    matches = join_contained_terms(texts.fillna(""), "value", weights.select("term"))
    return (
        lookup_join(matches.select(VALUE_ID, "term"), weights, ["term"], "inner")
        .select(VALUE_ID, F.inline("all"))
        .groupBy(VALUE_ID, "output_no")
        .agg(F.sum("weight").alias("logit"))
    )
