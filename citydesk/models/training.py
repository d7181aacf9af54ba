"""Train a term model on complaints with known categories.

Thai is written without spaces, so the features are character n-grams instead of words. Each
category gets a one-vs-rest logistic regression, with every n-gram of every text as a candidate.
N-grams are added by forward selection while their log-likelihood gain exceeds a per-term penalty,
so the model is sparse without a cap on its terms, and categories are fitted independently.

Spark builds an inverted index from n-grams to text indices once. Each pass computes every
category's gradient across the index partitions and sends the top-scoring n-grams to its
regression, until none are selected. A regression only receives those n-grams, never the raw text.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.columns import deterministic_uniform
from citydesk.functions.text import character_ngrams
from citydesk.operators.joins import VALUE_ID, compute_per_distinct_value, lookup_join
from citydesk.operators.ranking import add_row_numbers
from citydesk.operators.sizing import sample_lowest_draws, repartition_if_small
from citydesk.operators.vocabulary import Vocabulary
from citydesk.schemas import MODEL_TERMS
from citydesk.sources.files import create_empty_dataframe
from citydesk.workspace import materialize

TERM_LENGTHS = (1, 3, 6)

# F1 is maximized at a threshold of half the best achievable F1 (Lipton et al., 2014), so the
# decision threshold is set slightly below 0.5.
DECISION_THRESHOLD = 0.4

# Keeps a term's weight finite even if all texts containing it have the same label.
_L2_PENALTY = 0.02

# An n-gram must improve the log-likelihood by this factor times the log of the n-gram count.
_TERM_PENALTY_FACTOR = 0.75

# Early stopping: a category is finished after this many top candidates are rejected in a row.
_PATIENCE = 8

# Number of candidate n-grams per category in each pass. The rest are rescored in the next pass.
_RUNS_PER_PASS = 256

# Each pass broadcasts one residual per text and category, so categories are trained in batches.
_ERRORS_PER_BATCH = 2**22
_LABELS_PER_BATCH = 256

# Terms selected so far. The empty term holds the bias, the positive examples and all residuals.
_TRAINING_STATE_SCHEMA = (
    "output_no long, term string, weight double, texts array<int>, "
    "errors array<float>, growing boolean"
)


def fit_term_model(
    complaints: DataFrame, labels: Vocabulary, max_rows: int = 100_000
) -> DataFrame:
    """Fit a model of ``(output_no, term, weight)`` rows; output i predicts entry i of ``labels``.

    Trains on at most ``max_rows`` labelled rows. Larger inputs are sampled in favour of rare
    categories, and the other sampled rows are upweighted to compensate.
    """
    encoded = labels.encode(_priority_sample(complaints, max_rows), into="labels")
    numbered = add_row_numbers(encoded, [], ["priority"], "text_no")
    text_no = (F.col("text_no") - 1).cast("int")
    sample = materialize(numbered.withColumn("text_no", text_no), "numbered-sample")
    priorities = (
        sample.select("text_no", "rarest", "priority").toArrow().sort_by("text_no")
    )
    if not priorities.num_rows:
        return create_empty_dataframe(complaints.sparkSession, MODEL_TERMS)
    text_weights = np.maximum(
        priorities["rarest"].to_numpy() / priorities["priority"][-1].as_py(), 1
    )

    ngrams = materialize(_runs(sample), "runs")
    min_gain = _TERM_PENALTY_FACTOR * np.log(
        (ngrams.agg(F.sum("alike")).first()[0] or 0) + 1
    )
    biases = (
        sample.select(
            F.explode(F.col("labels").cast("array<long>")).alias("output_no"), "text_no"
        )
        .groupBy("output_no")
        .agg(F.collect_list("text_no").alias("texts"))
        .withColumns({"term": F.lit(""), "weight": F.lit(0.0)})
    )
    batch_size = min(
        max(_ERRORS_PER_BATCH // priorities.num_rows, 1), _LABELS_PER_BATCH
    )
    model_parts = []
    for start in range(0, labels.size(), batch_size):
        batch_biases = biases.filter(
            F.col("output_no").between(start, start + batch_size - 1)
        )
        model_parts += _fit_in_passes(batch_biases, ngrams, text_weights, min_gain)
    threshold_logit = float(np.log(DECISION_THRESHOLD / (1 - DECISION_THRESHOLD)))
    weight = F.col("weight") - F.when(F.col("term") == "", threshold_logit).otherwise(
        0.0
    )
    return reduce(DataFrame.union, model_parts).select(
        "output_no", "term", weight.alias("weight")
    )


def _priority_sample(complaints: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled rows with the lowest ``priority``.

    Priority is a uniform draw times ``rarest``, the size of the row's rarest category. A row's
    sample weight is ``rarest`` divided by the maximum priority in the sample, with a minimum of 1.
    """
    labelled = complaints.select(
        "complaint",
        F.array_distinct("categories").alias("categories"),
        deterministic_uniform("ticket_id", "complaint", "categories").alias("priority"),
    ).filter(F.size("categories") > 0)
    if labelled.count() <= max_rows:
        return labelled.withColumn("rarest", F.lit(0))
    counts = (
        labelled.select(F.explode("categories").alias("category"))
        .groupBy("category")
        .count()
    )

    def get_min_category_count(category_lists: DataFrame) -> DataFrame:
        exploded = category_lists.select(VALUE_ID, F.explode("value").alias("category"))
        with_counts = lookup_join(exploded, counts, ["category"])
        return with_counts.groupBy(VALUE_ID).agg(F.min("count").alias("rarest"))

    priority = F.col("priority")
    with_min_count = compute_per_distinct_value(
        labelled, "categories", get_min_category_count
    )
    return sample_lowest_draws(
        with_min_count.withColumn("priority", priority * F.col("rarest")),
        priority,
        max_rows,
    )


def _runs(sample: DataFrame) -> DataFrame:
    """Build an inverted index from each n-gram (``term``) to its text indices (``texts``).

    N-grams that occur in exactly the same texts are identical features, so only the shortest is
    kept. ``alike`` counts the n-grams in each such group.
    """
    ngrams = F.concat(
        *[character_ngrams(F.col("complaint"), length) for length in TERM_LENGTHS]
    )
    shortest_term = F.min(F.struct(F.length("term"), "term"))["term"]
    return (
        repartition_if_small(sample)
        .select("text_no", F.explode(ngrams).alias("term"))
        .groupBy("term")
        .agg(F.sort_array(F.collect_list("text_no")).alias("texts"))
        .groupBy("texts")
        .agg(shortest_term.alias("term"), F.count("*").alias("alike"))
    )


def _fit_in_passes(
    terms: DataFrame, ngrams: DataFrame, text_weights: np.ndarray, min_gain: float
) -> Iterator[DataFrame]:
    """Fit each category from its bias, yielding newly converged categories' terms each pass."""
    sc = ngrams.sparkSession.sparkContext

    def run_pass(input_terms: DataFrame, is_first_pass: bool = False) -> DataFrame:
        def fit_category(rows: pa.Table) -> pa.Table:
            return _GreedyLogisticRegression(rows, text_weights).fit(
                min_gain, is_first_pass
            )

        by_label = input_terms.repartition(sc.defaultParallelism, "output_no").groupBy(
            "output_no"
        )
        return materialize(
            by_label.applyInArrow(fit_category, _TRAINING_STATE_SCHEMA), "terms"
        )

    terms = run_pass(terms, is_first_pass=True)
    while (
        active_labels := terms.select("output_no", "errors").dropna().toArrow()
    ).num_rows:
        label_ids = active_labels["output_no"].to_pylist()
        residuals = sc.broadcast([*zip(label_ids, active_labels["errors"].to_numpy())])
        candidates = ngrams.drop("alike").join(
            F.broadcast(_top_gradient_ngrams(ngrams, residuals)), "term"
        )
        selected = terms.filter("growing").drop("errors", "growing")
        terms = run_pass(selected.unionByName(candidates, allowMissingColumns=True))
        residuals.destroy()
        yield terms.filter(~F.col("growing"))


def _top_gradient_ngrams(ngrams: DataFrame, residuals: Broadcast) -> DataFrame:
    """Return the terms with the highest gradient scores for each ``output_no`` in ``residuals``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for label_id, label_residuals in residuals.value:
                scores = _gradient_scores(batch["texts"], label_residuals.astype(float))
                top_idx = np.flatnonzero(scores >= np.sort(scores)[-_RUNS_PER_PASS:][0])
                columns = (
                    np.full(len(top_idx), label_id),
                    batch["term"].take(top_idx),
                    scores[top_idx],
                )
                yield pa.record_batch(list(columns), ["output_no", "term", "promise"])

    rank = F.row_number().over(
        Window.partitionBy("output_no").orderBy(F.desc("promise"), "term")
    )
    return (
        ngrams.mapInArrow(score_batches, "output_no long, term string, promise double")
        .withColumn("place", rank)
        .filter(F.col("place") <= _RUNS_PER_PASS)
        .select("output_no", "term")
    )


def _gradient_scores(posting_lists: pa.ListArray, residuals: np.ndarray) -> np.ndarray:
    """Return each n-gram's absolute gradient divided by ``sqrt(document frequency + 1)``."""
    counts = posting_lists.value_lengths().to_numpy()
    gradients = np.add.reduceat(
        residuals[posting_lists.flatten().to_numpy()], np.cumsum(counts) - counts
    )
    return np.abs(gradients) / np.sqrt(counts + 1)


class _GreedyLogisticRegression:
    """Logistic regression for a single category, fitted by greedy coordinate descent.

    Initialized from the previously selected terms and candidate n-grams, which have null weights.
    """

    def __init__(self, rows: pa.Table, text_weights: np.ndarray):
        terms = rows["term"].to_pylist()
        weights = rows["weight"].to_pylist()
        index_by_term = {term: idx for idx, term in enumerate(terms)}
        self._weights = dict(
            sorted(pair for pair in zip(terms, weights) if pair[1] is not None)
        )
        self._output_no = rows["output_no"][0].as_py()
        self._text_weights = text_weights
        self._positives = rows["texts"][index_by_term.pop("")].values.to_numpy()
        self._runs = sorted(index_by_term, key=lambda ngram: (len(ngram), ngram))
        row_indices = np.array([index_by_term[ngram] for ngram in self._runs], np.int64)
        self._texts_with = rows["texts"].combine_chunks().take(row_indices)
        self._all = np.arange(len(text_weights))
        posting_lists = (text_ids.values.to_numpy() for text_ids in self._texts_with)
        self._texts = {"": self._all, **dict(zip(self._runs, posting_lists))}
        self._truth = np.isin(self._all, self._positives)
        self._logits = np.zeros(len(self._all))
        for term, weight in self._weights.items():
            self._logits[self._texts[term]] += weight

    def fit(self, min_gain: float, is_active: bool) -> pa.Table:
        """Select n-grams, refit the weights and return the updated training state.

        The ``growing`` column is true if ``is_active`` is set or any n-gram was selected.
        """
        weights = self._weights
        weights[""] += self._move(self._all)
        while self._take_runs(min_gain):
            is_active = True
            for term in 2 * list(weights):
                weights[term] += self._move(self._texts[term])
        posting_lists = [
            self._texts[term] if term else self._positives for term in weights
        ]
        residuals = [
            self._errors(self._all) if is_active and not term else None
            for term in weights
        ]
        return pa.table(
            {
                "output_no": [self._output_no] * len(weights),
                "term": list(weights),
                "weight": list(weights.values()),
                "texts": pa.array(posting_lists, pa.list_(pa.int32())),
                "errors": pa.array(residuals, pa.list_(pa.float32())),
                "growing": [is_active] * len(weights),
            }
        )

    def _take_runs(self, min_gain: float) -> bool:
        untried = np.ones(len(self._runs), bool)
        any_selected = False
        rejections = 0
        while rejections < _PATIENCE and untried.any():
            if not rejections:
                scores = _gradient_scores(self._texts_with, self._errors(self._all))
            best_idx = np.where(untried, scores, -1).argmax()
            ngram, untried[best_idx] = self._runs[best_idx], False
            if step := self._move(self._texts[ngram], min_gain):
                self._weights[ngram] = self._weights.get(ngram, 0) + step
                any_selected, rejections = True, 0
            else:
                rejections += 1
        return any_selected

    def _errors(self, text_ids: np.ndarray, step: float = 0.0) -> np.ndarray:
        probability = (1 + np.tanh((self._logits[text_ids] + step) / 2)) / 2
        return self._text_weights[text_ids] * (self._truth[text_ids] - probability)

    def _move(self, text_ids: np.ndarray, min_gain: float = 0.0) -> float:
        """Find the optimal step by bisection, add it to the given texts' logits and return it.

        If ``min_gain`` is set and the log-likelihood gain does not exceed it, skip the update and
        return 0.
        """
        step = 0.0
        for delta in 16 / 2 ** np.arange(12):
            step += delta * np.sign(
                self._errors(text_ids, step).sum() - _L2_PENALTY * step
            )
        signs = np.where(self._truth[text_ids], -1, 1)
        old_loss, new_loss = (
            np.logaddexp(0, signs * (self._logits[text_ids] + s)) for s in (0, step)
        )
        if min_gain and (old_loss - new_loss).sum() <= min_gain:
            return 0.0
        self._logits[text_ids] += step
        return step
