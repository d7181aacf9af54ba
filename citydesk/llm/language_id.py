"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

See Joulin et al., "Bag of tricks for efficient text classification" (2016). The weights are trained
with stochastic gradient descent in a single task, on a bounded sample of labelled rows. The softmax
temperature and the rejection threshold are then calibrated on all labelled rows.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions.columns import deterministic_uniform
from citydesk.llm import arrays
from citydesk.llm.calibration import find_best_threshold_range
from citydesk.llm.rows import unpack_row, pack_row
from citydesk.operators.joins import LookupTable
from citydesk.workspace import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_TEMPERATURES = (1.0, 0.8, 1.25, 0.6, 1.6, 2.0, 3.0)

# The model learns to classify full texts long before it is accurate on short ones, so each training
# text is augmented with passages of these word counts.
_PASSAGE_WORDS = (1, 2, 3, 5, 8, 16)

_SUBWORD_BAG_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int32()), "shares": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training samples about ``rows_per_language`` rows per language, up to ``max_rows`` total."""

    rows_per_language: int = 500
    max_rows: int = 20_000
    steps: int = 40_000
    learning_rate: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> Self:
        """Train on the rows of ``docs`` (text, lang) that are labelled and contain a letter.

        The result is independent of row order, and the sample is deduplicated. If no row
        qualifies, the model has no languages.
        """
        labelled_df = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
            "text", "lang"
        )

        def train(examples: pa.Table) -> pa.Table:
            return _serialize_model(*_train_sgd(examples, settings))

        model_schema = "languages array<string>, embeddings binary, weights binary"
        model_df = (
            _sample_examples(labelled_df, settings)
            .groupBy()
            .applyInArrow(train, model_schema)
        )
        [model_row] = model_df.collect() or [([], _zero_embeddings().tobytes(), b"")]
        model = cls(*_deserialize_model(*model_row))
        return model._calibrated(labelled_df) if model.languages else model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        languages, embeddings, weights, *calibration = spark.read.parquet(path).first()
        return cls(*_deserialize_model(languages, embeddings, weights), *calibration)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table. ``path`` must not already exist."""
        model_table = _serialize_model(self.languages, self.embeddings, self.weights)
        for name in ("temperature", "threshold"):
            model_table = model_table.append_column(name, [[getattr(self, name)]])
        spark.createDataFrame(model_table).write.parquet(path)

    def _calibrated(self, labelled_df: DataFrame) -> Self:
        label_index = F.array_position(F.lit(list(self.languages)), F.col("lang")).cast(
            "int"
        )
        scored_df = materialize(
            labelled_df.select(
                label_index.alias("truth"), self._logits().alias("logits")
            ),
            "language-logits",
        ).filter(F.col("truth") > 0)
        true_logit = F.element_at("logits", F.col("truth"))
        losses = [
            F.sum(-F.log(_max_softmax_probability(t)) - true_logit / t)
            for t in _TEMPERATURES
        ]
        temperature = _TEMPERATURES[
            np.argmin(np.round(scored_df.agg(*losses).first(), 3))
        ]
        min_threshold, _ = find_best_threshold_range(
            scored_df, _max_softmax_probability(temperature), true_logit == 0
        )
        # Text in an unseen language scores near chance. The labelled rows do not cover that case,
        # so also require the score to be closer to 1 than to chance.
        midpoint = (1 + 1 / len(self.languages)) / 2
        return replace(
            self, temperature=temperature, threshold=max(min_threshold, midpoint)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` and ``rejected``, based only on ``text``.

        A text is rejected if its score is below the calibrated threshold; lang_pred still holds
        the most likely language, with ties broken by code point order. Null texts and texts with
        no letters are labelled ``und`` with score 0 and rejected. A model with no languages labels
        all other texts ``und`` too, but does not reject them. Texts are never truncated. Returns
        one row per input row, including duplicates, so empty input gives empty output. Existing
        columns with these three names are overwritten; all others are preserved.
        """
        logits_df = docs.select(
            pack_row(docs),
            _has_letter().alias("has_letter"),
            self._logits().alias("logits"),
        )
        can_predict = F.col("has_letter") & F.lit(bool(self.languages))
        best_index = F.array_position("logits", 0.0).cast("int") - 1
        language = F.get(F.lit(list(self.languages)).cast("array<string>"), best_index)
        predictions_df = logits_df.withColumns(
            {
                "lang_pred": F.when(can_predict, language).otherwise(UNDETERMINED),
                "score": F.when(
                    can_predict, _max_softmax_probability(self.temperature)
                ).otherwise(0.0),
            }
        ).withColumn(
            "rejected", ~F.col("has_letter") | (F.col("score") < self.threshold)
        )
        return unpack_row(predictions_df, "lang_pred", "score", "rejected")

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that are not rejected, unchanged."""
        predictions_df = self.identify(docs.select(pack_row(docs), "text"))
        return unpack_row(predictions_df.filter("not rejected"))

    def _logits(self) -> Column:
        """Return the logits for ``text``, shifted so that the maximum is 0."""
        embeddings = self.embeddings
        weights = self.weights

        def compute_logits(texts: pa.Array) -> pa.Array:
            bags = map(_subword_bag, _normalize_texts(texts))
            hidden = [
                freqs @ embeddings.take(buckets, axis=0) for buckets, freqs in bags
            ]
            logits = np.reshape(
                [row @ weights for row in hidden], (len(texts), weights.shape[1])
            )
            logits = logits.astype(float) - logits.max(
                axis=1, keepdims=True, initial=-np.inf
            )
            return arrays.to_list_array(logits.ravel(), [weights.shape[1]] * len(texts))

        # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
        return arrays.text_udf(compute_logits, "array<double>").asNondeterministic()(
            "text"
        )


def _serialize_model(
    languages: tuple[str, ...], embeddings: np.ndarray, weights: np.ndarray
) -> pa.Table:
    values = [[languages], [embeddings.tobytes()], [weights.tobytes()]]
    return pa.table(values, ["languages", "embeddings", "weights"])


def _deserialize_model(
    languages: list[str], embeddings: bytes, weights: bytes
) -> tuple:
    return (
        tuple(languages),
        np.frombuffer(embeddings, np.float32).reshape(-1, _EMBEDDING_DIM),
        np.frombuffer(weights, np.float32).reshape(_EMBEDDING_DIM, len(languages)),
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _max_softmax_probability(temperature: float) -> Column:
    return 1 / F.aggregate(
        "logits", F.lit(0.0), lambda acc, x: acc + F.exp(x / temperature)
    )


def _normalize_texts(texts: pa.Array) -> list[str]:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M} ]+", " "
    ).to_pylist()


def _subword_bag(words: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the character n-grams and their relative frequencies.

    Spaces mark word boundaries.
    """
    code_points = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32)
    is_letter = code_points != ord(" ")
    hashes = code_points * np.uint32(0x9E3779B1)
    ngram_hashes = [hashes[is_letter]]
    within_word = is_letter[:-1] | is_letter[1:]
    for length in range(2, _MAX_SUBWORD_LENGTH + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * np.uint32(0x85EBCA6B)
        ngram_hashes.append(hashes[within_word])
        within_word = within_word[:-1] & is_letter[length - 1 : -1]
    buckets, counts = np.unique(
        np.concatenate(ngram_hashes) >> 32 - _BUCKET_BITS, return_counts=True
    )
    return buckets.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def _sample_examples(labelled_df: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Sample texts and build subword bags for each text and its passages.

    The size of a bag is bounded by the number of hash buckets.
    """

    def build_bags(texts: pa.Array) -> pa.Array:
        bags = []
        for text in _normalize_texts(texts):
            words = text.split()
            rng = np.random.default_rng(
                xxhash.xxh3_64_intdigest(text.encode(), settings.seed)
            )
            starts = [
                rng.integers(max(len(words) - size, 0) + 1) for size in _PASSAGE_WORDS
            ]
            passages = [
                " ".join(words[i : i + size]) for i, size in zip(starts, _PASSAGE_WORDS)
            ]
            bags.append(
                [_subword_bag(passage) for passage in dict.fromkeys([text, *passages])]
            )
        return pa.array(bags, pa.list_(_SUBWORD_BAG_TYPE))

    distinct_count = F.approx_count_distinct("text").alias("count")
    lang_counts = LookupTable(
        labelled_df.groupBy("lang").agg(distinct_count), ["lang"], measure=True
    )
    sample_df = (
        lang_counts.join(labelled_df)
        .select(
            "text",
            "lang",
            (
                deterministic_uniform(F.lit(settings.seed), "text") * F.col("count")
            ).alias("place"),
        )
        .filter(F.col("place") < settings.rows_per_language)
        .distinct()
        .orderBy("place", "lang")
        .limit(settings.max_rows)
    )
    bags_udf = arrays.text_udf(
        build_bags, "array<struct<buckets: array<int>, shares: array<float>>>"
    )
    exploded_df = sample_df.select(
        "place", "lang", F.posexplode_outer(bags_udf("text")).alias("n", "bag")
    )
    return exploded_df.select("place", "lang", "n", "bag.*")


def _zero_embeddings() -> np.ndarray:
    return np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32)


def _train_sgd(
    examples: pa.Table, settings: TrainingSettings
) -> tuple[tuple[str, ...], np.ndarray, np.ndarray]:
    """Train with SGD and return the languages, embeddings and output weights.

    Unseen subwords keep a zero embedding.
    """
    examples = examples.sort_by(
        [(name, "ascending") for name in ("place", "lang", "n")]
    )
    languages = tuple(sorted(examples["lang"].unique().to_pylist()))
    rng = np.random.default_rng(settings.seed)
    embeddings = _zero_embeddings()
    weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, len(languages))
    ).astype(np.float32)
    labels = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()
    all_buckets, all_freqs = (
        examples[name].to_numpy() for name in ("buckets", "shares")
    )
    epochs = max(-(-settings.steps // len(labels)), 2)
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        buckets = all_buckets[example_index]
        freqs = all_freqs[example_index]
        vectors = embeddings[buckets]
        hidden = freqs @ vectors
        logits = hidden @ weights
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[example_index]] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        # Scale the update so that the mean embedding's step is independent of the subword count.
        update_scale = freqs / max(freqs @ freqs, 1e-9)
        embeddings[buckets] = vectors - np.outer(update_scale, weights @ error)
        weights -= np.outer(hidden, error) / _EMBEDDING_DIM
    return languages, embeddings, weights
