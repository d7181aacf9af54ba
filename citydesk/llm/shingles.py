"""Word n-gram (shingle) sets for the Jaccard join, represented as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm import arrays
from citydesk.llm.rows import shuffle_partitions

# Number of n-grams processed together when searching for those that occur only once.
_GRAMS_PER_BUCKET = 2_000_000

# Sentinel set id for an n-gram that occurs in multiple texts.
_SHARED = 0


def set_summary(text: Column, width: int) -> Column:
    """Return a struct of the shingle set's ``size`` and 128-bit digest (``high`` and ``low``)."""

    def summarize(texts: pa.Array) -> pa.Array:
        return arrays.to_struct_array(**_summarize_sets(_shingle_sets(texts, width)))

    return arrays.text_udf(summarize, "size long, high long, low long")(text)


def shingle_set(text: Column, width: int) -> Column:
    """Return a struct of the text's :func:`set_summary` (``summary``) and shingle set (``grams``)."""

    def shingle(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, width)
        summary = arrays.to_struct_array(**_summarize_sets(sets))
        return arrays.to_struct_array(
            summary=summary, grams=pa.array(sets, pa.list_(pa.int64()))
        )

    schema = "summary struct<size: long, high: long, low: long>, grams array<long>"
    return arrays.text_udf(shingle, schema)(text)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = arrays.split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.rows, minlength=len(texts))
    # Zero-pad each text so that one with fewer than `width` words still fills a single window.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    positions = np.arange(len(words.codes)) + width * words.rows
    padded[positions] = arrays.hash_values(words.vocabulary)[words.codes]
    ngrams = arrays.window_hashes(padded, width).view(np.int64)
    window_counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    starts = arrays.lengths_to_offsets(word_counts + width)
    return [
        _distinct(ngrams[start : start + count])
        for start, count in zip(starts, window_counts)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _summarize_sets(sets: list[np.ndarray]) -> dict[str, np.ndarray]:
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return {"size": sizes, "high": digests[0::2], "low": digests[1::2]}


def count_unique_ngrams(
    texts: DataFrame, width: int, sample_fraction: float, total_ngrams: int
) -> DataFrame:
    """Count the n-grams unique to each text as ``private``, keyed by its set digest's ``high`` half.

    Of the ``total_ngrams``, only those in a fixed ``sample_fraction`` of the hash range are checked
    across all texts, so the count is a lower bound. N-grams are shuffled as lists of 32-bit keys,
    where a collision only lowers the bound. Both the map and reduce sides deduplicate
    incrementally, so a frequent n-gram cannot overload a task.
    """
    num_buckets = int(total_ngrams * sample_fraction / _GRAMS_PER_BUCKET) + 1

    def assign_buckets(ngrams: np.ndarray) -> np.ndarray:
        return (
            (ngrams.view(np.uint64) >> 32) * (num_buckets / sample_fraction / 2**32)
        ).astype(np.int64)

    def sample_ngrams(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sets = _shingle_sets(chunk, width)
        ngrams = np.concatenate(sets)
        summaries = _summarize_sets(sets)
        is_sampled = assign_buckets(ngrams) < num_buckets
        return (
            ngrams[is_sampled],
            np.repeat(summaries["high"], summaries["size"])[is_sampled],
        )

    def bucket_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in arrays.chunk_texts(batch["text"])
            if len(chunk)
        )
        for buffered in arrays.batch_by_row_count(
            map(sample_ngrams, chunks), _GRAMS_PER_BUCKET
        ):
            ngrams, set_ids = _merge_duplicate_keys(buffered)
            order = np.argsort(assign_buckets(ngrams), kind="stable")
            bucket_ids, lengths = np.unique(assign_buckets(ngrams), return_counts=True)
            list_arrays = (
                arrays.to_list_array(values[order], lengths)
                for values in (ngrams.astype("i4"), set_ids)
            )
            yield pa.record_batch(
                [bucket_ids.astype("i4"), *list_arrays], ["bucket", "keys", "holders"]
            )

    def find_unique_ngram_set_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            [batch[name].flatten().to_numpy() for name in ("keys", "holders")]
            for batch in batches
        )
        keys = np.zeros(0, np.int32)
        set_ids = np.zeros(0, np.int64)
        for buffered in arrays.batch_by_row_count(chunks, _GRAMS_PER_BUCKET):
            keys, set_ids = _merge_duplicate_keys([(keys, set_ids), *buffered])
        yield pa.record_batch({"high": set_ids[set_ids != _SHARED]})

    return (
        texts.select("text")
        .mapInArrow(bucket_ngrams, "bucket int, keys array<int>, holders array<long>")
        .repartitionById(
            min(num_buckets, shuffle_partitions(texts.sparkSession)), "bucket"
        )
        .groupBy("bucket")
        .applyInArrow(find_unique_ngram_set_ids, "high long")
        .groupBy("high")
        .agg(F.count("*").alias("private"))
    )


def _merge_duplicate_keys(chunks: list) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (keys, set_ids) chunks by key, preserving order; duplicated keys get ``_SHARED``."""
    keys, set_ids = map(np.concatenate, zip(*chunks))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    set_ids[order[duplicates]] = _SHARED
    return np.delete(keys, order[duplicates + 1]), np.delete(
        set_ids, order[duplicates + 1]
    )
