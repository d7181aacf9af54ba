"""Arrow and NumPy helpers for operators that process text in Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input text, so batches are processed in chunks.
_CHUNK_BYTES = 2 * 2**20

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order."""

    vocabulary: pa.Array
    codes: np.ndarray  # Vocabulary index of each word
    rows: np.ndarray  # Source row index of each word


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield one or more consecutive, size-bounded chunks of whole texts. Nulls become empty."""
    texts = texts.fill_null("")
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end].cast(pa.string())


def limit_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session already sets :data:`ARROW_BATCH_BYTES_CONF`.

    Several copies of each batch are held outside the JVM heap, where Spark does not track them,
    and ten thousand documents come close to the 64 MiB default.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 2 * _CHUNK_BYTES)


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk from :func:`chunk_texts`."""
    limit_batch_size(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunk_texts(texts)])

    return F.arrow_udf(apply, return_type)


def batch_by_row_count(chunks: Iterable[Sequence], min_rows: int) -> Iterator[list]:
    """Group consecutive chunks into batches of at least ``min_rows`` rows.

    Each chunk is a sequence of equal-length arrays. The final batch may be smaller.
    """
    batch, row_count = [], 0
    for chunk in chunks:
        batch.append(chunk)
        row_count += len(chunk[0])
        if row_count >= min_rows:
            yield batch
            batch, row_count = [], 0
    if batch:
        yield batch


def split_words(texts: pa.Array) -> Words:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy())


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    as_bytes = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's running hash with the hash of its next item."""
    mixed = (prefix_hashes ^ next_hashes) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_hashes(item_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive item hashes."""
    num_windows = max(len(item_hashes) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes = combine_hashes(hashes, item_hashes[offset : offset + num_windows])
    return hashes


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a duplicated value."""
    order = np.argsort(values)
    sorted_values = values[order]
    match_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = True
    return is_duplicate


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values, lengths) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()
