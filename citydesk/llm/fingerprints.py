"""Locality-sensitive text fingerprints based on quartile digests of byte triplets.

A five-byte window slides over the text. Its last byte forms a triplet with each pair of the other
four, and each triplet is hashed into a bucket and counted. The digest encodes the log-scaled text
length, the quartile ratios of the bucket counts, and the quartile of each bucket.
The scheme follows Oliver, Cheng and Chen, "TLSH: a locality sensitive hash" (2013), but the digests
are not compatible with TLSH.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from citydesk.llm.arrays import text_udf

_WINDOW = 5
_BUCKET_BITS = 8
_BUCKETS = 2**_BUCKET_BITS
_HEADER_BYTES = 3
_DIGEST_BYTES = _HEADER_BYTES + _BUCKETS // 4
_CODE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
_LENGTH_STEPS_PER_DOUBLING = 8

# Cost of a bucket differing by 0, 1, 2 or 3 quartiles between two digests.
_QUARTILE_COST = np.array([0, 1, 2, 6])[abs(np.arange(4)[:, None] - np.arange(4))]

# Difference cap and score weight for each header field: length and the two quartile ratios.
_HEADER_FULL_GAP = np.array([4 * _LENGTH_STEPS_PER_DOUBLING, 128, 128])
_HEADER_WEIGHTS = np.array([0.15, 0.025, 0.025])


def quartile_digest(text: Column) -> Column:
    """Return a fingerprint of the full text, whatever its length, as 134 hexadecimal digits.

    Identical texts, including duplicate rows, get identical fingerprints, and null is treated as
    empty. A bucket count on a quartile boundary falls in the lower quartile. The expression reads
    no other columns and supports empty DataFrames.
    """
    return text_udf(_compute_digests, "string")(text)


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between two fingerprints, from 0 (equal) to 1; null if either is null."""
    return F.arrow_udf(_compute_distances, "double")(left, right)


def digest_similarity(left: Column, right: Column) -> Column:
    return 1.0 - digest_distance(left, right)


def _compute_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_compute_digest, texts.cast(pa.binary()).to_pylist()), pa.string()
    )


def _compute_digest(data: bytes) -> str:
    counts = _bucket_counts(data)
    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    log_length = int(np.log2(len(data) + 1) * _LENGTH_STEPS_PER_DOUBLING)
    ratios = 255 * quartiles[:2] // max(quartiles[2], 1)
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4)
    return bytes(
        [log_length, *ratios.tolist(), *(codes << _CODE_SHIFTS).sum(axis=1).tolist()]
    ).hex()


def _bucket_counts(data: bytes) -> np.ndarray:
    # Left-pad with zeros so every byte has a full window and very short texts still yield triplets.
    padded = np.frombuffer(bytes(_WINDOW - 1) + data, np.uint8).astype(np.uint32)
    middle_bytes = padded << 8
    high_bytes = padded[_WINDOW - 1 :] << 16
    counts = np.zeros(_BUCKETS, np.int64)
    for salt, (first, second) in enumerate(combinations(range(_WINDOW - 1), 2)):
        triplets = high_bytes | middle_bytes[first : first + len(data)]
        triplets |= padded[second : second + len(data)]
        triplets |= salt << 24
        triplets *= 0x9E3779B1
        triplets >>= 32 - _BUCKET_BITS
        counts += np.bincount(triplets, minlength=_BUCKETS)
    return counts


def _unpack_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode hex digests into header bytes and per-bucket quartile codes."""
    hex_digits = "".join(digests.fill_null("00" * _DIGEST_BYTES).to_pylist())
    packed = np.frombuffer(bytes.fromhex(hex_digits), np.uint8).reshape(
        len(digests), _DIGEST_BYTES
    )
    codes = (packed[:, _HEADER_BYTES:, None] >> _CODE_SHIFTS) & 3
    return packed[:, :_HEADER_BYTES].astype(np.int64), codes.reshape(
        len(digests), _BUCKETS
    )


def _compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    (left_header, left_codes), (right_header, right_codes) = _unpack_digests(
        left
    ), _unpack_digests(right)
    cost = _QUARTILE_COST[left_codes, right_codes].mean(axis=1)
    # Short texts leave most buckets empty, so most of their codes match. Normalise by the expected
    # cost of randomly paired buckets so that unrelated short texts do not look similar.
    left_freqs, right_freqs = (
        (codes[:, :, None] == np.arange(4)).mean(axis=1)
        for codes in (left_codes, right_codes)
    )
    expected_cost = (left_freqs @ _QUARTILE_COST * right_freqs).sum(axis=1)
    bucket_distance = np.minimum(cost / np.maximum(expected_cost, 1e-9), 1)
    header_distance = np.minimum(abs(left_header - right_header) / _HEADER_FULL_GAP, 1)
    distance = header_distance @ _HEADER_WEIGHTS + bucket_distance * (
        1 - _HEADER_WEIGHTS.sum()
    )
    null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)
    return pa.array(np.minimum(distance, 1.0), mask=null_mask)
