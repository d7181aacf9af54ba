"""SentencePiece encoding and decoding of a corpus.

Each distinct word is tokenized once by :mod:`.piece_lattice`, regardless of its frequency, and is
then identified by a 64-bit hash. Token ids for a bounded number of frequent words are sent to every
task; those for all other words are fetched with a join. For that join, each text is shuffled as
compressed word indices.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from citydesk.functions.columns import named
from citydesk.llm import arrays
from citydesk.llm.piece_lattice import build_lexicon, concatenate_runs
from citydesk.llm.piece_model import PieceModel
from citydesk.llm.rows import null_to_empty, unpack_row, pack_row
from citydesk.operators.sizing import build_top_levels_filter
from citydesk.workspace import materialize

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROWS_PER_BATCH = 250
_WORDS_PER_BATCH = 1_500_000
_SPARK_HASH_SEED = 42

# Below this frequency, joining a word is cheaper than broadcasting it.
_MIN_WORD_FREQUENCY = 3


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    frequent_words: int = 2**20,
) -> DataFrame:
    """Replace ``text_col`` with ``token_ids``, the text's SentencePiece token ids.

    ``round_trip`` is true if decoding the ids reproduces the text exactly. No BOS or EOS token is
    added, and texts are never truncated. A null or empty text has no ids. Each input row, including
    duplicates, produces one output row, and empty input gives empty output. Other columns are
    preserved unless they collide with the two new names. Tied merges are applied leftmost first.

    At most ``frequent_words`` words are collected and broadcast; the limit does not affect results.
    The model's user-defined symbols get no special handling.
    """
    text_expr = null_to_empty(named(text_col))
    word_counts = _count_words(docs.select(text_expr.alias("text")), model)
    with _shuffle_file_cleanup(docs.sparkSession):
        lexicon = materialize(build_lexicon(word_counts, model), "lexicon")
    in_top_levels = build_top_levels_filter(
        lexicon, F.floor(4 * F.log2("n")), frequent_words
    )
    is_frequent = in_top_levels & (F.col("n") >= _MIN_WORD_FREQUENCY)
    word_lookup, frequent_ids = _build_word_lookup(lexicon.filter(is_frequent))
    word_lookup = docs.sparkSession.sparkContext.broadcast(word_lookup)
    pa.default_memory_pool().release_unused()

    def hash_rare_words(texts: pa.Array) -> pa.Array:
        words = model.words(texts)
        hashes, indices = _look_up_words(words.vocabulary, word_lookup.value)
        is_rare = (indices == 0)[words.codes]
        lengths = np.bincount(words.rows[is_rare], minlength=len(texts))
        return arrays.to_list_array(hashes[words.codes[is_rare]], lengths)

    def pack_words(texts: pa.Array) -> pa.Array:
        words = model.words(texts)
        _, indices = _look_up_words(words.vocabulary, word_lookup.value)
        return _compress_word_indices(
            indices[words.codes], np.bincount(words.rows, minlength=len(texts))
        )

    join_keys = F.xxhash64(text_expr).alias("high"), F.hash(text_expr).alias("low")
    rare_words = docs.select(
        *join_keys,
        arrays.text_udf(hash_rare_words, "array<long>")(text_expr).alias("hashes"),
    )
    rare_ids = _ids_per_text(
        materialize(rare_words, "rare-words"), lexicon.filter(~is_frequent)
    )
    packed = arrays.text_udf(pack_words, "numbers binary, has_rare boolean")(
        text_expr
    ).alias("coded")
    # Heavily duplicated texts have no rare words, so salt their key by partition id to avoid skew.
    salted_key = F.when(F.col("coded.has_rare"), F.col("low")).otherwise(
        F.spark_partition_id()
    )
    joined = (
        docs.select(pack_row(docs, without=[text_col]), *join_keys, packed)
        .select("row", "high", salted_key.alias("low"), "coded.numbers")
        .join(rare_ids.hint("merge"), ["high", "low"], "left")
    )
    unknown_id = model.processor.unk_id()
    decode = _make_decoder(model)

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (chunk for batch in batches for chunk in _iter_batches(batch)):
            ids = _merge_unknown(
                _assemble_token_ids(rows["numbers"], rows["rare_ids"], frequent_ids),
                unknown_id,
            )
            hashes = [
                xxhash.xxh64_intdigest(text, _SPARK_HASH_SEED) for text in decode(ids)
            ]
            round_trip = (
                np.array(hashes, np.uint64).view(np.int64) == rows["high"].to_numpy()
            )
            yield pa.record_batch(
                {"row": rows["row"], "token_ids": ids, "round_trip": round_trip}
            )

    schema = StructType([joined.schema["row"]])
    schema.add("token_ids", ArrayType(IntegerType())).add("round_trip", BooleanType())
    return unpack_row(
        joined.mapInArrow(assemble_batches, schema), "token_ids", "round_trip"
    )


def decode_pieces(token_ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text in the model's normalized form.

    Null input returns null. Control ids, null ids and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes become U+FFFD. As in SentencePiece, U+2581 decodes to a space.
    """
    to_bytes = _make_decoder(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        texts = [
            text.decode(errors="replace")
            for batch in _iter_batches(id_lists)
            for text in to_bytes(batch)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return F.arrow_udf(decode, "string")(token_ids)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], list[bytes]]:
    surfaces = model.surfaces()
    prefix = model.prefix.encode()

    def to_bytes(id_lists: pa.Array) -> list[bytes]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces)))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = pc.binary_join(
            arrays.to_list_array(surfaces.take(valid_ids).fill_null(b""), lengths), b""
        )
        return [text.removeprefix(prefix) for text in joined.to_pylist()]

    return to_bytes


def _iter_batches(rows: pa.Array | pa.RecordBatch) -> Iterator:
    return (
        rows.slice(start, _ROWS_PER_BATCH)
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    )


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a job ends instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, True)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _count_words(texts: DataFrame, model: PieceModel) -> DataFrame:
    """Return partial word counts, pre-aggregated within each task in bounded batches."""
    arrays.limit_batch_size(texts.sparkSession)

    def merge_counts(
        partial_counts: list[tuple[pa.Array, np.ndarray]],
    ) -> pa.RecordBatch:
        words, counts = zip(*partial_counts)
        merged = pa.concat_arrays(words).dictionary_encode()
        sums = np.bincount(merged.indices.to_numpy(), np.concatenate(counts))
        return pa.record_batch({"word": merged.dictionary, "n": sums.astype(np.int64)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_chunks = (
            model.words(chunk)
            for batch in batches
            for chunk in arrays.chunk_texts(batch["text"])
        )
        partial_counts = (
            (words.vocabulary, np.bincount(words.codes)) for words in word_chunks
        )
        yield from map(
            merge_counts, arrays.batch_by_row_count(partial_counts, _WORDS_PER_BATCH)
        )

    return texts.mapInArrow(count_partition, "word string, n long")


def _build_word_lookup(
    words: DataFrame,
) -> tuple[tuple[np.ndarray, np.ndarray], pa.ListArray]:
    """Return a (sorted hashes, word indices) lookup and the token ids for each word index.

    Indices start at 1 for the most frequent word; 0 is reserved for words not in the lookup.
    """
    frequent = words.orderBy(F.desc("n"), "hash").select("hash", "ids").toArrow()
    hashes = frequent["hash"].to_numpy()
    order = np.argsort(hashes)
    ids = pa.concat_arrays(
        [pa.array([[]], _TOKEN_IDS_TYPE), *frequent["ids"].cast(_TOKEN_IDS_TYPE).chunks]
    )
    return (hashes[order], (order + 1).astype(np.uint32)), ids


def _look_up_words(
    words: pa.Array, word_lookup: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and index, using index 0 for words not in the lookup."""
    lookup_hashes, lookup_indices = word_lookup
    hashes = arrays.hash_values(words).view(np.int64)
    indices = np.zeros(len(words), np.uint32)
    if len(lookup_hashes):
        order = np.argsort(hashes)
        positions = np.minimum(
            lookup_hashes.searchsorted(hashes[order]), len(lookup_hashes) - 1
        )
        indices[order] = lookup_indices[positions] * (
            lookup_hashes[positions] == hashes[order]
        )
    return hashes, indices


def _ids_per_text(rare_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Collect the token ids of rare words for each text key, ordered by position in the text."""
    occurrences = rare_words.select(
        "high", "low", F.posexplode("hashes").alias("place", "hash")
    )
    sorted_words = F.sort_array(F.collect_set(F.struct("place", "ids")))
    return (
        occurrences.join(lexicon.hint("shuffle_hash"), "hash")
        # A text's words come from different tasks, so map-side aggregation would not help.
        .repartition("high", "low")
        .groupBy("high", "low")
        .agg(sorted_words.ids.alias("rare_ids"))
    )


def _compress_word_indices(indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
    """Compress each text's word indices as byte planes, least significant first."""
    compress = zstandard.ZstdCompressor(level=1).compress
    offsets = arrays.lengths_to_offsets(word_counts)
    sequences = [indices[start:end] for start, end in zip(offsets, offsets[1:])]
    byte_planes = (
        seq.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for seq in sequences
    )
    return arrays.to_struct_array(
        numbers=pa.array(map(compress, byte_planes), pa.binary()),
        has_rare=pa.array([not seq.all() for seq in sequences], pa.bool_()),
    )


def _assemble_token_ids(
    compressed: pa.Array, rare_ids: pa.Array, frequent_ids: pa.Array
) -> pa.ListArray:
    decompressed = map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())
    byte_planes = [
        np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in decompressed
    ]
    indices = np.concatenate(byte_planes, axis=1).T.copy().view("<u4").ravel()
    rare_ids = rare_ids.flatten().cast(_TOKEN_IDS_TYPE)
    positions = np.arange(len(indices))
    positions[indices == 0] = len(indices) + np.arange(len(rare_ids))
    ids_per_word = pa.concat_arrays([frequent_ids.take(indices), rare_ids]).take(
        positions
    )
    return concatenate_runs(ids_per_word, [planes.shape[1] for planes in byte_planes])


def _merge_unknown(id_lists: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown tokens within each text into one."""
    ids = id_lists.flatten().to_numpy()
    offsets = id_lists.offsets.to_numpy()
    duplicates = np.flatnonzero((ids[1:] == unknown_id) & (ids[:-1] == unknown_id)) + 1
    if not len(duplicates := np.setdiff1d(duplicates, offsets)):
        return id_lists
    lengths = np.diff(offsets - duplicates.searchsorted(offsets))
    return arrays.to_list_array(np.delete(ids, duplicates), lengths)
