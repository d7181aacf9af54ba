"""Encode words using Viterbi search over a relational lattice.

Each word is exploded into substrings up to the maximum piece length and joined to the piece table.
The matches are grouped by word to form the lattice edges, and ``aggregate`` folds them from left to
right to find the minimum-cost path to each position.

A path is an array of numbers: its cost followed by one marker per piece. The best path is the
lexicographically smallest array. For a unigram model the cost is a single number, the sum of the
pieces' negative log probabilities. BPE scores are merge ranks, which cannot be meaningfully summed,
so the cost is instead the sorted list of merges that build the pieces. Because BPE always applies
the best available merge, its output has the smallest such list.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import evaluate_once
from citydesk.llm import arrays
from citydesk.llm.piece_model import (
    POSITION_BITS,
    POSITION_SHIFT,
    PieceModel,
    code_points,
)
from citydesk.llm.rows import shuffle_partitions

# A marker is greater than any cost. It bit-packs the piece's position, length and id.
_MARK = 1 << 62
_LENGTH_SHIFT = POSITION_SHIFT - POSITION_BITS

# Sentinel that terminates every merge list, so that a longer list sorts before its own prefix.
_NO_MORE_MERGES = _MARK - 1


def build_lexicon(counts_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return (hash, ids, n) per word, given partial counts (word, n) of :meth:`PieceModel.words`.

    Words are shuffled once; their edges are then generated, grouped and folded within each
    partition. The piece table, which is the size of the model's vocabulary, is broadcast.
    """
    spark = counts_df.sparkSession
    word = F.col("word")
    end = F.col("end")
    costs = [
        [*cost, _MARK | len(piece) << _LENGTH_SHIFT | model.id_of(piece)]
        for piece, cost in model.costs.items()
    ]
    pieces_df = spark.createDataFrame(
        pa.table({"piece": list(model.costs), "cost": costs})
    )
    min_len = min(map(len, model.costs))
    max_len = max(map(len, model.costs))
    starts = F.sequence(
        F.greatest(end - max_len, F.lit(0)), F.greatest(end - min_len, F.lit(0))
    )
    is_edge = F.col("cost").isNotNull()
    lattices_df = (
        counts_df.repartition(shuffle_partitions(spark), "word")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("start", F.explode(starts))
        .withColumn("piece", word.substr(F.col("start") + 1, end - F.col("start")))
        .join(F.broadcast(pieces_df), "piece", "left")
        # Keep a row for words that have no edges.
        .filter(is_edge | (end == 1))
        .groupBy("word", "n")
        .agg(
            F.collect_list(F.when(is_edge, F.struct("start", "end", "cost"))).alias(
                "edges"
            )
        )
    )

    def build_entries(words: pa.Array, paths: pa.Array) -> pa.Array:
        hashes = arrays.hash_values(words).view(np.int64)
        return arrays.to_struct_array(
            hash=hashes, ids=_paths_to_token_ids(words, paths, model)
        )

    entry = F.arrow_udf(build_entries, "hash long, ids array<int>")("word", "path")
    paths_df = lattices_df.select(
        "word", "n", evaluate_once(_min_cost_path(model)).alias("path")
    )
    return paths_df.select(entry.alias("entry"), "n").select("entry.*", "n")


def _min_cost_path(model: PieceModel) -> Column:
    """Return the minimum-cost path through ``edges``. Characters no edge covers get no marker."""

    def add_cost(path: Column, cost: Column, *markers: Column) -> Column:
        return F.concat(
            F.array(path[0] + cost, *markers), F.slice(path, 2, F.size(path))
        )

    def extend_path(best_paths: Column, edge: Column) -> Column:
        position = F.shiftleft(edge.start.cast("long"), POSITION_SHIFT)
        if model.is_unigram:
            return add_cost(
                best_paths[edge.start], edge.cost[0], edge.cost[1] + position
            )
        positioned_costs = F.transform(edge.cost, lambda x: x + position)
        return F.sort_array(F.concat(best_paths[edge.start], positioned_costs))

    def append_best_path(best_paths: Column, end: Column) -> Column:
        def relax_edge(path: Column, edge: Column) -> Column:
            return F.when(
                edge.end == end, F.least(path, extend_path(best_paths, edge))
            ).otherwise(path)

        fallback_path = best_paths[end - 1]
        if model.is_unigram:
            fallback_path = add_cost(fallback_path, F.lit(model.unknown_cost))
        return F.array_append(
            best_paths, F.aggregate("edges", fallback_path, relax_edge)
        )

    initial_cost = F.lit(0 if model.is_unigram else _NO_MORE_MERGES)
    initial_paths = F.array(F.array(initial_cost)).cast("array<array<long>>")
    return F.element_at(
        F.aggregate(
            F.sequence(F.lit(1), F.length("word")), initial_paths, append_best_path
        ),
        -1,
    )


def _paths_to_token_ids(
    words: pa.Array, paths: pa.Array, model: PieceModel
) -> pa.Array:
    """Return the token ids for each path's pieces and the uncovered characters between them."""
    markers = paths.flatten().to_numpy()
    row_indices = pc.list_parent_indices(paths).to_numpy()
    markers, row_indices = (
        markers[markers >= _MARK] - _MARK,
        row_indices[markers >= _MARK],
    )
    word_offsets = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy())
    starts = word_offsets[row_indices] + (markers >> POSITION_SHIFT)
    ends = starts + (markers >> _LENGTH_SHIFT) % 2**POSITION_BITS

    # Encode each character as -1 - its code point, unless a piece starts at or covers it.
    tokens = -1 - code_points("".join(words.to_pylist())).astype(np.int64)
    tokens[starts] = markers % 2**_LENGTH_SHIFT
    start_counts, end_counts = (
        np.bincount(pos, minlength=len(tokens) + 1) for pos in (starts + 1, ends)
    )
    is_token_start = np.cumsum(start_counts - end_counts)[:-1] == 0

    tokens = pa.array(tokens[is_token_start]).dictionary_encode()
    distinct_tokens = tokens.dictionary.to_pylist()
    id_lists = [
        [token] if token >= 0 else model.character_ids(chr(-1 - token))
        for token in distinct_tokens
    ]
    ids = pa.array(id_lists, pa.list_(pa.int32())).take(tokens.indices)
    return concatenate_runs(
        ids, np.diff(arrays.lengths_to_offsets(is_token_start)[word_offsets])
    )


def concatenate_runs(lists: pa.ListArray, run_lengths: np.ndarray) -> pa.ListArray:
    """Concatenate each run of consecutive lists into a single list."""
    run_offsets = lists.offsets.to_numpy()[arrays.lengths_to_offsets(run_lengths)]
    return arrays.to_list_array(lists.flatten(), np.diff(run_offsets))
