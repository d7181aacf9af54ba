"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Group documents with identical n-gram sets into classes and keep one representative per class.
2. Prune sets that have too many n-grams unique to their text to reach the threshold.
3. Sort n-grams into a global order, rarest first, for prefix filtering. Two similar sets must share
   an n-gram in their prefixes, so each prefix n-gram maps to a cell (a candidate group), and each
   set is replicated to all of its cells.
4. Index and search each cell's sets with a prefix tree; see :mod:`.prefix_tree`. Large cells are
   split into blocks, and each task processes a tile of one or two blocks.

N-grams are compared by 64-bit hash. There is no other approximation, and no match is dropped.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.columns import evaluate_once
from citydesk.llm import shingles
from citydesk.llm.components import connected_components
from citydesk.llm.prefix_tree import OrderedSets, find_similar_sets
from citydesk.llm.rows import unpack_row, pack_row
from citydesk.operators.joins import LookupTable, skew_join
from citydesk.operators.sizing import build_top_levels_filter
from citydesk.workspace import materialize

# Maximum number of frequent n-grams to broadcast, which avoids shuffling hot keys.
_BROADCAST_GRAMS = 2**16

# N-gram capacity of a block, regardless of how few sets it holds.
_NGRAMS_PER_BLOCK = 1_000_000

# Fraction of n-grams checked for uniqueness, as a multiple of the allowed unique fraction.
_UNIQUE_NGRAM_SEARCH_MARGIN = 3

# Sets per chunk in the first pass over a cell, and the minimum block count for large cells.
_PART_SETS = 64
_FEW_BLOCKS = 4


class JaccardJoin:
    """Find links in ``docs_df`` (doc_id, text): pairs with similarity of at least ``threshold``.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters
    lower-cased; a shorter text forms a single shingle. Texts are never truncated. Null or blank
    text has an empty set and matches nothing. The threshold is inclusive.

    Duplicate rows get identical results. A row with a null doc_id never represents a class: it
    joins the class of an identical set that has an ID, if there is one. Different texts that
    represent their classes under the same doc_id have their links merged. Empty input gives empty
    results, and other columns are ignored. ``sets_per_block`` bounds the work per task and does
    not affect the results.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        sets_per_block: int = 1_024,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1."
            )
        self._width = width
        self._block_sets = sets_per_block
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        docs_df = docs_df.select(F.col("doc_id").cast("long"), "text")
        summary = shingles.set_summary(F.col("text"), width).alias("summary")
        self._rows = materialize(docs_df.select("doc_id", summary), "jaccard-rows")
        self._classes = materialize(
            self._rows.filter(F.col("doc_id").isNotNull() & (F.col("summary.size") > 0))
            .groupBy("summary")
            .agg(F.min("doc_id").alias("class_id")),
            "jaccard-classes",
        )
        self._sets = materialize(self._hopeful_sets(docs_df), "jaccard-sets")
        self._cells = materialize(
            self._with_blocks(self._prefix_cells()), "jaccard-cells"
        )

    def members(self) -> DataFrame:
        """Return each row's doc_id, n_shingles and class_id (smallest doc_id with the same set)."""
        return skew_join(self._rows, self._classes, ["summary"]).select(
            "doc_id",
            F.col("summary.size").alias("n_shingles"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return all pairs of similar classes as (left, right, similarity), with left < right.

        Output is quadratic in the size of a near-duplicate group; :meth:`components` avoids this.
        """
        members_df = self._cells.withColumn("label", F.col("set.class_id"))
        num_blocks = F.col("blocks")
        tiles_df = _replicate_to_block_pairs(
            members_df, _hash_to_block(num_blocks), num_blocks, num_blocks
        )
        edges_df = self._search(
            tiles_df, _all_edges, "left long, right long, similarity double"
        )
        return edges_df.distinct()

    def link_counts(self) -> DataFrame:
        """Return :meth:`members` with n_links, the number of other rows that each row matches.

        Exact duplicates count as matches.
        """
        members_df = self.members()
        class_sizes_df = (
            members_df.filter(F.col("n_shingles") > 0).groupBy("class_id").count()
        )
        both_directions = F.array(F.array("left", "right"), F.array("right", "left"))
        edges_df = self.links().select(F.explode(both_directions).alias("ends"))
        neighbours_df = edges_df.select(
            F.col("ends")[0].alias("own"), F.col("ends")[1].alias("class_id")
        )
        neighbour_sizes_df = skew_join(
            neighbours_df, class_sizes_df, ["class_id"]
        ).select("own", "count")
        counts_df = (
            class_sizes_df.union(neighbour_sizes_df)
            .groupBy("class_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        joined_df = skew_join(members_df, counts_df, ["class_id"]).fillna(
            {"n_links": 0}
        )
        return joined_df.select(*members_df.columns, "n_links")

    def components(self) -> DataFrame:
        """Return :meth:`members` with component_id, the smallest doc_id in the connected component.

        Near duplicates are not compared pairwise. The first pass searches a large cell only within
        small chunks, using two overlapping hash partitionings, which is enough to connect a dense
        cluster. The second pass compares only the sets outside a cell's largest component against
        the whole cell.
        """
        num_chunks = F.greatest("blocks", F.ceil(F.col("sets") / _PART_SETS))
        is_large = num_chunks > 1
        salts = F.when(is_large, F.array(F.lit(1), F.lit(2))).otherwise(
            F.array(F.lit(1))
        )
        tiles_df = self._cells.withColumn("deal", F.explode(salts)).select(
            "set",
            "cell",
            F.col("deal").alias("first"),
            _hash_to_block(num_chunks, F.col("deal")).alias("second"),
            F.lit(True).alias("stored"),
            F.col("set.class_id").alias("label"),
        )
        members_df = self.members().withColumn("label", F.col("class_id"))
        roots_df = self._connect(tiles_df)
        # A skew join's plan repeats its left side three times, so materialize between joins.
        members_df = _relabel(materialize(members_df, "jaccard-labels"), roots_df)
        if not (large_cells_df := self._cells.filter(is_large)).isEmpty():
            labelled_df = _relabel(
                large_cells_df.withColumn("label", F.col("set.class_id")), roots_df
            )
            roots_df = self._connect(self._stray_tiles(labelled_df))
            members_df = _relabel(materialize(members_df, "jaccard-labels"), roots_df)
        return members_df.select(
            "doc_id", "n_shingles", F.col("label").alias("component_id"), "class_id"
        )

    def _may_miss(self, missing: Column, size: Column) -> Column:
        """Check whether a set can reach the threshold with ``missing`` of its n-grams unmatched."""
        return (
            size - missing
        ) * self._threshold.denominator >= size * self._threshold.numerator

    def _hopeful_sets(self, docs_df: DataFrame) -> DataFrame:
        """Return the candidate sets (set, grams) that could be similar to another set."""
        size = F.col("summary.size")
        total_ngrams = self._rows.agg(F.sum(size)).first()[0] or 0
        sample_fraction = min(
            max(_UNIQUE_NGRAM_SEARCH_MARGIN * float(1 - self._threshold), 0.01), 1.0
        )
        unique_counts_df = shingles.count_unique_ngrams(
            docs_df, self._width, sample_fraction, total_ngrams
        )
        candidates_df = (
            self._classes.filter(self._may_miss(F.lit(1), size + 1))
            .join(unique_counts_df, F.col("summary.high") == F.col("high"), "left")
            .filter(self._may_miss(F.coalesce("private", F.lit(0)), size))
            .groupBy(F.col("class_id").alias("doc_id"))
            .agg(F.collect_list("summary.low").alias("wanted"))
        )
        shingled_df = (
            LookupTable(candidates_df, ["doc_id"], measure=True)
            .join(docs_df, "inner")
            .withColumn(
                "found", evaluate_once(shingles.shingle_set(F.col("text"), self._width))
            )
            .filter(F.array_contains("wanted", F.col("found.summary.low")))
        )
        set_key = F.struct(
            F.col("doc_id").alias("class_id"), "found.summary.low", "found.summary.size"
        )
        return shingled_df.select(set_key.alias("set"), "found.grams").dropDuplicates(
            ["set"]
        )

    def _prefix_cells(self) -> DataFrame:
        """Return (set, cell) rows for each set's prefix, with the remaining n-gram count ``left``.

        An n-gram's cell is the smallest class_id that contains it, so the many n-grams shared by
        near duplicates map to few cells. The global order is by log-scaled frequency, then by cell
        descending, which puts n-grams shared by chance with an unrelated document after those
        exclusive to the duplicates. N-grams unique to one set sort first and map to no cell.
        """
        set_grams_df = self._sets.select("set", F.explode("grams").alias("gram"))
        shared_grams_df = materialize(
            set_grams_df.groupBy("gram")
            .agg(
                F.floor(F.log2(F.count("*"))).alias("level"),
                F.min("set.class_id").alias("cell"),
            )
            .filter(F.col("level") > 0),
            "jaccard-order",
        )
        is_frequent = build_top_levels_filter(
            shared_grams_df, F.col("level"), _BROADCAST_GRAMS
        )
        frequent_df = F.broadcast(shared_grams_df.filter(is_frequent))
        ranked_df = set_grams_df.join(frequent_df, "gram").unionByName(
            set_grams_df.join(frequent_df, "gram", "left_anti").join(
                shared_grams_df.hint("shuffle_hash"), "gram"
            )
        )
        suffix_window = Window.partitionBy("set").orderBy(F.desc("level"), "cell")
        size = F.col("set.size")
        return materialize(
            ranked_df.groupBy("set", "level", "cell")
            .count()
            .withColumn("left", F.sum("count").over(suffix_window))
            .filter(self._may_miss(size - F.col("left"), size))
            .groupBy("set", "cell")
            .agg(F.max("left").alias("left")),
            "jaccard-prefixes",
        )

    def _blocks_for(self, num_sets: Column, grams: Column) -> Column:
        blocks_by_size = F.greatest(
            num_sets / self._block_sets, F.least(num_sets, grams / _NGRAMS_PER_BLOCK)
        )
        return F.ceil(
            F.greatest(
                blocks_by_size, F.least(num_sets / _PART_SETS, F.lit(_FEW_BLOCKS))
            )
        )

    def _with_blocks(self, members_df: DataFrame) -> DataFrame:
        """Apply a positional filter to cell members and add per-cell ``sets`` and ``blocks`` counts.

        The smaller set of a matching pair must have enough remaining n-grams to match a set of its
        own size, and the larger one enough to match the smallest such set. This prunes many texts
        that overlap but fall below the threshold, without comparing them.
        """
        size = F.col("set.size")
        overlap_ratio = self._threshold / (1 + self._threshold)

        def can_reach_overlap(other_size: Column) -> Column:
            return (
                F.col("left") * overlap_ratio.denominator
                >= (size + other_size) * overlap_ratio.numerator
            )

        smaller_sets_df = members_df.filter(can_reach_overlap(size))
        min_sizes_df = smaller_sets_df.groupBy("cell").agg(F.min(size).alias("least"))
        members_df = materialize(
            skew_join(members_df, min_sizes_df, ["cell"], "inner").filter(
                can_reach_overlap(F.col("least"))
            ),
            "jaccard-members",
        )
        cell_stats_df = (
            members_df.groupBy("cell")
            .agg(F.count("*").alias("sets"), F.sum(size).alias("grams"))
            .filter(F.col("sets") > 1)
            .withColumn("blocks", self._blocks_for(F.col("sets"), F.col("grams")))
        )
        return skew_join(
            members_df.select("set", "cell"), cell_stats_df, ["cell"], "inner"
        )

    def _stray_tiles(self, members_df: DataFrame) -> DataFrame:
        """Build tiles that compare sets outside a cell's largest component with the whole cell."""
        members_df = materialize(
            members_df.select("set", "cell", "label"), "jaccard-large-cells"
        )
        num_sets = F.col("sets")
        num_grams = F.col("grams")
        largest = F.col("main")
        cell_stats_df = (
            members_df.groupBy("cell", "label")
            .agg(F.count("*").alias("sets"), F.sum("set.size").alias("grams"))
            .groupBy("cell")
            .agg(
                F.max(F.struct(num_sets, num_grams, "label")).alias("main"),
                F.sum(num_sets).alias("sets"),
                F.sum(num_grams).alias("grams"),
            )
            .filter(num_sets > largest.sets)
        )
        residual_blocks = self._blocks_for(
            num_sets - largest.sets, num_grams - largest.grams
        )
        component_blocks = self._blocks_for(largest.sets, largest.grams)
        is_residual = F.col("label") != largest.label
        block_id = F.when(is_residual, _hash_to_block(residual_blocks)).otherwise(
            residual_blocks + _hash_to_block(component_blocks)
        )
        members_df = skew_join(members_df, cell_stats_df, ["cell"], "inner")
        return _replicate_to_block_pairs(
            members_df, block_id, residual_blocks, residual_blocks + component_blocks
        )

    def _connect(self, tiles_df: DataFrame) -> DataFrame:
        return connected_components(
            self._search(tiles_df, _spanning_edges, "left long, right long")
        )

    def _search(
        self, tiles_df: DataFrame, build_edges: Callable, schema: str
    ) -> DataFrame:
        """Join sets to their tiles (cell, first, second) and run a prefix tree search per tile."""
        threshold = self._threshold

        def search_tile(tile: pa.Table) -> pa.Table:
            sizes = pc.list_value_length(tile["grams"]).to_numpy()
            sets = OrderedSets(pc.list_flatten(tile["grams"]).to_numpy(), sizes)
            is_indexed = tile["stored"].to_numpy()
            probes = None if is_indexed.all() else np.flatnonzero(~is_indexed)
            matches = find_similar_sets(
                sets, np.flatnonzero(is_indexed), probes, threshold
            )
            return build_edges(matches, tile["label"].to_numpy(), sets.sizes)

        tile_sets_df = self._sets.join(tiles_df.hint("shuffle_hash"), "set").drop("set")
        return tile_sets_df.groupBy("cell", "first", "second").applyInArrow(
            search_tile, schema
        )


def _hash_to_block(num_blocks: Column, *salt: Column) -> Column:
    return F.pmod(F.xxhash64("set", *salt), num_blocks)


def _replicate_to_block_pairs(
    members_df: DataFrame,
    block_id: Column,
    num_active_blocks: Column,
    num_blocks: Column,
) -> DataFrame:
    """Replicate each set to the block pairs that include its block.

    Only pairs with at least one block among the first ``num_active_blocks`` are generated.
    """
    members_df = members_df.withColumn("block", block_id)
    num_pairs = F.when(F.col("block") < num_active_blocks, num_blocks).otherwise(
        num_active_blocks
    )
    return members_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_pairs - 1))
    ).select(
        "set",
        "cell",
        F.least("block", "partner").alias("first"),
        F.greatest("block", "partner").alias("second"),
        (F.col("block") <= F.col("partner")).alias("stored"),
        "label",
    )


def _relabel(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = skew_join(rows, roots_df.withColumnRenamed("node", "label"), ["label"])
    return joined_df.withColumn("label", F.coalesce("root", "label")).drop("root")


def _all_edges(matches: Iterator, labels: np.ndarray, sizes: np.ndarray) -> pa.Table:
    edge_batches = [(labels[:0], labels[:0], np.zeros(0))]
    for indexed, probes, overlap in matches:
        endpoints = labels[indexed], labels[probes]
        union_size = sizes[indexed] + sizes[probes] - overlap
        edge_batches.append(
            (np.minimum(*endpoints), np.maximum(*endpoints), overlap / union_size)
        )
    left, right, similarity = map(np.concatenate, zip(*edge_batches))
    return pa.table({"left": left, "right": right, "similarity": similarity}).filter(
        left < right
    )


def _spanning_edges(
    matches: Iterator, labels: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Return at most one edge per set, to the smallest label reachable within the tile."""
    roots = labels.copy()
    for indexed, probes, _ in matches:
        matched_roots = roots[np.append(probes, indexed)]
        min_root = matched_roots.min()
        if len(roots_to_merge := matched_roots[matched_roots > min_root]):
            roots[np.isin(roots, roots_to_merge)] = min_root
    return pa.table({"left": roots, "right": labels}).filter(roots != labels)


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each :class:`JaccardJoin` component.

    Rows that share a doc_id are kept or dropped together and deduplicated by text. Blank texts
    match nothing, and rows with a null doc_id are always kept. All columns are preserved.
    """
    affected_ids_df = (
        JaccardJoin(docs_df, width, threshold)
        .components()
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
            F.count("*").alias("n"),
        )
        .filter(~F.col("stays") | (F.col("n") > 1))
        .drop("n")
    )
    flagged_df = LookupTable(affected_ids_df, ["doc_id"], measure=True).join(
        docs_df.select(pack_row(docs_df), "doc_id")
    )
    unaffected_df = flagged_df.filter(F.col("stays").isNull()).select("row")
    deduplicated_df = (
        flagged_df.filter("stays")
        .select("*", "row.text")
        .dropDuplicates(["doc_id", "text"])
    )
    return unpack_row(unaffected_df.union(deduplicated_df.select("row")))
