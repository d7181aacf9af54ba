"""Mix sources to target weights using Sainte-Laguë apportionment of equal-sized word blocks.

1. Compute each source's target: its weighted share, capped at a multiple of its own size.
2. Split the mix into equal-sized blocks and allocate them to sources by highest quotient.
3. Distribute each source's blocks round-robin across shards, giving an integer quota per shard.
4. Arrange each source's documents in a ring in seeded order. Read blocks from the ring starting at
   a seeded block offset, so that no word is reused until all others have been used.

Everything is a DataFrame expression and nothing is collected to the driver. Steps 1 to 3 sort a few
rows per source in a single task; documents are spread across all tasks regardless of source size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.columns import deterministic_uniform
from citydesk.llm.rows import with_offsets, word_count
from citydesk.operators.joins import LookupTable, skew_join
from citydesk.workspace import materialize

# The block size is reduced until the smallest target spans this many blocks, so that rounding to
# whole blocks keeps every source within about 1% of its target.
_BLOCKS_IN_SMALLEST_TARGET = 200


@dataclass(frozen=True)
class MixSettings:
    budget_share: float = 1.0  # mix size as a multiple of the total input word count
    max_repeats: int = 3
    block_words: int = 2_048
    shards: int = 16
    seed: int = 0


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.array(*map(F.lit, weights))[source_index % len(weights)]


def mix_sources(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how much of each row of ``docs`` (doc_id, source, text) to include in the mix.

    ``weight`` is evaluated on one row per source, with the columns ``source`` and ``source_size``.
    The result has doc_id, source, size (word count), source_size, target (per source), taken (words
    selected, including repeats) and spans (shard, first_word and words per use of the document).

    Null is treated as a regular value in both source and doc_id. Texts are never truncated. Null
    or empty texts have size 0; nothing is selected from them or from sources without a positive
    weight. Duplicate rows count as separate documents. Quotient ties are broken by source order.
    The result is deterministic for the same rows and seed, and empty input gives empty output.
    Other columns are ignored.
    """
    size = word_count(F.col("text")).alias("size")
    sizes_df = materialize(docs.select("doc_id", "source", size), "mix-sizes")
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan_df = with_source_targets(sources_df.withColumn("weight", weight), settings)
    plan_df = with_shard_quotas(apportion_blocks(plan_df, settings), settings.shards)
    plan_df = plan_df.withColumn("borders", _selected_blocks(settings.seed))

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source")
    sort_key = deterministic_uniform(F.lit(settings.seed), "doc_id", "size")
    keyed_df = sizes_df.withColumn("key", join_key)
    offsets_df = with_offsets(
        keyed_df, "key", sort_key, ["doc_id", "size"], F.col("size")
    )
    joined_df = LookupTable(
        plan_df.withColumn("key", join_key).drop("source"), ["key"], measure=True
    ).join(offsets_df)
    selected_words = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.words
    )
    return joined_df.withColumn("spans", _selected_spans(settings)).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        selected_words.alias("taken"),
        "spans",
    )


def _global_sum(column: Column | str) -> Column:
    return F.sum(column).over(Window.partitionBy())


def with_source_targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` to (source, source_size, weight), redistributing any excess over capacity.

    Sources saturate in order of capacity per unit weight. For each source, assuming all earlier
    ones are saturated gives a candidate rate of words per unit weight for the rest. The actual rate
    is the maximum of these candidates.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    capacity = F.when(
        weight > 0, F.col("source_size") * settings.max_repeats
    ).otherwise(0)
    saturation_window = Window.orderBy(F.try_divide(capacity, weight), "source")
    allocated = (
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - capacity
    )
    remaining_weight = (
        _global_sum(weight) - F.sum(weight).over(saturation_window) + weight
    )
    rate = F.try_divide(
        _global_sum("source_size") * settings.budget_share - allocated, remaining_weight
    )
    share = F.coalesce(weight * F.max("rate").over(Window.partitionBy()), F.lit(0.0))
    rates_df = sources_df.withColumn("rate", rate)
    return rates_df.withColumn("target", F.least(capacity.cast("double"), share)).drop(
        "rate"
    )


def apportion_blocks(targets_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``block_words`` and each source's number of ``blocks`` to (source, source_size, target).

    A source's k-th block has the quotient target / (2k - 1), and the highest quotients are
    selected. Each source's block count is known to within a margin, so only blocks within that
    margin are generated and ranked: a few per source, regardless of the mix size.
    """
    target = F.col("target")
    block_words = F.col("block_words")
    min_target = F.min(F.when(target > 0, target)).over(Window.partitionBy())
    block_size = F.least(
        F.floor(min_target / _BLOCKS_IN_SMALLEST_TARGET), F.lit(settings.block_words)
    )
    sized_df = targets_df.withColumn("block_words", F.greatest(block_size, F.lit(1)))

    ideal_blocks = target / block_words
    margin = (
        F.coalesce(F.try_divide(target, _global_sum(target)), F.lit(0.0))
        * _global_sum(F.lit(1))
        + 1
    )
    available_blocks = F.floor(
        F.col("source_size") * settings.max_repeats / block_words
    )
    bounds_df = sized_df.withColumns(
        {
            "certain": F.greatest(F.floor(ideal_blocks - margin), F.lit(0)),
            "most": F.when(
                target > 0, F.least(F.ceil(ideal_blocks + margin), available_blocks)
            ).otherwise(0),
        }
    ).withColumn("open", F.round(_global_sum(ideal_blocks)) - _global_sum("certain"))

    # Start at the last guaranteed block so that a source with no candidates still has a row.
    candidates_df = bounds_df.withColumn(
        "block", F.explode(F.sequence("certain", "most"))
    )
    quotient = F.when(
        F.col("block") > F.col("certain"), target / (2 * F.col("block") - 1)
    )
    rank_window = Window.orderBy(
        quotient.desc_nulls_last(), F.col("source").asc_nulls_last()
    )
    is_selected = quotient.isNotNull() & (
        F.row_number().over(rank_window) <= F.col("open")
    )
    return (
        candidates_df.withColumn("wins", is_selected)
        .groupBy(*sized_df.columns)
        .agg((F.min("certain") + F.count_if("wins")).alias("blocks"))
    )


def with_shard_quotas(plan_df: DataFrame, num_shards: int) -> DataFrame:
    """Add ``quotas``: the number of a source's ``blocks`` assigned to each shard.

    Blocks are assigned round-robin, so shards differ by at most one block, overall and per source.
    """
    blocks = F.col("blocks")
    block_offset = (
        F.sum(blocks).over(Window.orderBy(F.col("source").asc_nulls_last())) - blocks
    )

    def compute_quota(shard: Column) -> Column:
        has_extra_block = (
            F.pmod(shard - F.col("dealt"), num_shards) < blocks % num_shards
        )
        return F.floor(blocks / num_shards) + has_extra_block.cast("long")

    quotas = F.transform(F.sequence(F.lit(0), F.lit(num_shards - 1)), compute_quota)
    return (
        plan_df.withColumn("dealt", block_offset)
        .withColumn("quotas", quotas)
        .drop("dealt")
    )


def _selected_blocks(seed: int) -> Column:
    """Return each shard's start offset in the source's ring, followed by the final end offset."""
    block_words = F.col("block_words")
    first_block = F.floor(
        deterministic_uniform(F.lit(seed), "source")
        * F.col("source_size")
        / block_words
    )

    def append_boundary(boundaries: Column, quota: Column) -> Column:
        return F.array_append(
            boundaries, F.element_at(boundaries, -1) + quota * block_words
        )

    return F.aggregate("quotas", F.array(first_block * block_words), append_boundary)


def _selected_spans(settings: MixSettings) -> Column:
    """Return a document's overlap with each shard's block range, for each pass over its source."""
    boundaries = F.col("borders")
    shards = F.sequence(F.lit(0), F.lit(settings.shards - 1))

    def build_epoch_spans(epoch: Column) -> Column:
        doc_start = F.col("offset") + epoch * F.col("source_size")

        def span_start(shard: Column) -> Column:
            return F.greatest(boundaries[shard] - doc_start, F.lit(0))

        def span_length(shard: Column) -> Column:
            return F.least(boundaries[shard + 1] - doc_start, "size") - span_start(
                shard
            )

        def build_span(shard: Column) -> Column:
            fields = {
                "shard": shard,
                "first_word": span_start(shard),
                "words": span_length(shard),
            }
            return F.struct(*[value.alias(name) for name, value in fields.items()])

        return F.transform(
            F.filter(shards, lambda shard: span_length(shard) > 0), build_span
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(settings.max_repeats)), build_epoch_spans
        )
    )


def apply_mix(docs: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``mix_df`` selects it, preserving all columns.

    Texts are never split: a partially selected document at either end of its source's block range
    is included if at least half of it was selected. Rows with the same doc_id and source get the
    same repeat count.
    """
    join_key = F.struct("doc_id", "source")
    repeat_count = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    repeats_df = (
        mix_df.groupBy(join_key.alias("key"))
        .agg(repeat_count.alias("times"))
        .filter(F.col("times") > 0)
    )
    keyed_df = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    selected_df = skew_join(
        keyed_df, materialize(repeats_df, "mix-repeats"), ["key"], "inner"
    )
    return selected_df.select("row", F.explode(F.sequence(F.lit(1), "times"))).select(
        "row.*"
    )
