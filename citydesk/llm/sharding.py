"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets a score from a hash of the row's key and the child's name. Scores
are exponentially distributed with the child's weight as the rate, and the lowest is selected.
A child is therefore chosen in proportion to its weight, and its score is independent of its
siblings: a row only changes shard to enter or leave a subtree whose weight has changed.

All logic uses DataFrame expressions, with the tree embedded in the query plan as a literal.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, product
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import (
    deterministic_uniform,
    literal_array,
    named,
    evaluate_once,
)
from citydesk.llm.rows import unpack_row, pack_row, with_offsets

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Build equal-weight shards numbered from 0, with ``racks`` per region and ``shards`` per rack."""
    locations = product(range(regions), range(racks), range(shards))
    return [
        Shard(number, f"region-{region}", f"rack-{rack}")
        for number, (region, rack, _) in enumerate(locations)
    ]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree plus one shard in a new region, so that rows move only to the new shard.

    Adding a shard to an existing region would increase that region's weight, and some of the rows
    reassigned to the region would go to its existing shards.
    """
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(number, f"region-of-shard-{number}", "rack-0", weight)]


def shard_for_key(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for ``key``. Null is treated as a regular key."""
    active_shards = [shard for shard in tree if shard.weight > 0]
    if not active_shards or len({shard.number for shard in tree}) < len(tree):
        raise ValueError(
            "Shards need distinct numbers, and at least one a positive weight."
        )

    def select_child(children: Column, level: str) -> Column:
        def with_score(child: Column) -> Column:
            score = (
                -F.log1p(
                    -deterministic_uniform(
                        key, F.lit(seed), F.lit(level), child["name"]
                    )
                )
                / child.weight
            )
            return F.struct(score.alias("wait"), child.alias("child"))

        return F.array_min(F.transform(children, with_score)).child

    node_type = "struct<name: string, weight: double>"
    for _ in _LEVELS[1:]:
        node_type = (
            f"struct<name: string, weight: double, children: array<{node_type}>>"
        )
    node = F.struct(
        literal_array(_subtrees(active_shards, _LEVELS), node_type).alias("children")
    )
    for level in _LEVELS:
        node = select_child(node.children, level)
    return node["name"].cast("int")


def _subtrees(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    get_name = attrgetter(levels[0])
    nodes = []
    for name, group in groupby(sorted(shards, key=get_name), get_name):
        group = list(group)
        nodes.append(
            {"name": str(name), "weight": sum(shard.weight for shard in group)}
        )
        if levels[1:]:
            nodes[-1]["children"] = _subtrees(group, levels[1:])
    return nodes


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based position in the shard's seeded ordering.

    The shard depends only on the key, so rows with equal keys, including null, share a shard. The
    ordering depends on the whole row, which spreads even a hot key across all tasks; duplicate rows
    get adjacent slots. Texts pass through even if very long or missing, and empty input gives empty
    output. Other columns are preserved unless they collide with the two new names.
    """
    keyed = df.select(pack_row(df), named(key_col).alias("key"))
    sharded = keyed.withColumn(
        "shard", evaluate_once(shard_for_key(F.col("key"), tree, seed))
    )
    sort_key = deterministic_uniform(F.to_json("row"), F.lit(seed))
    ordered = with_offsets(sharded, "shard", sort_key, ["key"], F.lit(1))
    return unpack_row(ordered.withColumnRenamed("offset", "slot"), "shard", "slot")
