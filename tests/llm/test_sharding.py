import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from citydesk.llm import queries
from citydesk.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    with_new_region,
)
from citydesk.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    load_sample_documents,
    with_conflicting_columns,
)

SHARD_TREE = build_uniform_tree(regions=3, racks=2, shards=2)
NUM_KEYS = 60_000


def count_key_moves(spark, old_tree, new_tree):
    """Count keys per (old shard, new shard) pair, including keys that do not move."""
    grouped = spark.range(NUM_KEYS).groupBy(
        shard_for_key(F.col("id"), old_tree), shard_for_key(F.col("id"), new_tree)
    )
    return {(old, new): count for old, new, count in grouped.count().collect()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_is_proportional_to_shard_weights(spark):
    tree = [replace(shard, weight=shard.number % 5) for shard in SHARD_TREE]
    total_weight = sum(shard.weight for shard in tree)
    expected = {
        (s.number, s.number): NUM_KEYS * s.weight / total_weight
        for s in tree
        if s.weight
    }
    assert count_key_moves(spark, tree, tree[::-1]) == pytest.approx(expected, rel=0.07)


def test_adding_region_moves_keys_only_to_new_shard(spark):
    moved_counts = Counter()
    for (old, new), count in count_key_moves(
        spark, SHARD_TREE, with_new_region(SHARD_TREE)
    ).items():
        moved_counts[new] += count * (old != new)
    assert dict(+moved_counts) == pytest.approx({12: NUM_KEYS / 13}, rel=0.05)


def test_keys_move_only_to_subtrees_with_increased_weight(spark):
    reweighted_shard = SHARD_TREE[5]
    new_tree = [
        replace(shard, weight=3) if shard == reweighted_shard else shard
        for shard in SHARD_TREE
    ]
    for old, new in (
        (SHARD_TREE[a], SHARD_TREE[b])
        for a, b in count_key_moves(spark, SHARD_TREE, new_tree)
        if a != b
    ):
        assert new.region == reweighted_shard.region
        if old.region == new.region:
            assert new.rack == reweighted_shard.rack
            assert old.rack != new.rack or new == reweighted_shard


def test_rebalancing_within_rack_does_not_affect_other_racks(spark):
    new_tree = [
        replace(SHARD_TREE[0], weight=0.5),
        replace(SHARD_TREE[1], weight=1.5),
        *SHARD_TREE[2:],
    ]
    assert [
        pair
        for pair in count_key_moves(spark, SHARD_TREE, new_tree)
        if pair[0] != pair[1]
    ] == [(0, 1)]


def test_shard_placement_on_sample_documents(spark, tables_dir):
    contents = {
        row.doc_id: row.text.encode()
        for row in load_sample_documents(spark, tables_dir)
    }
    placement_df = queries.shard_placement(spark, tables_dir)
    assert not re.search(
        "Python|Arrow|Pandas",
        placement_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = placement_df.collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(content) + 1, zlib.crc32(content))
        for doc_id, content in contents.items()
    }
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)


def test_shard_placement_matches_assign_shards_on_full_documents(spark, tables_dir):
    docs_df = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    placement_columns = "doc_id", "shard", "slot"
    expected = (
        assign_shards(docs_df, queries.SHARD_TREE).select(*placement_columns).collect()
    )
    actual = (
        queries.shard_placement(spark, tables_dir).select(*placement_columns).collect()
    )
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_handles_empty_and_edge_case_input(spark, rows):
    result = assign_shards(
        with_conflicting_columns(documents(spark, rows)), SHARD_TREE
    ).collect()
    assert [row.offset for row in result] == ["mine"] * len(rows)
    assert len({row.shard for row in result if row.doc_id == 9007}) <= 1
    assert_contiguous_slots(result)


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_shard_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)
