import heapq
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from citydesk.llm import queries
from citydesk.llm.mixing import (
    MixSettings,
    apportion_blocks,
    mix_sources,
    apply_mix,
    cyclic_weights,
    with_shard_quotas,
)
from citydesk.llm.rows import WORD
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)


def compute_expected_targets(sizes, weights=(5, 2, 1)):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = {
        source: weights[index % len(weights)] for index, source in enumerate(sources)
    }
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(
            source_weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if source_weights[source] * rate > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: source_weights[source] * rate for source in uncapped
            }
        capped |= newly_capped


def assert_meets_targets(mix, texts):
    sizes, sampled_words = Counter(), Counter()
    for row in mix:
        assert row.size == len(re.findall(WORD, texts[row.doc_id] or ""))
        assert 0 <= row.taken <= 3 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in mix:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert dict(sampled_words) == pytest.approx(targets, rel=0.01, abs=1)


def test_sample_sources_meet_their_targets(spark, tables_dir):
    texts = {row.doc_id: row.text for row in load_sample_documents(spark, tables_dir)}
    mix = queries.source_mix(spark, tables_dir)
    assert not re.search(
        "Python|Arrow|Pandas", mix._jdf.queryExecution().executedPlan().toString()
    )
    assert mix.count() == len(texts)
    assert_meets_targets(mix.collect(), texts)


def test_handles_edge_case_rows_and_exhausted_sources(spark):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 30), "en", "a" if n % 9 else "tiny") for n in range(40)
    ]
    rows.append((41, "", "en", "wordless"))
    docs = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(docs, cyclic_weights((5, 2, 1))).collect()
    assert len(mix) == len(rows)
    assert any(row.target == 3 * row.source_size > 0 for row in mix)
    assert_meets_targets(mix, {row[0]: row[1] for row in rows})


@pytest.mark.parametrize("seed", range(3))
def test_apportions_blocks_by_highest_quotient(spark, seed):
    rng = random.Random(seed)
    targets = {f"s{n:02}": 2_005.0 + 10 * rng.randrange(3) for n in range(30)}
    targets["large"] = rng.uniform(1e5, 9e5)
    sizes = {
        source: round(target / rng.choice([1, 3])) + 1
        for source, target in targets.items()
    }
    quotients = [
        (-target / (2 * block - 1), source)
        for source, target in targets.items()
        for block in range(1, 3 * sizes[source] // 10 + 1)
    ]
    top_quotients = heapq.nsmallest(int(sum(targets.values()) / 10 + 0.5), quotients)
    targets_df = spark.createDataFrame(
        [(source, sizes[source], target) for source, target in targets.items()],
        "source string, source_size long, target double",
    )
    plan = with_shard_quotas(
        apportion_blocks(targets_df, MixSettings(block_words=10)), 7
    ).collect()
    assert {row.source: row.blocks for row in plan} == Counter(
        source for _, source in top_quotients
    )
    blocks_per_shard = [sum(row.quotas[shard] for row in plan) for shard in range(7)]
    assert max(blocks_per_shard) - min(blocks_per_shard) <= 1
    assert all(
        sum(row.quotas) == row.blocks and max(row.quotas) - min(row.quotas) <= 1
        for row in plan
    )


def test_spans_balance_shards_and_use_all_words_before_repeating(spark):
    docs = documents(
        spark, [(n, generate_text(n, 5 + n % 40), "en", f"s{n % 3}") for n in range(90)]
    )
    mix = mix_sources(docs, cyclic_weights((5, 2, 1)), MixSettings(shards=4)).collect()
    words_per_shard = Counter()
    counts_by_source = defaultdict(set)
    for row in mix:
        sample_counts = [0] * row.size
        for span in row.spans:
            words_per_shard[span.shard] += span.words
            for word_index in range(span.first_word, span.first_word + span.words):
                sample_counts[word_index] += 1
        counts_by_source[row.source] |= set(sample_counts)
    assert max(words_per_shard.values()) - min(words_per_shard.values()) <= 1
    assert counts_by_source == {"s0": {1, 2}, "s1": {0, 1}, "s2": {0, 1}}


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    docs = documents(
        spark, [(n, generate_text(n, 20), "en", f"s{n % 3}") for n in range(90)]
    )

    def get_sampled_word_counts(df, seed=0):
        mix = mix_sources(df, cyclic_weights((5, 2, 1)), MixSettings(seed=seed))
        return {row.doc_id: row.taken for row in mix.collect()}

    baseline = get_sampled_word_counts(docs)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        get_sampled_word_counts(docs.repartition(5))
        == baseline
        != get_sampled_word_counts(docs, seed=1)
    )


def test_apply_mix_preserves_whole_documents_and_columns(spark):
    rows = [
        (n, generate_text(n, 20), "en", (None, "a", "off")[n % 3]) for n in range(90)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    weight = F.when(F.col("source").isNull(), 1).when(F.col("source") == "a", 2)
    mixed = apply_mix(docs, mix_sources(docs, weight))
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(docs.collect())
    assert Counter(row.source for row in mixed.collect()) == {"a": 60, None: 30}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_yields_zero_targets(spark, rows):
    mix = mix_sources(documents(spark, rows), cyclic_weights((1,))).collect()
    assert [(row.target, row.taken) for row in mix] == [(0.0, 0)] * len(rows)
