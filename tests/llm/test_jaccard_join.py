import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citydesk.llm import jaccard_join, queries, shingles
from citydesk.llm.components import connected_components
from citydesk.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from citydesk.llm.prefix_tree import OrderedSets, find_similar_sets
from citydesk.llm.rows import WORD
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)


def make_ngram_set(text, width):
    words = re.findall(WORD, (text or "").encode().lower().decode())
    window_starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in window_starts)


def brute_force_similar_pairs(sets, threshold):
    return {
        (left, right): Fraction(overlap, len(a) + len(b) - overlap)
        for (left, a), (right, b) in combinations(sorted(sets.items()), 2)
        if min(len(a), len(b)) >= float(threshold) * max(len(a), len(b)) - 1e-9
        and (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    }


def find_component_roots(nodes, edges):
    neighbours, roots = defaultdict(set), {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def generate_near_duplicates(seed):
    """Generate near-duplicate clusters with shared boilerplate, some built from chained edits."""
    rng, texts = random.Random(seed), []
    for cluster_id, cluster_size in enumerate([90, 40, 8, 5, 3, 2, 2, 1, 1]):
        members = [
            (
                generate_text("passage", 15)
                + " "
                + generate_text(cluster_id, rng.randint(10, 90))
            ).split()
        ]
        while len(members) < cluster_size:
            words = list(rng.choice(members[-3:] if cluster_id % 2 else members[:2]))
            for _ in range(rng.randrange(3)):
                index = rng.randrange(len(words))
                new_words = generate_text(rng.random(), rng.randrange(2)).split()
                words[index : index + rng.randrange(2)] = new_words
            members.append(words)
        texts += [" ".join(words) for words in members]
    texts += ["a b", "A  B", "b a", "a", "É", "é", "a b c d", "a b c d e"]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"),
    [(3, "0.9", 8), (5, "0.8", 1_024), (1, "0.5", 20)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, block_sets
):
    monkeypatch.setattr(jaccard_join, "_BROADCAST_GRAMS", 30)
    monkeypatch.setattr(shingles, "_GRAMS_PER_BUCKET", 500)
    texts = generate_near_duplicates(width)
    ngram_sets = {doc_id: make_ngram_set(text, width) for doc_id, text in texts.items()}
    links = brute_force_similar_pairs(ngram_sets, Fraction(threshold))
    roots = find_component_roots(ngram_sets, links)
    class_ids = find_component_roots(
        ngram_sets, [pair for pair, similarity in links.items() if similarity == 1]
    )

    join = JaccardJoin(
        documents(spark, list(texts.items())), width, float(threshold), block_sets
    )
    assert sorted(map(tuple, join.components().collect())) == [
        (doc_id, len(ngram_sets[doc_id]), roots[doc_id], class_ids[doc_id])
        for doc_id in sorted(ngram_sets)
    ]
    class_links = [
        (*pair, float(similarity))
        for pair, similarity in links.items()
        if {*pair} <= {*class_ids.values()}
    ]
    assert sorted(map(tuple, join.links().collect())) == class_links
    counts = Counter({row.doc_id: row.n_links for row in join.link_counts().collect()})
    assert counts == Counter(doc_id for pair in links for doc_id in pair)


def test_texts_just_below_threshold_are_pruned_before_prefix_tree(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "OrderedSets", None)
    template = (
        generate_text("form", 50)
        + " {0} "
        + generate_text("rest", 25)
        + " {0} "
        + generate_text("end", 25)
    )
    docs = documents(
        spark, [(doc_id, template.format(doc_id)) for doc_id in range(300)]
    )
    assert (
        JaccardJoin(docs, 3, 0.9)
        .components()
        .filter("doc_id != component_id")
        .isEmpty()
    )


def test_component_joins_keep_file_scan_count_bounded(spark, capsys):
    text = generate_text("copied", 200)
    docs = documents(spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(80)])
    components = JaccardJoin(docs).components()
    components.explain()
    assert 0 < capsys.readouterr().out.count("FileScan") <= 4
    assert [row.component_id for row in components.collect()] == [0] * 80


def test_sample_document_components_match_brute_force(spark, tables_dir):
    ngram_sets = {
        row.doc_id: make_ngram_set(row.text, 3)
        for row in load_sample_documents(spark, tables_dir)
    }
    roots = find_component_roots(
        ngram_sets, brute_force_similar_pairs(ngram_sets, Fraction(9, 10))
    )
    result = queries.near_duplicate_components(spark, tables_dir).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in result} == {
        doc_id: (len(ngrams), roots[doc_id]) for doc_id, ngrams in ngram_sets.items()
    }
    assert any(row.component_id != row.class_id for row in result)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_prefix_tree_finds_all_similar_pairs(sets, threshold):
    ordered = OrderedSets(
        np.array([g for s in sets for g in s]), np.array([len(s) for s in sets])
    )
    set_ids = np.arange(len(sets))
    expected = brute_force_similar_pairs(dict(enumerate(sets)), threshold)

    def find_pairs(indexed_ids, probe_ids):
        matches = find_similar_sets(ordered, indexed_ids, probe_ids, threshold)
        return sorted(
            (min(a, b), max(a, b)) for a, matched_ids, _ in matches for b in matched_ids
        )

    assert find_pairs(set_ids, None) == list(expected)
    assert find_pairs(set_ids[::2], set_ids[1::2]) == [
        (a, b) for a, b in expected if (a + b) % 2
    ]


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    ).collect()
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, roots)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_handles_edge_case_rows(spark, nothing_is_small):
    long_text = make_edge_case_rows()[3][1]
    rows = [
        *make_edge_case_rows(),
        (9100, "changed " + long_text),
        (9101, long_text[:1_000]),
        (9102, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = JaccardJoin(docs).components().collect()
    assert len(result) == len(rows)
    duplicate_to_root = {
        row.doc_id: row.component_id for row in result if row.component_id != row.doc_id
    }
    assert duplicate_to_root == {9007: 9006, 9100: 9004}
    assert {row.doc_id for row in result if row.n_shingles == 0} == {
        9001,
        9002,
        9003,
        9102,
    }


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (3, text),
        (5, text + " more"),
        (7, text),
        (8, generate_text(1, 50)),
        (9, ""),
        (None, text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "3",
        "8",
        "9",
        "None",
    ]


def test_empty_table(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.links().collect() == []
