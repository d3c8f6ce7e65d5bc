"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm import similarity
from rooftree.llm.components import connected_components
from rooftree.llm.signature_tree import cluster_sets, cluster_signatures, signature
from rooftree.llm.similarity import Similarity, cluster_near_duplicates
from rooftree.session import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_text,
    split_words,
)


def reference_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def cluster_by_similarity(sets: list[set], percent: int) -> list[int]:
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    )
    return reference_components(len(sets), edges)


def brute_force_clusters(
    texts: list[str | None], shingle_size: int, percent: int
) -> list[tuple]:
    sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(text, lower=True) for text in texts)
    ]
    return list(
        zip(range(len(sets)), map(len, sets), cluster_by_similarity(sets, percent))
    )


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate chains of near-duplicates above and below the similarity threshold.

    The result also includes texts that share only a passage.
    """
    rng = random.Random(seed)
    texts = [generate_text(i, rng.randrange(20, 90)) for i in range(4)]
    for i in range(260):
        words = replace_words(rng.choice(texts), rng.randrange(3), i).split()
        texts.append(" ".join(words[rng.randrange(2) :] + ["end"] * rng.randrange(2)))
    texts += [
        generate_text(99, 60) + generate_text(i, rng.randrange(1, 12))
        for i in range(100, 160)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(60)]
    return rng.sample(
        texts + EDGE_CASE_TEXTS * 2, len(texts) + 2 * len(EDGE_CASE_TEXTS)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9)), min_size=1, max_size=40), st.integers(30, 100)
)
def test_tree_pruning_has_no_false_negatives(sets, percent):
    cluster_ids = cluster_sets(
        [np.array(list(values), int) for values in sets], range(len(sets)), percent
    )
    assert [cluster_ids.get(i, i) for i in range(len(sets))] == cluster_by_similarity(
        sets, percent
    )


@pytest.mark.parametrize("percent", [20, 80, 100])
def test_signatures_of_any_length_have_no_false_negatives(percent):
    rng = np.random.default_rng(percent)
    pools = rng.integers(2**62, size=(12, 300))
    sets = [pool[: rng.integers(1, 300)] for pool in pools for _ in range(6)]
    cluster_ids = cluster_signatures(
        [*map(signature, sets)], [*map(len, sets)], range(len(sets)), percent
    )
    candidate_labels = [cluster_ids.get(i, i) for i in range(len(sets))]
    exact_labels = cluster_by_similarity([*map(set, sets)], percent)
    assert [candidate_labels[label] for label in exact_labels] == candidate_labels
    assert percent < 80 or all(
        i // 6 == label // 6 for i, label in enumerate(candidate_labels)
    )


def test_connected_components_handles_chains_and_hubs(spark):
    nodes = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[51:]),
        (7, 7),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = enumerate(reference_components(150, edges))
    assert sorted(actual) == [(node, label) for node, label in expected if label < node]


@pytest.mark.parametrize(
    "rule, cell_rows, broadcast_bytes",
    [(Similarity(4, 85), 256, BROADCAST_BYTES.default), (Similarity(5, 80), 2, 0)],
)
def test_clusters_match_brute_force(spark, configure, rule, cell_rows, broadcast_bytes):
    configure({BROADCAST_BYTES: broadcast_bytes})
    texts = make_near_duplicate_texts(cell_rows)
    clusters_df = cluster_near_duplicates(make_documents(spark, texts), rule, cell_rows)
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts, *rule)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original = generate_text(1, 120)
    rows_per_cell = Counter()
    texts = [replace_words(original, 1, i) for i in range(1500)] + [original] * 500

    def spy_join_cells(join, cells, wrapped=similarity._SimilarityJoin._join_cells):
        rows_per_cell.update(row.cell for row in cells.collect())
        return wrapped(join, cells)

    monkeypatch.setattr(similarity._SimilarityJoin, "_join_cells", spy_join_cells)
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), Similarity(4, 85), cell_rows=32
    )
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert (
        rows_per_cell.total() < 5 * len(texts) and max(rows_per_cell.values()) < 2 * 32
    )


def test_rows_are_deduplicated_before_similarity_join(spark, monkeypatch):
    text, row_counts = generate_text(1, 120), []

    def spy_components(join, wrapped=similarity._SimilarityJoin.components):
        row_counts.extend([join.texts.count(), join.sets.count()])
        return wrapped(join)

    monkeypatch.setattr(similarity._SimilarityJoin, "components", spy_components)
    clusters_df = cluster_near_duplicates(
        make_documents(spark, [replace_words(text, 1, 0)], *[(1, text)] * 1000)
    )
    assert Counter(row.component_id for row in clusters_df.collect()) == {0: 1001}
    assert row_counts == [2, 2]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()
