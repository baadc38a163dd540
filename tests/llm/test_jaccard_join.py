"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.errors import ConfigurationError
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.llm import jaccard_join
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similarity_classes,
)
from shelfcast.llm.lsh_forest import LSHForest
from shelfcast.llm.shingles import minhash_signatures, shingle_sets
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    tokens = {doc_id: (text or "").split() for doc_id, text in texts.items()}
    shingles = {
        i: {tuple(w[start : start + 5]) for start in range(max(len(w) - 4, 1))}
        for i, w in tokens.items()
        if w
    }
    roots, n_links = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for left_id, right_id in combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if 5 * n_shared >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            n_links[left_id] += 1
            n_links[right_id] += 1
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {doc_id: (roots[doc_id], n_links[doc_id]) for doc_id in texts}


def assert_equals_brute_force(docs, settings: JoinSettings = JoinSettings()) -> None:
    rows = find_similarity_classes(docs, settings).collect()
    expected = brute_force(
        dict(docs.filter("doc_id IS NOT NULL").select("doc_id", "text").collect())
    )
    assert len(rows) == len(expected)
    assert {row.doc_id: (row.class_id, row.n_links) for row in rows} == expected


def replace_random_words(tokens: list[str], seed: int, n_edits: int) -> str:
    edit_indices = random.Random(seed).sample(range(len(tokens)), n_edits)
    return " ".join(
        f"edit{seed}" if i in edit_indices else word for i, word in enumerate(tokens)
    )


def test_matches_brute_force_on_duplicates_chains_ties_and_edge_cases(spark):
    unique_tokens = [f"w{i}" for i in range(104)]
    base_tokens = words(1, 400)
    at_threshold = [
        " ".join(unique_tokens),
        " ".join(unique_tokens[:84]),
        " ".join(unique_tokens[21:]),
    ]
    chain = [
        " ".join(base_tokens[start : start + 200]) for start in (60, 0, 45, 15, 30)
    ]
    partial_overlaps = [
        f"{generate_text(2, 60)} {generate_text(seed, 30)}" for seed in range(10, 20)
    ]
    short_texts = ["two words", "two\n words", "two", "Two words"]
    texts = [
        *at_threshold,
        *chain,
        *chain[:2],
        *partial_overlaps,
        *short_texts,
        LONG_TEXT[5000:],
    ]
    assert_equals_brute_force(make_edge_case_documents(spark, documents(spark, texts)))


def test_finds_all_pairs_in_large_group_split_across_cells_and_batches(
    spark, spark_settings
):
    spark_settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.shelfcast.maxBroadcastRows": "0",
        }
    )
    base_tokens = words(3, 200)
    texts = [
        replace_random_words(base_tokens, seed, seed % 5) for seed in range(90)
    ] + [generate_text(seed, 50) for seed in range(60)]
    assert_equals_brute_force(documents(spark, texts), JoinSettings(cell_documents=16))


def test_dedup_skips_already_connected_pairs_but_finds_borderline_matches(
    spark, monkeypatch
):
    def count_and_screen(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_screen(assignments_df, *args)

    original_screen = jaccard_join.screen_seats
    assignment_counts = []
    base_tokens = words(3, 200)
    monkeypatch.setattr(jaccard_join, "screen_seats", count_and_screen)
    cluster = [replace_random_words(base_tokens, seed, 1) for seed in range(400)]
    texts = cluster + [
        replace_random_words(text.split(), seed, 4 + seed % 2)
        for seed, text in enumerate(cluster[:8], start=500)
    ]

    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), JoinSettings(cell_documents=10)
    )

    roots = {root for root, _ in brute_force(dict(enumerate(texts))).values()}
    assert (
        sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(roots)
        and 1 < len(roots) < 9
    )
    # Comparing all 40 cells pairwise would replicate each document 40 times.
    assert sum(assignment_counts) < 15 * len(texts)


@pytest.mark.parametrize(
    "texts",
    [[], [generate_text(1, 30), generate_text(2, 30)]],
    ids=["empty", "no links"],
)
def test_handles_input_without_similar_pairs(spark, texts):
    assert_equals_brute_force(documents(spark, texts))


def test_minhash_collision_rate_approximates_jaccard_similarity():
    token_lists = [
        [f"{pair_id}-{i}" for i in range(size)]
        for pair_id in range(300)
        for size in (104, 84)
    ]
    signatures = minhash_signatures(
        shingle_sets(pa.array(map(" ".join, token_lists)), 5), LSHForest().n_digits
    )
    collisions = signatures[::2] == signatures[1::2]
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions.reshape(-1, 6)[:, :5].all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.02
    )


def test_prefixes_shorten_for_higher_recall_and_in_sparse_nodes():
    assert [
        LSHForest(recall).required_prefix(0.8) for recall in (0.99, 0.9999, 0.9999999)
    ] == [6, 5, 3]
    with pytest.raises(ConfigurationError):
        LSHForest(n_trees=2).required_prefix(0.5)
    sparse_node = [[0, 1, 1, 1, digit, 0, 0] for digit in range(2)]
    dense_node = [[0, 2, 2, 2, 2, digit // 2, digit] for digit in range(5)]
    lengths, is_shared = LSHForest().prefix_lengths(
        np.array([[0] * 7, *sparse_node, *dense_node, [1] * 7]), 5
    )
    assert lengths[1:-1].tolist() == [3, 3, 5, 5, 5, 5, 5]
    assert is_shared[1:-1].tolist() == [True] * 6 + [False]


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges_df = create_local_dataframe(
        spark,
        [*pairwise(chain), *((200, leaf) for leaf in range(100, 130)), (7, 7)],
        "a long, b long",
    )
    expected = dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())
