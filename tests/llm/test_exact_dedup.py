"""Tests for exact deduplication, checked against grouping directly by normalised text."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfcast.llm.exact_dedup import (
    ChunkingSettings,
    build_chunk_manifests,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    )


@pytest.fixture
def docs(spark):
    text = generate_text(1, 900)
    variants = [
        text,
        text.replace(" ", "  "),
        text.replace(" ", "\n\t"),
        text + "x",
        "a\xa0b",
        "a b",
        "ab",
        "ba",
    ]
    return make_edge_case_documents(
        spark,
        documents(
            spark, [*variants, LONG_TEXT + "\n", generate_text(106, 40), *["copy"] * 40]
        ),
    )


@pytest.mark.parametrize(
    "chunking",
    [ChunkingSettings(), ChunkingSettings(mean_bytes=64, digest_bits=1)],
    ids=["plain", "colliding"],
)
def test_duplicate_groups_match_brute_force_on_edge_cases(docs, chunking):
    actual = Counter(map(tuple, find_duplicate_groups(docs, chunking).collect()))
    assert actual == brute_force(docs.select("doc_id", "text").collect())


def test_dedup_keeps_one_row_per_text_and_preserves_columns(docs):
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        103,
        105,
    ]


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(2, 4000)
    manifests = (
        build_chunk_manifests(documents(spark, [text, "Inserted. " + text]))
        .orderBy("doc_id")
        .collect()
    )
    assert len(manifests[0].digests) > 10
    assert manifests[0].digests[1:] == manifests[1].digests[1:]


def test_chunk_size_is_bounded_for_uniform_text():
    boundaries = ChunkingSettings(mean_bytes=64).cuts(
        np.zeros(10_000, np.uint8), np.array([0, 10_000])
    )
    assert np.diff(boundaries).max() <= 512 and boundaries[-1] == 10_000


def test_empty_input_returns_empty_result(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
