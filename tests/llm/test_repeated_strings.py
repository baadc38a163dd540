"""Test induced sorting against a naive suffix sort, and substring deduplication against a sliding-window scan."""

import random
import tracemalloc
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.induced_sorting import sort_suffixes
from shelfcast.llm.repeated_strings import ShardSettings, remove_repeated_substrings
from shelfcast.llm.spilling import ScratchSpace, SpillingQueue
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force(texts: dict[int, str | None], width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed[start : start + width] = True
            seen.add(data[start : start + width])
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        deduplicated = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            deduplicated,
        )
    return results


def assert_equals_brute_force(
    docs, width: int, shard_settings: ShardSettings = ShardSettings()
) -> None:
    rows = remove_repeated_substrings(docs, width, shard_settings).collect()
    expected = brute_force(
        dict(docs.filter("doc_id IS NOT NULL").select("doc_id", "text").collect()),
        width,
    )
    assert len(rows) == len(expected)
    assert {
        row.doc_id: (row.n_bytes, [tuple(span) for span in row.spans], row.kept)
        for row in rows
    } == expected


@settings(max_examples=120, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from(
            [b"a", b"b", b"ab", b"aab", b"cba", b"abcabc", b"\x00", b"\xff"]
        ),
        max_size=50,
    ),
    longest=st.sampled_from([1, 5, 300]),
    memory_bytes=st.sampled_from([128, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, parts, longest, memory_bytes
):
    text = b"".join(parts)
    scratch = ScratchSpace(str(tmp_path_factory.getbasetemp()), memory_bytes)
    actual = sort_suffixes(np.frombuffer(text, np.uint8), 256, longest, scratch)
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in actual.positions] == suffixes
    assert actual.common[1:].tolist() == [
        min(longest, len(commonprefix(pair))) for pair in pairwise(suffixes)
    ]


def test_suffix_sort_peak_memory_is_below_output_size(tmp_path):
    text = LONG_TEXT.encode()
    tracemalloc.start()
    actual = sort_suffixes(
        np.frombuffer(text, np.uint8), 256, 50, ScratchSpace(str(tmp_path), 256 << 10)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < actual.positions.nbytes + actual.common.nbytes
    assert len(np.unique(actual.positions)) == len(text)
    assert all(
        text[a : a + 50] <= text[b : b + 50]
        for a, b in pairwise(actual.positions.tolist())
    )


def test_queue_preserves_order_across_spills(tmp_path):
    with SpillingQueue(ScratchSpace(str(tmp_path), 40)) as queue:
        for value in range(20):
            queue.push(value % 2, np.array([value]))
        assert np.concatenate([*queue.drain(0), *queue.drain(1)]).tolist() == [
            *range(0, 20, 2),
            *range(1, 20, 2),
        ]


def test_matches_brute_force_on_repeated_passages_duplicates_and_edge_cases(spark):
    passage = generate_text(1, 60, "ru")
    digits = "".join(map(str, range(100, 140)))
    texts = [
        f"{generate_text(2, 50)} {passage} {generate_text(3, 50)}",
        f"{passage}{generate_text(4, 30)}{passage}",
        digits,
        f"<{digits[:99]}>",
        f"({digits[1:101]})",
        digits[:60],
        digits[60:],
        "a" * 100,
        "b" * 101,
        "xy" * 900,
        LONG_TEXT[100_000:300_000],
        *[generate_text(5, 80)] * 30,
    ]
    assert_equals_brute_force(
        make_edge_case_documents(spark, documents(spark, texts)), 100
    )


def test_matches_brute_force_with_hot_anchors_small_shards_and_spills(spark):
    rng = random.Random(0)
    texts = {
        rng.randint(-(2**62), 2**62): "".join(rng.choices("abé", k=size))
        for size in range(0, 120, 2)
    }
    shard_settings = ShardSettings(
        shard_bytes=6000, hot_anchor_bytes=1500, memory_bytes=8 << 10
    )
    assert_equals_brute_force(documents(spark, texts), 10, shard_settings)


def test_sorts_shards_in_chunks_when_spilling_is_unavailable(
    spark, spark_settings, monkeypatch
):
    # Use a fake URI to simulate a shared directory that is not a mounted path.
    monkeypatch.setattr(
        "shelfcast.llm.repeated_strings.shared_folder",
        lambda spark: "hdfs://cluster/scratch",
    )
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    rng = random.Random(1)
    shard_settings = ShardSettings(hot_anchor_bytes=4000, memory_bytes=48 << 10)
    texts = ["".join(rng.choices("abé", k=size)) for size in range(0, 160, 2)]
    assert shard_settings.scratch(spark).folder is None
    assert_equals_brute_force(documents(spark, texts), 10, shard_settings)


def test_deduplicates_single_occurrence_against_repeats_in_another_partition(spark):
    passage = generate_text(1, 60)
    assert_equals_brute_force(
        documents(spark, {1: passage * 2}).union(documents(spark, {2: passage})), 100
    )


@pytest.mark.parametrize(
    "texts", [[], ["short", generate_text(1, 50)]], ids=["empty", "no repeats"]
)
def test_input_without_repeats_is_unchanged(spark, texts):
    assert_equals_brute_force(documents(spark, texts), 100)
