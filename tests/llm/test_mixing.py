"""Tests for source mixing, checked against hand-computed targets and a sequential weighted fair queue."""

from collections import Counter
from itertools import accumulate

import pytest

from shelfcast.errors import ConfigurationError
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.llm.mixing import MixSettings, mix_sources
from shelfcast.sources.staging import BROADCAST_ROWS_SETTING
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    get_shuffle_nodes,
)

# Sources sort by code point as Z, a, é, null, so their weights are 5, 2, 1, 5. They have 100, 2000, 1500 and 400 words.
DOCUMENT_COUNTS = {"Z": 10, "a": 200, "é": 150, None: 40}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, count in DOCUMENT_COUNTS.items() for _ in range(count)
    ]
    rows = [
        (doc_id, "word " * (5 + doc_id % 2 * 10), "ka", source)
        for doc_id, source in enumerate(sources)
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs)


def test_redistributes_unused_budget_of_exhausted_sources(mix):
    report = mix.report().collect()
    sampled_words = Counter()
    for row in report:
        sampled_words[row.source] += row.taken
    targets = {"Z": 200, "a": 5000 * 2 / 3, "é": 5000 / 3, None: 800}
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=15)
    assert len(report) == 400 and all(
        row.taken in (row.size, 2 * row.size) for row in report
    )


def test_schedule_matches_weighted_fair_queueing(mix):
    documents_by_id = {row.doc_id: row for row in mix.report().collect()}
    schedule = mix.schedule.orderBy("words_before").collect()
    cumulative_words = Counter()
    for entry in schedule:
        document = documents_by_id[entry.doc_id]
        cumulative_words[document.source] += entry.size
        assert entry.finish_time == pytest.approx(
            cumulative_words[document.source] / document.target
        )
        assert entry.epoch == (cumulative_words[document.source] > document.source_size)
    assert [entry.finish_time for entry in schedule] == sorted(
        entry.finish_time for entry in schedule
    )
    assert [entry.words_before + entry.size for entry in schedule] == list(
        accumulate(entry.size for entry in schedule)
    )


def test_schedule_is_deterministic_regardless_of_partitioning(
    docs, mix, spark_settings
):
    expected = sorted(mix.schedule.collect())
    spark_settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(mix_sources(docs.repartition(5)).schedule.collect()) == expected


def test_mixed_documents_match_schedule_without_shuffle(docs, mix, spark_settings):
    spark_settings(
        {
            BROADCAST_ROWS_SETTING: str(len(DOCUMENT_COUNTS)),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    for plan in (mix, mix_sources(docs, MixSettings(budget_share=0.3, seed=7))):
        mixed_df = plan.documents(docs)
        assert get_shuffle_nodes(mixed_df) == [] and mixed_df.dtypes == docs.dtypes
        assert sorted(mixed_df.select("doc_id").collect()) == sorted(
            plan.schedule.select("doc_id").collect()
        )


def test_handles_edge_cases_with_named_weights(spark):
    docs = make_edge_case_documents(spark)
    mix = mix_sources(docs, MixSettings({"web": 1, None: 1}))
    report = {row.doc_id: (row.size, row.taken) for row in mix.report().collect()}
    assert report == {
        101: (0, 0),
        102: (0, 0),
        103: (0, 0),
        104: (60_000, 0),
        105: (40, 80),
    }
    assert mix.documents(docs).collect() == docs.filter("doc_id = 105").collect()


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, [])).report().collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ConfigurationError):
        MixSettings((1, -1))
