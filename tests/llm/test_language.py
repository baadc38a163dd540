"""Tests for language identification: held-out accuracy, and lattice sums checked against exhaustive enumeration."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.functions.frames import create_local_dataframe
from shelfcast.llm.corpus import get_tokenizer_path
from shelfcast.llm.language import fit_language_model
from shelfcast.llm.queries import LANGUAGE_VOCABULARY
from shelfcast.llm.segmentation import Lattice, build_trie
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)

PIECES = [b"a", b"ab", b"aba", b"abba", b"b", b"ba", b"c"]
WORDS = [b"abab", b"c", b"ababbaba", b"bb"]
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
LANGUAGES = list(SYLLABLES)


def segmentations(word: bytes) -> list[list[int]]:
    matches = [
        (piece_id, word[len(piece) :])
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return (
        [
            [piece_id, *tail]
            for piece_id, suffix in matches
            for tail in segmentations(suffix)
        ]
        if word
        else [[]]
    )


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        sum(PROBABILITIES[piece_ids].prod(axis=0) for piece_ids in segmentations(word))
        for word in WORDS
    ]
    actual = Lattice(pa.array(WORDS), build_trie(PIECES)).log_likelihoods(PROBABILITIES)
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_posterior():
    languages = np.array([0, 1, 1, 0])
    counts = np.array([3, 1, 2, 5])
    expected = np.zeros_like(PROBABILITIES)
    actual = np.zeros_like(PROBABILITIES)
    for word, language, count in zip(WORDS, languages, counts):
        likelihoods = [
            math.prod(PROBABILITIES[piece_ids, language])
            for piece_ids in segmentations(word)
        ]
        for piece_ids, likelihood in zip(segmentations(word), likelihoods):
            np.add.at(
                expected[:, language], piece_ids, count * likelihood / sum(likelihoods)
            )
    Lattice(pa.array(WORDS), build_trie(PIECES)).add_expected_uses(
        actual, PROBABILITIES, languages, counts
    )
    assert actual == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 60, LANGUAGES[seed % 3]), LANGUAGES[seed % 3], "web")
        for seed in range(200, 290)
    ]
    docs = make_edge_case_documents(
        spark, create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    return fit_language_model(
        docs, get_tokenizer_path(LANGUAGE_VOCABULARY), documents_per_language=20
    )


def test_identifies_language_of_short_held_out_texts(spark, model):
    rows = model.predict(
        documents(
            spark, [generate_text(seed, 4, LANGUAGES[seed % 3]) for seed in range(90)]
        )
    ).collect()
    assert {row.doc_id: row.lang_pred for row in rows} == {
        seed: LANGUAGES[seed % 3] for seed in range(90)
    }
    assert all(0.9 < row.score <= 1 for row in rows)


def test_predict_handles_edge_cases_and_scores_full_text(spark, model):
    texts = [
        "12 + 3 = 15!",
        "".join(words(1, 3000, "ru")),
        f"{generate_text(2, 2000)} {generate_text(3, 6000, 'sch')}",
        "漢" * 500,
    ]
    rows = model.predict(
        make_edge_case_documents(spark, documents(spark, texts))
    ).collect()
    actual = {row.doc_id: row.lang_pred for row in rows}
    assert len(rows) == 11 and actual.pop(3) in LANGUAGES
    assert actual == dict.fromkeys([0, 101, 102, 103], "und") | {
        1: "ru",
        2: "sch",
        104: "ka",
        105: "ka",
        None: "ka",
    }
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and 0 <= row.score <= 1
        for row in rows
    )


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_model = fit_language_model(
        documents(spark, []), get_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    assert [
        tuple(row)
        for row in empty_model.predict(documents(spark, ["a text"])).collect()
    ] == [(0, "und", 0.0)]
    assert model.predict(documents(spark, [])).collect() == []
    assert [
        row.lang_pred for row in model.predict(documents(spark, [None])).collect()
    ] == ["und"]
