"""Language identification with unigram models marginalised over segmentations.

Each language has its own distribution over the subword pieces of a fixed public vocabulary. A word's likelihood is
summed over all its segmentations with the forward algorithm, and the probabilities are fitted by expectation
maximisation over the same sums. Words are lowercased and stripped of non-letters. Words longer than 64 bytes, as in
scripts without spaces, are scored in chunks.

Edge cases: a text that is null or has no letters is labelled `und` with score 0, as is every text if the model has no
languages. Every row is scored on its full text, including duplicate rows and null ids. Rows with a null lang are
excluded from training. Ties go to the language that sorts first. Empty input gives an empty result. Other columns
are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import split_long_runs, lengths_to_run_ids
from shelfcast.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    split_batches_by_size,
    split_words,
)
from shelfcast.llm.corpus import materialize, text_or_empty
from shelfcast.llm.segmentation import (
    MAX_WORD_BYTES,
    Lattice,
    Trie,
    build_trie,
    read_pieces,
)
from shelfcast.llm.totals import sum_vectors
from shelfcast.sources.staging import collect_small

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Maximum size of one lattice, measured as the number of words times the number of languages scored.
LATTICE_WORDS = 1 << 17
# Smoothing weights for the distribution pooled over all languages and for the uniform distribution.
POOLED_SHARE, UNIFORM_SHARE = 0.01, 0.001


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier. `probabilities` has one row per piece in `trie` and one column per language."""

    languages: list[str]
    log_priors: np.ndarray
    trie: Trie
    probabilities: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, the most likely language `lang_pred` and its posterior probability `score` for each row."""
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
        if not self.languages:
            return texts.select(
                "doc_id",
                F.lit(UNDETERMINED).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.trie, self.probabilities)
        )
        languages = np.array(self.languages, object)
        log_priors = self.log_priors

        def predict_texts(batches: Batches) -> Batches:
            for batch in split_batches_by_size(batches, max_bytes=4 << 20):
                log_joint = (
                    text_log_likelihoods(batch["text"], *broadcast_model.value)
                    + log_priors
                )
                posterior = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
                has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
                preds = np.where(
                    has_letter, languages[log_joint.argmax(axis=1)], UNDETERMINED
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": preds,
                        "score": posterior * has_letter,
                    }
                )

        texts = texts.withColumn("has_letter", F.col("text").rlike(r"\p{L}"))
        return texts.mapInArrow(
            predict_texts, "doc_id long, lang_pred string, score double"
        )


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    documents_per_language: int = 10_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the text and lang columns, using the pieces of a rank file as the vocabulary.

    Languages with more than `documents_per_language` documents are deterministically downsampled to about that many.
    """
    pieces = read_pieces(vocabulary_path)
    trie = build_trie(pieces)
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", text_or_empty()
    )
    doc_counts = dict(
        sorted(
            collect_small(labelled.groupBy("lang").count(), "languages", MAX_LANGUAGES)
        )
    )
    probabilities = np.full((len(pieces), len(doc_counts)), 1 / len(pieces))
    if doc_counts:
        lang_index = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        ).cast("int")
        bucket = F.pmod(
            F.xxhash64("doc_id"), F.lit(list(doc_counts.values()))[lang_index]
        )
        words = materialize(
            _count_words(
                labelled.filter(bucket < documents_per_language).withColumn(
                    "language", lang_index
                )
            ),
            "words",
        )
        for _ in range(iterations):
            probabilities = _smooth_probabilities(
                _compute_expected_counts(words, trie, probabilities)
            )
    return LanguageModel(
        list(doc_counts), np.log(list(doc_counts.values())), trie, probabilities
    )


def text_log_likelihoods(
    texts: pa.Array, trie: Trie, probabilities: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods of shape (n_texts, n_languages). Each distinct word in the batch is scored only once."""
    words = split_words(texts)
    chunks, word_ids = _normalize_words(words.vocabulary)
    chunks = chunks.dictionary_encode()
    step = LATTICE_WORDS // probabilities.shape[1]
    batches = (
        chunks.dictionary[start : start + step]
        for start in range(0, len(chunks.dictionary) + 1, step)
    )
    chunk_scores = np.concatenate(
        [Lattice(batch, trie).log_likelihoods(probabilities) for batch in batches]
    )
    word_scores = (
        np.bincount(word_ids, col[chunks.indices.to_numpy()], len(words.vocabulary))
        for col in chunk_scores.T
    )
    return np.column_stack(
        [
            np.bincount(words.text_of, col[words.codes], len(texts))
            for col in word_scores
        ]
    )


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, strip non-letters and prepend a space. Return bounded-size chunks and their word indices."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), r"[^\p{L}\p{M}]+", ""
    )
    data, bounds = flatten_bytes(
        pc.if_else(
            pc.equal(letters, ""), "", pc.binary_join_element_wise(" ", letters, "")
        )
    )
    return binary_array(
        data, split_long_runs(bounds, MAX_WORD_BYTES)
    ), lengths_to_run_ids(-(-np.diff(bounds) // MAX_WORD_BYTES))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_words(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, max_bytes=4 << 20):
            for language in batch["language"].unique():
                words = split_words(
                    batch["text"].filter(pc.equal(batch["language"], language))
                )
                chunks, word_ids = _normalize_words(words.vocabulary)
                counts = np.bincount(words.codes)[word_ids]
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(chunks)),
                        "word": chunks,
                        "n": counts,
                    }
                )

    partial_counts = texts.select("language", "text").mapInArrow(
        count_words, "language int, word binary, n long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _compute_expected_counts(
    words: DataFrame, trie: Trie, probabilities: np.ndarray
) -> np.ndarray:
    broadcast_model = words.sparkSession.sparkContext.broadcast((trie, probabilities))
    shape = probabilities.shape

    def accumulate_counts(batches: Batches, totals: np.ndarray) -> None:
        for batch in batches:
            languages = batch["language"].to_numpy()
            counts = batch["n"].to_numpy()
            lattice = Lattice(batch["word"], broadcast_model.value[0])
            lattice.add_expected_uses(
                totals.reshape(shape), broadcast_model.value[1], languages, counts
            )

    return sum_vectors(words, probabilities.size, accumulate_counts).reshape(shape)


def _smooth_probabilities(expected_counts: np.ndarray) -> np.ndarray:
    uniform = 1 / len(expected_counts)
    per_language = (expected_counts + uniform) / (expected_counts.sum(axis=0) + 1)
    pooled = per_language.mean(axis=1, keepdims=True)
    return (
        (1 - POOLED_SHARE - UNIFORM_SHARE) * per_language
        + POOLED_SHARE * pooled
        + UNIFORM_SHARE * uniform
    )
