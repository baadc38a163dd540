"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features: word 1-2-grams and word-shape 1-3-grams. Features are scaled
by their log-count ratio between good and bad texts, and a linear hinge-loss model is fitted by dual coordinate descent
(Hsieh et al., 2008). The counts use all labelled documents; the SVM is trained on a bounded sample.

Edge cases: null text is treated as empty and scored as having no n-grams. Every row is scored on its full text,
including duplicates and rows with null ids. Null or conflicting labels are ignored. With no labels, every score is
0.5. Empty input produces an empty result. Other columns are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    mix_hash64,
    sigmoid,
    sorted_distinct,
    window_hashes,
)
from shelfcast.llm.batches import (
    Batches,
    EncodedWords,
    binary_array,
    flatten_bytes,
    split_batches_by_size,
    split_words,
)
from shelfcast.llm.corpus import deduplicate_by_key, materialize, text_or_empty
from shelfcast.llm.learning import fit_logistic, get_labelled_texts
from shelfcast.llm.totals import sum_vectors

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
CALIBRATION_STRIDE = 5
# Character class of a word's first or last byte, for word shapes. All letters share one class and all digits another.
BYTE_TO_CHAR_CLASS = np.array(
    [
        0 if chr(b).isalpha() or b > 127 else 1 if chr(b).isdigit() else b
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class QualitySettings:
    """Training parameters for the quality classifier.

    The SVM training sample is capped at `max_sample_rows` labelled documents and `max_sample_ngrams` total n-grams.
    N-grams in fewer than `min_documents` labelled documents are ignored, as their ratios would only memorise labels.
    """

    max_sample_rows: int = 10_000
    max_sample_ngrams: int = 10_000_000
    min_documents: int = 3
    smoothing: float = 1.0
    cost: float = 1.0
    max_epochs: int = 20


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM. A text's logit is `bias` + sum(`weights`) / L2 norm(`ratios`), taken over the text's n-grams."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and `score`, the probability that the text is high quality, for each row."""
        return docs.select(
            F.col("doc_id").cast("long"),
            self._probability(docs.sparkSession).alias("score"),
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return documents scoring at least `threshold`. The filter runs map-side, however many rows are rejected.

        Rows with a null doc_id are dropped and the rest are deduplicated by doc_id.
        """
        return deduplicate_by_key(docs).filter(
            self._probability(docs.sparkSession) >= threshold
        )

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_params = spark.sparkContext.broadcast((self.ratios, self.weights))
        bias = self.bias

        def compute_margins(texts: pa.Array) -> np.ndarray:
            ratios, weights = broadcast_params.value
            features, counts = ngram_indicators(texts)
            text_idx = lengths_to_run_ids(counts)
            norms = np.sqrt(np.bincount(text_idx, ratios[features] ** 2, len(texts)))
            return np.bincount(text_idx, weights[features], len(texts)) / np.where(
                norms > 0, norms, 1
            )

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            margins = [
                compute_margins(batch["text"])
                for batch in split_batches_by_size([pa.record_batch({"text": texts})])
            ]
            return pa.array(sigmoid(np.concatenate([[], *margins]) + bias))

        return score_quality(text_or_empty())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train the classifier on `labels` (doc_id, label), where 1 marks a high-quality document."""
    ratios = _log_count_ratios(get_labelled_texts(docs, labels), settings)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)

    def fit_partition(batches: Batches) -> Batches:
        sample = [row for batch in batches for row in batch.to_pylist()]
        rows = [np.frombuffer(row["ngrams"], np.int32) for row in sample]
        weights, bias = _fit_sample(
            rows,
            np.array([row["label"] for row in sample], float),
            broadcast_ratios.value,
            settings,
        )
        yield pa.record_batch(
            {"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]}
        )

    sample = _sample_training_rows(
        get_labelled_texts(docs, labels, settings.max_sample_rows),
        broadcast_ratios,
        settings,
    )
    fitted = (
        sample.repartition(1)
        .sortWithinPartitions("lot")
        .mapInArrow(fit_partition, "weights binary, bias double")
        .first()
    )
    if fitted is None:
        return QualityModel(ratios, np.zeros_like(ratios), 0.0)
    return QualityModel(ratios, np.frombuffer(fitted.weights, np.float32), fitted.bias)


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    width: int,
    settings: QualitySettings,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising half their squared L2 norm plus `cost` times hinge loss on sparse rows."""
    weights = np.zeros(width)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(settings.max_epochs):
        max_delta = 0.0
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            delta = (
                min(max(duals[i] - gradient / hessian_diag[i], 0.0), settings.cost)
                - duals[i]
            )
            if delta:
                duals[i] += delta
                weights[features] += delta * signs[i] * values
                bias += delta * signs[i]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 1e-3 * settings.cost:
            break
    return weights, bias


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams in one flat array, along with the count per text."""
    words = split_words(texts)
    keys = []
    for tokens, max_n in (
        (words.hashes()[words.codes], 2),
        (_hash_word_shapes(words), 3),
    ):
        for n in range(1, max_n + 1):
            features = (window_hashes(tokens, n) >> np.uint64(64 - FEATURE_BITS)).view(
                np.int64
            )
            text_idx = words.text_of[: len(features)]
            keys.append(
                (text_idx << FEATURE_BITS | features)[
                    text_idx == words.text_of[n - 1 :]
                ]
            )
    distinct = sorted_distinct(np.concatenate(keys))
    return (distinct & (N_FEATURES - 1)).astype(np.int32), np.bincount(
        distinct >> FEATURE_BITS, minlength=len(texts)
    )


def _hash_word_shapes(words: EncodedWords) -> np.ndarray:
    """Hash each word's language-independent shape.

    A shape encodes case, length bucket, first and last character class, and whether the word repeats the previous one.
    """
    data, offsets = flatten_bytes(words.vocabulary)
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    is_lower = pc.utf8_is_lower(words.vocabulary).to_numpy(zero_copy_only=False)
    length_bucket = np.searchsorted(
        [2, 5, 20], pc.utf8_length(words.vocabulary).to_numpy(), side="right"
    )
    shapes = (
        BYTE_TO_CHAR_CLASS[data[offsets[:-1]]] << 16
        | BYTE_TO_CHAR_CLASS[data[offsets[1:] - 1]] << 8
        | length_bucket << 3
    )
    shapes = (shapes | is_upper << 2 | is_lower << 1)[words.codes]
    shapes[1:] |= (np.diff(words.codes) == 0) & (np.diff(words.text_of) == 0)
    return mix_hash64(shapes + 1)


def _log_count_ratios(labelled: DataFrame, settings: QualitySettings) -> np.ndarray:
    def count_ngrams(batches: Batches, totals: np.ndarray) -> None:
        for batch in split_batches_by_size(batches):
            features, counts = ngram_indicators(batch["text"])
            np.add.at(
                totals,
                np.repeat(batch["label"].to_numpy(), counts) * N_FEATURES + features,
                1.0,
            )

    counts = (
        sum_vectors(labelled, 2 * N_FEATURES, count_ngrams)
        .astype(np.float32)
        .reshape(2, N_FEATURES)
    )
    class_sizes = counts.sum(axis=1, keepdims=True) + 1
    # Smooth in proportion to class size so that rare n-grams are not biased towards the minority class.
    log_prob_bad, log_prob_good = np.log(
        counts / class_sizes + 2 * settings.smoothing / class_sizes.sum()
    )
    return np.where(
        counts.sum(axis=0) >= settings.min_documents, log_prob_good - log_prob_bad, 0
    ).astype(np.float32)


def _sample_training_rows(
    sample: DataFrame, ratios: Broadcast, settings: QualitySettings
) -> DataFrame:
    """Return label, ngrams and `lot` (a deterministic hash sort key) for as many rows as the sample limits allow."""

    def extract_ngrams(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            features, counts = ngram_indicators(batch["text"])
            is_nonzero = ratios.value[features] != 0
            ngrams = binary_array(
                features[is_nonzero],
                lengths_to_offsets(is_nonzero)[lengths_to_offsets(counts)],
            )
            yield pa.record_batch({"label": batch["label"], "ngrams": ngrams})

    examples = sample.mapInArrow(extract_ngrams, "label int, ngrams binary").distinct()
    examples = materialize(
        examples.withColumn("lot", F.xxhash64("label", "ngrams")), "sample"
    )
    sizes = (
        examples.select("lot", F.length("ngrams") / 4)
        .orderBy("lot")
        .take(settings.max_sample_rows)
    )
    n_rows = np.searchsorted(
        np.cumsum([size for _, size in sizes]), settings.max_sample_ngrams, side="right"
    )
    return (
        examples.filter(F.col("lot") <= sizes[n_rows - 1]["lot"])
        if n_rows
        else examples.limit(0)
    )


def _fit_sample(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    settings: QualitySettings,
) -> tuple[np.ndarray, float]:
    """Fit the SVM, calibrate it on held-out rows (Platt scaling), and return the n-gram weights and bias."""
    values = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in rows]
    is_calibration = np.arange(len(rows)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    train_rows = [(rows[i], values[i]) for i in np.flatnonzero(~is_calibration)]
    weights, bias = dual_coordinate_descent(
        train_rows, 2 * labels[~is_calibration] - 1, N_FEATURES, settings
    )

    margins = np.array(
        [weights[rows[i]] @ values[i] + bias for i in np.flatnonzero(is_calibration)]
    )
    design = np.column_stack([margins, np.ones_like(margins)])
    slope, intercept = fit_logistic(
        lambda coefs: (design @ coefs, design),
        labels[is_calibration],
        np.array([4.0, 0.0]),
        1.0,
    )
    return slope * weights * ratios, float(slope * bias + intercept)
