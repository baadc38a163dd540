"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Each attack in a clause contributes the product of its path weights: the word weight and the weights for threat,
negation, reported speech and an addressed target. A text's score increases with the sum of these contributions and
decreases with its length. Insult stems, grammar weights and the score's scale are learned from labels. Parameters the
labels do not constrain keep their English defaults, which also serve as the model when there are no labels.

Edge cases: null text is treated as empty and scored as having no attacks. Every row is scored on its full text,
including duplicate rows and null ids. Null or conflicting labels are ignored, and training texts are deduplicated.
Empty input produces an empty result. Other columns are ignored.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import sigmoid
from shelfcast.llm.batches import Batches, split_batches_by_size, split_words
from shelfcast.llm.corpus import materialize, text_or_empty
from shelfcast.llm.learning import fit_logistic, get_labelled_texts
from shelfcast.llm.toxicity_grammar import (
    N_WEIGHT_SETS,
    WEIGHT_NAMES,
    compile_grammar,
    match_attacks,
)
from shelfcast.llm.toxicity_lexicon import Lexicon, learn_stems

# Approximate word count at which the length penalty starts to lower the score.
SHORT_TEXT_WORDS = 100
PRIOR_STRENGTH = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity model.

    `weights` follows the order of WEIGHT_NAMES. `scale` holds the intercept and the attack and length coefficients.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    weights: tuple[float, ...] = (2.0, 0.1, 0.2, 2.5)
    scale: tuple[float, ...] = (-4.5, 5.5, -0.5)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, `score` (toxicity probability) and `n_attacks` (number of grammar matches) for each row."""
        transition_table = compile_grammar()

        def score_texts(batches: Batches) -> Batches:
            for batch in split_batches_by_size(batches):
                features, n_attacks = _extract_features(
                    batch["text"], self.lexicon, transition_table
                )
                scores = sigmoid(_compute_logits(self.parameters(), features)[0])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores, "n_attacks": n_attacks}
                )

        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
        return texts.mapInArrow(
            score_texts, "doc_id long, score double, n_attacks long"
        )

    def parameters(self) -> np.ndarray:
        return np.concatenate([np.log(self.weights), self.scale])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel = ToxicityModel(),
    max_sample_rows: int = 20_000,
) -> ToxicityModel:
    """Fit the model on at most `max_sample_rows` of the documents in `labels` (doc_id, label), where 1 means toxic."""
    sample = (
        get_labelled_texts(docs, labels, max_sample_rows)
        .select("text", "label")
        .distinct()
    )
    sample = materialize(sample, "toxicity-sample")
    lexicon = replace(
        initial_model.lexicon,
        stems={**initial_model.lexicon.stems, **learn_stems(sample)},
    )
    transition_table = compile_grammar()

    def featurize_texts(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            features = _extract_features(batch["text"], lexicon, transition_table)[0]
            yield pa.record_batch({"label": batch["label"], "profile": list(features)})

    featurized = sample.mapInArrow(featurize_texts, "label int, profile array<double>")
    rows = featurized.orderBy(F.xxhash64("label", "profile")).take(max_sample_rows)
    features = np.array([row["profile"] for row in rows]).reshape(-1, N_WEIGHT_SETS + 1)
    is_toxic = np.array([row["label"] for row in rows], float)
    fitted_params = fit_logistic(
        lambda params: _compute_logits(params, features),
        is_toxic,
        initial_model.parameters(),
        PRIOR_STRENGTH,
    )
    log_weights, scale = np.split(fitted_params, [len(WEIGHT_NAMES)])
    return ToxicityModel(
        lexicon, tuple(np.exp(log_weights).tolist()), tuple(scale.tolist())
    )


def _extract_features(
    texts: pa.Array, lexicon: Lexicon, transition_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's feature vector and attack count.

    The features are the attacks' word weights summed per set of path weights, followed by the word count.
    """
    words = split_words(pc.replace_substring(texts, "\n", ".\n"))
    tags, word_weights = lexicon.tag(words)
    attack_idx, weight_set = match_attacks(transition_table, tags)
    weight_sums = np.zeros((len(texts), N_WEIGHT_SETS))
    np.add.at(
        weight_sums,
        (words.text_of[attack_idx], weight_set),
        word_weights[words.codes[attack_idx]],
    )
    return np.column_stack([weight_sums, words.counts]), np.bincount(
        words.text_of[attack_idx], minlength=len(texts)
    )


def _compute_logits(
    params: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's logit and its gradient with respect to the log weights and the scale."""
    log_weights, scale = np.split(params, [len(WEIGHT_NAMES)])
    set_membership = (
        np.arange(N_WEIGHT_SETS)[:, None] >> np.arange(len(WEIGHT_NAMES)) & 1
    )
    weighted = features[:, :-1] * np.exp(set_membership @ log_weights)
    total = weighted.sum(axis=1)
    terms = np.column_stack(
        [
            np.ones_like(total),
            np.log1p(total),
            np.log1p(features[:, -1] / SHORT_TEXT_WORDS),
        ]
    )
    return terms @ scale, np.column_stack(
        [scale[1] * (weighted @ set_membership) / (1 + total[:, None]), terms]
    )
