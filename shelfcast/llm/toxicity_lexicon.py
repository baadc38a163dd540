"""Lexicon for the toxicity grammar: fixed word lists per role, and insult stems learned from labeled texts."""

import string
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.frames import create_local_dataframe
from shelfcast.llm.arrays import lengths_to_offsets, ranges
from shelfcast.llm.batches import (
    Batches,
    EncodedWords,
    split_batches_by_size,
    split_words,
)
from shelfcast.llm.corpus import materialize, materialize_for_join
from shelfcast.llm.toxicity_grammar import (
    CLOSES_QUOTE,
    ENDS_CLAUSE,
    ENDS_PHRASE,
    HARM,
    INSULT,
    INTENT,
    NEGATION,
    OPENS_QUOTE,
    SAYING,
    SPEAKER,
    TARGET,
)

# English words for each role of the grammar.
ENGLISH_ROLES = {
    INSULT: "asshole bastard cretin dimwit dumbass halfwit idiot imbecile jerk moron nitwit scumbag",
    HARM: "beat burn choke hurt kill murder punch shoot stab strangle torture",
    INTENT: "go going gonna i'll shall should want we'll will would",
    TARGET: "you you're your yourself yourselves",
    NEGATION: "ain't aren't don't isn't never no nobody not wasn't won't wouldn't",
    SAYING: "alleged called claimed claims quoted said says shouted told wrote yelled",
    SPEAKER: "i i've we we've",
}
# Leetspeak characters substituted for letters to evade filters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "!": "i",
    "$": "s",
    "@": "a",
}
OPENING_QUOTES = '"“„«'
CLOSING_QUOTES = '"”“»'
PHRASE_ENDS, CLAUSE_ENDS = ",:–—", ".!?;…"
OUTER_MARKS = (
    string.punctuation + OPENING_QUOTES + CLOSING_QUOTES + CLAUSE_ENDS + "¡¿‘’"
)

STEM_LENGTHS = range(3, 11)
# Maximum number of occurrences of a stem counted per document.
MAX_USES = 3
# Minimum lift (frequency in toxic texts relative to clean texts) and G statistic for a candidate stem.
MIN_LIFT, MIN_EVIDENCE = 8.0, 20.0
# A stem must also occur in this many toxic texts with fewer than EXPLAINED_AT matches from the stems already selected.
MIN_NEW_TEXTS, EXPLAINED_AT = 3, 4
STEMS_PER_PAGE = 500


@dataclass(frozen=True)
class Lexicon:
    """Word lists per role (`roles`) and weighted prefixes that mark a word as an insult (`stems`).

    Listed words also match when spelled with LOOKALIKES, and listed insults also match with a plural "s".
    """

    stems: Mapping[str, float] = field(default_factory=dict)
    roles: Mapping[int, str] = field(default_factory=ENGLISH_ROLES.copy)

    def tag(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the grammar's input tags for every word in the texts, and a weight for each vocabulary entry."""
        normalized = _normalize_words(words.vocabulary)
        stem_weights = np.zeros(len(normalized))
        for length in {len(stem) for stem in self.stems}:
            stem_weights = np.maximum(
                stem_weights,
                _lookup_words(
                    pc.utf8_slice_codeunits(normalized, 0, length), self.stems
                ),
            )
        role_by_word = {
            f"{word}s": INSULT for word in self.roles.get(INSULT, "").split()
        }
        role_by_word |= {
            word: role for role, text in self.roles.items() for word in text.split()
        }
        listed_roles = _lookup_words(_replace_lookalikes(normalized), role_by_word)
        roles = np.where(listed_roles > 0, listed_roles, INSULT * (stem_weights > 0))

        def matches_regex(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
                zero_copy_only=False
            )

        tags = (
            roles
            | OPENS_QUOTE * matches_regex(f"^[{OPENING_QUOTES}]")
            | CLOSES_QUOTE * matches_regex(rf"[{CLOSING_QUOTES}][,{CLAUSE_ENDS}]*$")
            | ENDS_PHRASE * matches_regex(rf"[{PHRASE_ENDS}][){CLOSING_QUOTES}]*$")
            | ENDS_CLAUSE * matches_regex(rf"[{CLAUSE_ENDS}][){CLOSING_QUOTES}]*$")
        ).astype(np.uint8)[words.codes]
        tags[lengths_to_offsets(words.counts)[1:][words.counts > 0] - 1] |= ENDS_CLAUSE
        tags[_find_quoted_words(tags, words.text_of)] |= OPENS_QUOTE
        return tags, np.where(listed_roles > 0, 1.0, stem_weights)


def learn_stems(sample_df: DataFrame) -> dict[str, float]:
    """Learn word prefixes that indicate toxicity from a bounded sample (text, label), each with a weight up to 1.

    Candidates are selected greedily by G statistic, skipping those that extend or truncate a selected stem or occur
    only in texts that are already covered. This excludes ordinary words from a toxic text with many near-duplicates.

    Candidates stay in a table and are fetched one page at a time. A selected or skipped candidate can never qualify
    again, so each page holds the top remaining candidates and the page size does not affect the result.
    """
    label_counts = dict(sample_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return {}

    def extract_stems(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            for stems, text_idx, stem_idx, counts in _count_stem_occurrences(
                batch["text"]
            ):
                yield pa.record_batch(
                    {
                        "text_no": batch["text_no"].take(text_idx),
                        "stem": stems.take(stem_idx),
                        "uses": counts,
                    }
                )

    candidates_df = materialize_for_join(
        _find_candidate_stems(sample_df, label_counts), "candidate-stems"
    )
    toxic_df = sample_df.filter("label = 1").select(
        F.xxhash64("text").alias("text_no"), "text"
    )
    hits_df = materialize(
        toxic_df.mapInArrow(extract_stems, "text_no long, stem string, uses long").join(
            candidates_df, "stem"
        ),
        "stem-hits",
    )

    selected, coverage = {}, Counter()
    while True:
        page = _rank_remaining_candidates(hits_df, selected, coverage).take(
            STEMS_PER_PAGE
        )
        for stem, weight, counts_by_text in page:
            n_uncovered = sum(
                coverage[text_id] < EXPLAINED_AT for text_id in counts_by_text
            )
            if n_uncovered >= MIN_NEW_TEXTS and not any(
                stem.startswith(other) or other.startswith(stem) for other in selected
            ):
                selected[stem] = weight
                coverage.update(counts_by_text)
        if len(page) < STEMS_PER_PAGE:
            return selected


def _rank_remaining_candidates(
    hits_df: DataFrame, selected: Iterable[str], coverage: Mapping[int, int]
) -> DataFrame:
    """Rank eligible stems by descending G statistic, then length, with their weights and counts in uncovered texts."""
    spark = hits_df.sparkSession
    stem = F.col("stem")
    other = F.col("other")
    covered_df = create_local_dataframe(
        spark,
        [(text_id,) for text_id, count in coverage.items() if count >= EXPLAINED_AT],
        "text_no long",
    )
    selected_df = create_local_dataframe(
        spark, [(selected_stem,) for selected_stem in selected], "other string"
    )
    # If one stem is a prefix of another, their leading characters match, which provides an equi-join key.
    same_prefix = stem.substr(1, STEM_LENGTHS[0]) == other.substr(1, STEM_LENGTHS[0])
    return (
        hits_df.join(F.broadcast(covered_df), "text_no", "left_anti")
        .join(
            F.broadcast(selected_df),
            same_prefix & (stem.startswith(other) | other.startswith(stem)),
            "left_anti",
        )
        .groupBy("stem", "weight", "evidence")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("text_no", "uses"))).alias(
                "uses_by_text"
            )
        )
        .filter(F.size("uses_by_text") >= MIN_NEW_TEXTS)
        .orderBy(F.desc("evidence"), -F.length("stem"), "stem")
        .select("stem", "weight", "uses_by_text")
    )


def _find_candidate_stems(
    sample_df: DataFrame, label_counts: Mapping[int, int]
) -> DataFrame:
    """Return the stems that are significantly more frequent in toxic texts, with their weight and G statistic."""

    def count_stems_by_label(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, max_bytes=4 << 20):
            labels = batch["label"].to_numpy()
            for stems, text_idx, stem_idx, counts in _count_stem_occurrences(
                batch["text"]
            ):
                clean, toxic = (
                    np.bincount(2 * stem_idx + labels[text_idx], counts, 2 * len(stems))
                    .reshape(-1, 2)
                    .T.astype(float)
                )
                yield pa.record_batch(
                    {"stem": stems, "clean": clean, "toxic": toxic}
                ).filter(clean + toxic > 0)

    counts_df = (
        sample_df.mapInArrow(
            count_stems_by_label, "stem string, clean double, toxic double"
        )
        .groupBy("stem")
        .sum()
    )
    clean = F.col("sum(clean)")
    toxic = F.col("sum(toxic)")
    toxic_share = label_counts[1] / (label_counts[0] + label_counts[1])
    lift = (toxic / label_counts[1]) / ((clean + 0.5) / label_counts[0])
    g_statistic = 2 * sum(
        F.when(
            observed > 0,
            observed * F.log(observed / ((clean + toxic) * expected_share)),
        ).otherwise(0.0)
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    candidates_df = counts_df.filter((lift >= MIN_LIFT) & (g_statistic >= MIN_EVIDENCE))
    return candidates_df.select(
        "stem", (1 - 1 / lift).alias("weight"), g_statistic.alias("evidence")
    )


def _count_stem_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (stems, text indices, stem indices, counts) for each stem length, with counts capped at MAX_USES."""
    words = split_words(texts)
    normalized = _normalize_words(words.vocabulary)
    lengths = pc.utf8_length(normalized).to_numpy()[words.codes]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        is_long_enough = lengths >= length
        pairs = (
            words.text_of[is_long_enough] << 32
            | stems.indices.to_numpy()[words.codes[is_long_enough]]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        yield stems.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, np.minimum(
            counts, MAX_USES
        )


def _find_quoted_words(tags: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the indices of words in quotations that close within the same text. Only these can span clauses."""
    quote_idx = np.flatnonzero(tags & (OPENS_QUOTE | CLOSES_QUOTE))
    flags = tags[quote_idx] & (OPENS_QUOTE | CLOSES_QUOTE)
    is_pair = (
        (flags[:-1] == OPENS_QUOTE)
        & (flags[1:] == CLOSES_QUOTE)
        & (np.diff(text_idx[quote_idx]) == 0)
    )
    return ranges(quote_idx[:-1][is_pair], np.diff(quote_idx)[is_pair] + 1)


def _replace_lookalikes(words: pa.Array) -> pa.Array:
    for lookalike, letter in LOOKALIKES.items():
        words = pc.replace_substring(words, lookalike, letter)
    return words


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring(
        pc.utf8_trim(pc.utf8_lower(words), OUTER_MARKS), "’", "'"
    ).cast(pa.string())


def _lookup_words(words: pa.Array, table: Mapping[str, float]) -> np.ndarray:
    """Look up each word in `table`, defaulting to 0."""
    indices = (
        pc.index_in(words, pa.array(list(table), pa.string())).fill_null(-1).to_numpy()
    )
    return np.array([*table.values(), 0])[indices]
