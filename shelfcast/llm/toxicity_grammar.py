"""A weighted finite-state grammar for detecting abusive clauses.

Five transducers process the word tags of a clause. The insult and threat transducers flag attacks; the negation and
reported-speech transducers weight each attack by its preceding context; the target transducer weights the whole clause
by whether it addresses someone. Arcs carry named weights, which are multiplied along a path, so their values can be
learned. The five are composed into one transition table, which is applied to all clauses of a batch in lockstep.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

import numpy as np

# Each word has one role, plus bit flags for quotation, phrase and clause boundaries. ATTACK is set by the grammar.
PLAIN, INSULT, HARM, INTENT, TARGET, NEGATION, SAYING, SPEAKER = range(8)
ROLE = 7
OPENS_QUOTE = 8
CLOSES_QUOTE = 16
ENDS_PHRASE = 32
ENDS_CLAUSE = 64
ATTACK = 128
N_INPUT_TAGS = 128

# Named weights. A set of weights is encoded as a bitmask.
WEIGHT_NAMES = ("threat", "negated", "reported", "targeted")
THREAT, NEGATED, REPORTED, TARGETED = 1, 2, 4, 8
N_WEIGHT_SETS = 1 << len(WEIGHT_NAMES)

# Scope, in words, of an intent marker, a harm verb and a negation.
INTENT_REACH, HARM_REACH, NEGATION_REACH = 3, 2, 4


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: `step(state, tags)` returns the next state, output tags and arc weights."""

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, int]]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to `other` and combines the weights of both."""

        def step(states: tuple, tags: int) -> tuple[tuple, int, int]:
            first_state, intermediate_tags, first_weights = self.step(states[0], tags)
            second_state, output_tags, second_weights = other.step(
                states[1], intermediate_tags
            )
            return (
                (first_state, second_state),
                output_tags,
                first_weights | second_weights,
            )

        return Transducer((self.start, other.start), step)


def _insult_transition(state: None, tags: int) -> tuple[None, int, int]:
    return state, tags | ATTACK * (tags & ROLE == INSULT), 0


def _threat_transition(
    state: tuple[int, int], tags: int
) -> tuple[tuple[int, int], int, int]:
    """Match a harm verb that follows an intent marker or starts the clause, then its target: "I will hurt you"."""
    intent_left, harm_left = state
    if tags & ROLE == TARGET and harm_left:
        return (0, 0), tags | ATTACK, THREAT
    if tags & ROLE == HARM and intent_left:
        return (0, HARM_REACH), tags, 0
    return (
        (
            INTENT_REACH if tags & ROLE == INTENT else max(intent_left - 1, 0),
            max(harm_left - 1, 0),
        ),
        tags,
        0,
    )


def _negation_transition(words_left: int, tags: int) -> tuple[int, int, int]:
    """Flag negated attacks. A negation covers a few words of its phrase, and each negated attack renews its scope."""
    is_negated = bool(words_left and tags & ATTACK)
    words_left = (
        NEGATION_REACH
        if is_negated or tags & ROLE == NEGATION
        else max(words_left - 1, 0)
    )
    return 0 if tags & ENDS_PHRASE else words_left, tags, NEGATED * is_negated


def _reported_speech_transition(
    state: tuple[bool, bool], tags: int
) -> tuple[tuple[bool, bool], int, int]:
    """Flag attacks that are quoted or follow a reporting verb, unless the verb is in the first person ("I said")."""
    is_reported, after_speaker = state
    is_reported = (
        is_reported
        or bool(tags & OPENS_QUOTE)
        or (tags & ROLE == SAYING and not after_speaker)
    )
    weights = REPORTED if is_reported and tags & ATTACK else 0
    return (
        (is_reported and not tags & CLOSES_QUOTE, tags & ROLE == SPEAKER),
        tags,
        weights,
    )


def _target_transition(is_addressed: bool, tags: int) -> tuple[bool, int, int]:
    is_addressed = is_addressed or tags & ROLE == TARGET
    return is_addressed, tags, TARGETED if is_addressed and tags & ENDS_CLAUSE else 0


CASCADE = (
    Transducer(None, _insult_transition),
    Transducer((1, 0), _threat_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
    Transducer(False, _target_transition),
)


def compile_grammar() -> np.ndarray:
    """Compile the cascade into a table mapping (reachable state, input tags) to (next state, attack flag, weights)."""
    grammar = reduce(Transducer.compose, CASCADE)
    states = [grammar.start]
    state_ids = {grammar.start: 0}
    table = []
    while len(table) < len(states):
        arcs = [grammar.step(states[len(table)], tags) for tags in range(N_INPUT_TAGS)]
        for state, _, _ in arcs:
            if state_ids.setdefault(state, len(states)) == len(states):
                states.append(state)
        table.append(
            [
                (state_ids[state], bool(output_tags & ATTACK), weights)
                for state, output_tags, weights in arcs
            ]
        )
    return np.array(table, np.int16)


def match_attacks(table: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each attack's final word and its path's weight bitmask. The last tag must end a clause."""
    ends = np.flatnonzero(tags & ENDS_CLAUSE)
    candidate_clauses = np.unique(
        np.searchsorted(ends, np.flatnonzero(np.isin(tags & ROLE, (INSULT, HARM))))
    )
    word_idx = np.append(0, ends + 1)[candidate_clauses]
    end_idx = ends[candidate_clauses]
    state = np.zeros(len(word_idx), np.int16)
    is_attack = np.zeros(len(tags), bool)
    weights = np.zeros(len(tags), np.int16)
    while len(word_idx):
        state, is_attack[word_idx], weights[word_idx] = table[state, tags[word_idx]].T
        has_next = word_idx < end_idx
        word_idx = word_idx[has_next] + 1
        end_idx = end_idx[has_next]
        state = state[has_next]
    attack_idx = np.flatnonzero(is_attack)
    return (
        attack_idx,
        weights[attack_idx]
        | weights[ends[np.searchsorted(ends, attack_idx)]] & TARGETED,
    )
