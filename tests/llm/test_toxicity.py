"""Test the toxicity grammar on single clauses and the fitted model on held-out data. All abusive text is synthetic."""

import random
import string

import pytest

from shelfcast.functions.frames import create_local_dataframe
from shelfcast.llm import toxicity_lexicon
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity_model
from shelfcast.llm.toxicity_grammar import (
    ATTACK,
    CASCADE,
    N_INPUT_TAGS,
    compile_grammar,
)
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, label int"
ABUSIVE = [
    "You are an idiot.",
    "What a MORON you are!",
    "I will hurt you.",
    "Go kill yourself",
    "That is not true. You idiot.",
    "She said hello\nyou’re a jerk",
    '"Nice work", you imbecile.',
    "No, you idiot.",
    "That is not funny, you moron.",
    "I told you that you are a jerk.",
    "You idiots!",
    "You are a m0r0n.",
    "I will k!ll y0u.",
    'An "unclosed quotation shields nothing. You are an idiot.',
    'You are an idiot, whatever the text before left open."',
]
HARMLESS = [
    "You are not an idiot.",
    "I would never hurt you.",
    "He said that you are an idiot.",
    'The note read "you idiot" in red.',
    "This will kill the process.",
    "The sun can burn you.",
    "The Idiot is a novel. Have you read it?",
    "Thank you.",
    "You are not a complete idiot or a moron.",
    'The note read "Go away. You are an idiot. I will hurt you." in red.',
    "I heard he said you are a jerk.",
    "You owe $105 at 3.",
]


def text_of(doc_id: int) -> str:
    """Generate a document's text, adding a few words from two synthetic abusive stems to every fifth document."""
    tokens = generate_text(doc_id, 40 + doc_id % 9 * 20).split()
    rng = random.Random(doc_id)
    for _ in range(0 if doc_id % 5 else rng.randint(2, 5)):
        insult = rng.choice(["zorg", "blex"]) + rng.choice(
            ["a", "ing", "oid", "est", "y"]
        )
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = {doc_id: text_of(doc_id) for doc_id in range(200, 600)}
    texts |= {
        1000 + 5 * i: f"{text_of(200)} zorga blexy harmlessword {i}" for i in range(12)
    }
    edge_cases = [(101, 1), (104, None), (105, 0), (105, 1), (None, 1), (9999, 1)]
    labels = create_local_dataframe(
        spark, [*((i, int(i % 5 == 0)) for i in texts), *edge_cases], LABEL_SCHEMA
    )
    return fit_toxicity_model(
        make_edge_case_documents(spark, documents(spark, texts)), labels
    )


def test_scores_by_clause_context_rather_than_keywords(spark):
    scores = dict(
        ToxicityModel()
        .score(documents(spark, ABUSIVE + HARMLESS))
        .select("doc_id", "score")
        .collect()
    )
    assert [
        text for doc_id, text in enumerate(ABUSIVE + HARMLESS) if scores[doc_id] >= 0.7
    ] == ABUSIVE


def test_compiled_transition_table_matches_transducer_cascade():
    transitions = compile_grammar()
    rng = random.Random(0)
    state_id = 0
    states = [transducer.start for transducer in CASCADE]
    for _ in range(3000):
        tags = rng.randrange(N_INPUT_TAGS)
        expected_weights = 0
        state_id, is_attack, actual_weights = transitions[state_id, tags]
        for i, transducer in enumerate(CASCADE):
            states[i], tags, step_weights = transducer.step(states[i], tags)
            expected_weights |= step_weights
        assert (is_attack, actual_weights) == (bool(tags & ATTACK), expected_weights)


def test_learns_abusive_stems_and_ignores_words_from_duplicated_text(model):
    assert model.lexicon.stems.keys() == {"zorg", "blex"}


def test_learns_stems_outranked_by_candidates_from_near_duplicates(spark):
    # Two long texts of random words yield about 8,000 candidate stems, all with more evidence than the insults.
    rng, texts = random.Random(0), {
        doc_id: text_of(doc_id) for doc_id in range(2000) if doc_id % 5 or doc_id < 100
    }
    for first_id in (10_000, 20_000):
        text = " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(500)
        )
        texts |= {first_id + 5 * i: f"{text} {i}" for i in range(60)}
    labels = create_local_dataframe(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts], LABEL_SCHEMA
    )

    stems = fit_toxicity_model(documents(spark, texts), labels).lexicon.stems

    assert (
        stems.keys() >= {"zorg", "blex"}
        and len(stems) <= 2 + 2 * toxicity_lexicon.EXPLAINED_AT
    )


def test_page_size_does_not_affect_learned_stems(spark, monkeypatch):
    sample = create_local_dataframe(
        spark,
        [(text_of(i), int(i % 5 == 0)) for i in range(400)],
        "text string, label int",
    )
    expected = toxicity_lexicon.learn_stems(sample)
    monkeypatch.setattr(toxicity_lexicon, "STEMS_PER_PAGE", 1)
    assert toxicity_lexicon.learn_stems(sample) == expected and len(expected) == 2


def test_classifies_held_out_documents(spark, model):
    test_df = documents(spark, {doc_id: text_of(doc_id) for doc_id in range(700, 900)})
    assert sorted(
        row.doc_id for row in model.score(test_df).collect() if row.score >= 0.7
    ) == list(range(700, 900, 5))


def test_scores_all_edge_case_rows_without_truncation(spark, model):
    rows = model.score(
        make_edge_case_documents(spark, documents(spark, [LONG_TEXT + " You zorgoid."]))
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert (
        len(rows) == 8
        and scores[101] == scores[102]
        and max(scores[i] for i in (101, 103, 104, None)) < 0.5
    )
    assert [row.doc_id for row in rows if row.n_attacks] == [0]


def test_fit_without_labels_keeps_default_weights(spark):
    model = fit_toxicity_model(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model.parameters() == pytest.approx(ToxicityModel().parameters())
    assert model.score(documents(spark, [])).collect() == []
