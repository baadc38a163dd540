"""Test the quality classifier's held-out accuracy and its solver's convergence to the optimum."""

import numpy as np
import pytest

from shelfcast.functions.frames import create_local_dataframe
from shelfcast.llm.quality import (
    QualitySettings,
    dual_coordinate_descent,
    fit_quality_model,
)
from shelfcast.sources.staging import BROADCAST_ROWS_SETTING
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    get_shuffle_nodes,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"


def text_of(doc_id: int) -> str:
    """Generate a document's text, deliberately corrupting every third document in one of three ways."""
    tokens = words(doc_id, 20 + doc_id % 7 * 30)
    corrupted = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(word for word in tokens[:9] for _ in range(12)),
    ]
    return (
        generate_text(doc_id, len(tokens)) if doc_id % 3 else corrupted[doc_id // 3 % 3]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_edge_case_documents(
        spark, documents(spark, {doc_id: text_of(doc_id) for doc_id in range(200, 500)})
    )
    edge_cases = [(101, 0), (104, None), (105, 0), (105, 1), (None, 1), (9999, 1)]
    labels = create_local_dataframe(
        spark,
        [*((i, min(i % 3, 1)) for i in range(200, 500)), *edge_cases],
        LABEL_SCHEMA,
    )
    return fit_quality_model(docs, labels, QualitySettings(max_sample_rows=200))


def test_classifies_held_out_documents(spark, model):
    test_df = documents(spark, {doc_id: text_of(doc_id) for doc_id in range(600, 750)})
    assert sorted(row.doc_id for row in model.keep_good(test_df, 0.3).collect()) == [
        i for i in range(600, 750) if i % 3
    ]


def test_filter_avoids_shuffle_when_rejected_rows_exceed_broadcast_limit(
    spark, model, spark_settings
):
    spark_settings(
        {BROADCAST_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    filtered_df = model.keep_good(
        documents(spark, {doc_id: text_of(doc_id) for doc_id in range(600, 630)}), 0.3
    )
    assert get_shuffle_nodes(filtered_df) == [] and filtered_df.count() == 20


def test_scores_all_edge_case_rows(spark, model):
    rows = model.score(make_edge_case_documents(spark)).collect()
    scores = dict(rows)
    assert len(rows) == 7 and 0 <= scores[101] == scores[102] == scores[103] <= 1
    assert min(scores[104], scores[105], scores[None]) > 0.5


def test_fit_without_labels_yields_neutral_scores(spark):
    model = fit_quality_model(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model.score(documents(spark, [])).collect() == []
    assert [
        row.score for row in model.score(documents(spark, ["a text", None])).collect()
    ] == [0.5, 0.5]


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 4))
    labels = np.sign(points @ [1, -2, 0, 0.5] + 0.3 + rng.normal(size=80))
    rows = [(np.arange(4), point) for point in points]
    solution = np.append(
        *dual_coordinate_descent(rows, labels, 4, QualitySettings(max_epochs=2000))
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - labels * (points @ weights[:4] + weights[4])).sum()
        )

    assert (
        min(objective(solution + delta) for delta in rng.normal(size=(2000, 5)) * 0.05)
        > objective(solution) - 0.01
    )
