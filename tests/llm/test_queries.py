"""Test corpus queries on the generated tables: output columns, digests and held-out label leakage."""

import hashlib
import zlib

import duckdb
import pandas as pd
import pytest

from shelfcast.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm.corpora import make_edge_case_documents
from tests.llm.test_repeated_strings import brute_force


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.EXACT_DUPLICATES).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_repeated_passage_digests_match_brute_force(spark, sample_dir):
    texts = (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduplicated) in brute_force(texts, 100).items()
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("query", "n_folds", "fold"),
    [
        (queries.toxicity_scores, 3, 1),
        (queries.quality_scores, 5, 0),
        (queries.languages, 3, 1),
    ],
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, n_folds, fold
):
    def is_held_out(pdf: pd.DataFrame) -> pd.Series:
        return pdf.doc_id.map(
            lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold
        )

    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    # Deliberately corrupt the held-out labels and the source column; the scores must not change.
    docs.loc[is_held_out(docs), "lang"] = "xx"
    labels.loc[is_held_out(labels), ["quality", "toxic"]] ^= 1
    docs.assign(source="other").to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")

    scores = query(spark, sample_dir).toArrow()

    assert_same_rows(query(spark, str(tmp_path)), scores)
    actual = scores.to_pandas()
    assert (
        len(actual) == len(docs)
        and actual.held_out.equals(is_held_out(actual))
        and actual.score.between(0, 1).all()
    )


def test_training_sequence_token_ids_match_packing_layout(spark):
    docs = make_edge_case_documents(spark)
    sequences = {
        row.sequence_id: row.token_ids
        for row in queries.build_training_sequences(docs).collect()
    }
    layout = queries.build_packing_layout(docs).collect()
    token_slices = [
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        for row in layout
    ]
    assert list(map(zlib.crc32, token_slices)) == [row.ids_crc32 for row in layout]
    assert sum(map(len, sequences.values())) == sum(map(len, token_slices))


def test_main_text_counts_code_points_for_every_page(spark, sample_dir):
    articles = queries.main_text(spark, sample_dir).collect()
    assert len(articles) == len(pd.read_parquet(f"{sample_dir}/pages.parquet"))
    assert all(0 < row.n_chars == len(row.text) for row in articles)


def test_returns_five_neighbours_for_every_fiftieth_vector(spark, sample_dir):
    ids = pd.read_parquet(f"{sample_dir}/embeddings.parquet").vec_id
    actual = sorted(
        (row.query_id, row.rank)
        for row in queries.similar_embeddings(spark, sample_dir).collect()
    )
    assert actual == [
        (vec_id, rank) for vec_id in sorted(ids[ids % 50 == 0]) for rank in range(1, 6)
    ]
