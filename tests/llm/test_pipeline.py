"""Test each pipeline stage on a corpus seeded with low-quality text, duplicates and edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm.corpus import materialize
from tests.llm.corpora import documents, make_edge_case_documents, generate_text, words

CLEAN, JUNK = range(200, 280), range(300, 330)
EXACT_COPY, NEAR_COPY = 400, 401


def write_corpus(spark, output_dir, docs) -> str:
    docs.write.parquet(f"{output_dir}/documents.parquet")
    labels = docs.filter("doc_id >= 200").select(
        "doc_id", (~F.col("doc_id").isin(*JUNK)).cast("int").alias("quality")
    )
    labels.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in CLEAN}
    # Synthetic low-quality documents.
    texts |= {doc_id: "$$$ ".join(words(doc_id, 80)) for doc_id in JUNK}
    texts |= {
        EXACT_COPY: texts[200].replace(" ", "\n", 1),
        NEAR_COPY: texts[201] + " Indeed.",
    }
    return write_corpus(
        spark, tmp_path, make_edge_case_documents(spark, documents(spark, texts))
    )


def test_each_stage_outputs_expected_documents_and_preserves_schema(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    id_counts = {}
    expected_dtypes = df.dtypes
    for name, apply_stage in corpus_pipeline.STAGES:
        assert df.dtypes == expected_dtypes
        df = materialize(apply_stage(spark, df, data_dir), name)
        first_pieces = df.filter("piece = 0") if name == "packing" else df
        id_counts[name] = Counter(
            row.doc_id for row in first_pieces.select("doc_id").collect()
        )

    empty_doc_ids = Counter([101, 102, 103])
    assert id_counts["quality"] - empty_doc_ids == Counter(
        [*CLEAN, 104, 105, EXACT_COPY, NEAR_COPY]
    )
    assert id_counts["quality"] - id_counts["exact_dedup"] - empty_doc_ids == Counter(
        [EXACT_COPY]
    )
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([NEAR_COPY])
    assert (
        id_counts["mixing"] - Counter([104] * 2) == Counter([*CLEAN, 105] * 2)
        and id_counts["mixing"][104] == 1
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark, []))
        ).collect()
        == []
    )
