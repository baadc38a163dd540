"""Build packed training sequences from raw documents: quality filtering, exact and near dedup, mixing and packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except
the last preserves its input columns, regardless of their names.

Edge cases: before packing, rows with a null doc_id are dropped and the rest are deduplicated by doc_id. Null text is
treated as empty, and documents with no words are dropped no later than the mixing stage. Null sources are grouped as
one source. Text is never truncated, ties are broken by the smallest doc_id, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.corpus import read_corpus_table, materialize
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.queries import (
    GOOD_FROM,
    build_packing_layout,
    train_quality_model,
    build_training_sequences,
)
from shelfcast.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    return train_quality_model(docs, sf_dir).keep_good(docs, GOOD_FROM)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component at a Jaccard similarity threshold of 0.8."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights. Each document appears zero, one or two times."""
    return mix_sources(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign document chunks to positions in 2048-token sequences. Documents sampled twice are packed twice."""
    return build_packing_layout(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    return _apply_stages(STAGES, spark, sf_dir)


def run_to_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return one row of token IDs per sequence instead of the packing layout."""
    return build_training_sequences(_apply_stages(STAGES[:-1], spark, sf_dir))


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in stages:
        df = materialize(apply_stage(spark, df, sf_dir), name)
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--result-dir", required=True, help="a new folder for the packed pieces"
    )
    parser.add_argument(
        "--token-ids",
        action="store_true",
        help="write whole sequences of token ids instead",
    )
    options = parser.parse_args()
    job = run_to_sequences if options.token_ids else run
    job(build_session(), options.data_dir).write.parquet(options.result_dir)
