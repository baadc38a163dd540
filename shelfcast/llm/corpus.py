"""Corpus table readers, and the id, text and label conventions shared by the operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.session import apply_sql_defaults
from shelfcast.sources.staging import broadcast_if_small, counting, stage
from shelfcast.sources.tables import table_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, defaulting the session to small Arrow batches because texts can be long."""
    if apply_sql_defaults(spark).conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "8m")
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared staging directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_settings = {name: conf.get(name) for name in MATERIALIZE_SETTINGS}
    try:
        for name, value in MATERIALIZE_SETTINGS.items():
            conf.set(name, value)
        return stage(df, label)
    finally:
        for name, value in previous_settings.items():
            conf.set(name, value)


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    observed, observation = counting(df)
    return materialize(observed, label), observation.get["total"]


def materialize_for_join(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow DataFrame as a join input, to be broadcast if small and shuffled otherwise."""
    return broadcast_if_small(*materialize_with_count(df, label))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per key, for operators that need a unique row id.

    Rows with a null key are dropped. Among rows with the same key, the one with the greatest `order_by` value is
    kept. Only the keys and the rows with duplicate keys are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = (
        df.groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .select(key)
    )
    duplicate_keys, n_duplicate_keys = materialize_with_count(
        duplicate_keys, "repeated-ids"
    )
    if not n_duplicate_keys:
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys, n_duplicate_keys)
    max_row = F.max_by(
        F.struct(df["*"]), F.struct(order_by, F.to_json(F.struct(df["*"])))
    )
    deduplicated = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(df.join(duplicate_keys, key, "left_anti"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on doc_id, leaving the columns of `docs` unchanged."""
    excluded_ids = materialize_for_join(excluded.select("doc_id"), "dropped-ids")
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
