"""Queries that run each corpus operator with production settings on a full table in a data directory.

Classifiers are trained on all but one fold of the documents and flag that fold as `held_out`, so accuracy can be
measured directly from their output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.corpus import read_corpus_table, get_tokenizer_path
from shelfcast.llm.exact_dedup import find_duplicate_groups
from shelfcast.llm.html_extraction import extract_main_text
from shelfcast.llm.jaccard_join import find_similarity_classes
from shelfcast.llm.language import fit_language_model
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.nearest_neighbours import find_nearest_neighbours
from shelfcast.llm.packing import assemble_sequences, pack_pieces
from shelfcast.llm.quality import QualityModel, fit_quality_model
from shelfcast.llm.repeated_strings import remove_repeated_substrings
from shelfcast.llm.tokenizing import tokenize_documents
from shelfcast.llm.toxicity import fit_toxicity_model

TOXIC_FROM, GOOD_FROM = 0.7, 0.3
# (number of folds, index of the held-out fold)
TOXICITY_FOLDS = (3, 1)
QUALITY_FOLDS = (5, 0)
LANGUAGE_FOLDS = (3, 1)
QUERY_EVERY, N_NEIGHBOURS = 50, 5
SEQUENCE_LENGTH = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing the site template, boilerplate and markup."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), N_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLDS)
    )
    return _classify_scores(model.score(docs), TOXICITY_FOLDS, TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _classify_scores(
        train_quality_model(docs, data_dir).score(docs), QUALITY_FOLDS, GOOD_FROM
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely language of each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(
        docs.filter(~_is_held_out(LANGUAGE_FOLDS)),
        get_tokenizer_path(LANGUAGE_VOCABULARY),
    )
    return model.predict(docs).select(
        "doc_id", _is_held_out(LANGUAGE_FOLDS), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return find_similarity_classes(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 100+ bytes seen earlier in the corpus, and hash the remaining text."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document, with round-robin source weights 5, 2, 1 and a budget of 150% of the corpus."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents")).report()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group, ignoring whitespace."""
    return find_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 2048-token sequences."""
    return build_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on `docs` using the labels in `data_dir`."""
    return fit_quality_model(
        docs,
        _read_training_labels(docs.sparkSession, data_dir, "quality", QUALITY_FOLDS),
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Assemble the sequences described by `build_packing_layout` with their token ids, ready for training."""
    pieces = tokenize_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH
    )
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_LENGTH))


def _is_held_out(folds: tuple[int, int]) -> Column:
    """Return whether a row is in the held-out fold. Rows with a null doc_id are never held out."""
    n_folds, held_out_fold = folds
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(held_out_fold)
        .alias("held_out")
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, folds: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(folds))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _classify_scores(
    scores: DataFrame, folds: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", _is_held_out(folds), "score", predicted.alias("predicted")
    )
