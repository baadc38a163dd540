"""Run a corpus operator with `python -m shelfcast.llm JOB --data-dir FOLDER`, or pass this file to spark-submit."""

import sys
from shelfcast.llm import queries

CORPUS_JOBS = {
    "main_text": queries.main_text,
    "similar_embeddings": queries.similar_embeddings,
    "toxicity_scores": queries.toxicity_scores,
    "quality_scores": queries.quality_scores,
    "languages": queries.languages,
    "near_duplicates": queries.near_duplicates,
    "repeated_passages": queries.repeated_passages,
    "source_mix": queries.source_mix,
    "exact_duplicates": queries.exact_duplicates,
    "packed_sequences": queries.packed_sequences,
}
