"""Small test corpora. All text, including low-quality and toxic samples, is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "ka": "ka ri to mu ne sa ki ro ha yu".split(),
    "sch": "sch ung ver ge lich ein au ber keit ß".split(),
    "ru": "ра но ви ка ст про ли ом ту же".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """label score size row n_rows n_copies class_id root table cohort host n_cohorts start end anchor
    edges kept keep_id epoch weight target length offset piece lot language width block rank _slice _salt""".split()


def words(seed: int, n_words: int, language: str = "ka") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, language: str = "ka") -> str:
    tokens = words(seed, n_words, language)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def documents(spark, texts: Sequence[str | None] | dict[int, str | None]) -> DataFrame:
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_dataframe(
        spark,
        [(doc_id, text, "ka", "web") for doc_id, text in id_text_pairs],
        DOCUMENT_SCHEMA,
    )


def get_shuffle_nodes(df: DataFrame) -> list[str]:
    """Return the shuffle Exchange nodes in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [node for node in plan.splitlines() if " Exchange " in node]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


LONG_TEXT = generate_text(999, 60_000)
EDGE_CASE_ROWS = [
    (101, None, None, None),
    (102, "", "ka", "web"),
    (103, " \t\r\n", "ka", None),
    (104, LONG_TEXT, None, "books"),
    (105, generate_text(105, 40), "ka", "web"),
    (105, generate_text(105, 40), "ka", "web"),
    (None, generate_text(106, 40), "ka", "web"),
]


def make_edge_case_documents(spark, *extra_dfs: DataFrame) -> DataFrame:
    """Union `extra_dfs` with null, empty, blank and long texts, a duplicate and a null id; add conflicting columns."""
    df = create_local_dataframe(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    for extra_df in extra_dfs:
        df = extra_df.unionByName(df)
    return with_conflicting_columns(df)
