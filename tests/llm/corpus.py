"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st".split(),
    "fr": "é le ou ai en on an que tion ment eau è re ç oi ier elle aux eux".split(),
    "ru": "ко на по ст но то ра ен ов ни ро во ли ка".split(),
}

# Column names that the operators also use internally for temporary columns.
CONFLICTING_COLUMNS = "row node label key keys digest address text_hash found best stays spoilt copies copy sketches".split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    rows = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    rng = random.Random(0)
    duplicate_row = (4, generate_text(rng, 30), "en", "web", 1)
    rows = [
        (None, None, None, None, None),
        (None, generate_text(rng, 20), "en", None, None),
        (1, None, "en", "web", 0),
        (2, "", None, "web", 0),
        (3, " \n\t", "fr", "web", 3),
        duplicate_row,
        duplicate_row,
        (5, generate_text(rng, 40_000), "en", "web", None),
        (6, "x" * 100_000 + " " + "7" * 100_000, "en", "web", 2),
        (7, "😀 \x00 é" + generate_text(rng, 9, "fr"), "fr", "web", 5),
    ]
    return (
        make_df(spark, rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )
