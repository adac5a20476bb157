"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "\n\n",
    "one",
    "Two WORDS",
    "ÉCOLE école ǅ İ ß 😀\u00a0nbsp \x00 nul\u2028end",
    "x" * 100_000,
    " ".join(f"w{i % 9_000}" + "\n" * (i % 7 == 0) for i in range(30_000)),
]

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "line",
        "number",
        "key",
        "host",
        "count",
        "digest",
        "words",
        "items",
        "label",
        "draw",
    ),
    *(
        "band",
        "anchor",
        "piece",
        "size",
        "_slice",
        "holders",
        "n_words",
        "score",
        "odd.name",
    ),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], sources: Iterable[str | None] = ()
) -> DataFrame:
    """Build documents with sequential IDs from 0; the source defaults to ``web``."""
    source_by_id = dict(enumerate(sources))
    rows = [
        (n, t, "en", source_by_id.get(n, "web"), t and len(t) or 0)
        for n, t in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` with the literal value ``mine``."""
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def with_dirty_data(docs: DataFrame) -> DataFrame:
    """Add a duplicate row, a duplicate ID with null text, an all-null row and conflicting columns."""
    null_text_df = docs.where("doc_id = 4").withColumn("text", F.lit(None))
    null_row_df = make_df(docs.sparkSession, [(None,) * 5], DOCUMENTS_SCHEMA)
    return with_conflicting_columns(
        docs.union(docs.where("doc_id = 5")).union(null_text_df).union(null_row_df)
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words of two or three syllables each."""
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs outside the JVM."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
