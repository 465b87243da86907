"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "size",
        "score",
        "label",
        "block",
        "start",
        "spans",
        "item_ids",
        "found",
    ),
    *(
        "pattern",
        "draw",
        "slice",
        "verdict",
        "training",
        "cut",
        "marks",
        "repeat",
        "epoch",
        "a.b",
    ),
)

SYLLABLES = {
    "en": "th er on an re ing tion sh wh ly ed".split(),
    "fr": "eau é ou ment elle que ç oi eux è ai".split(),
    "de": "sch ung keit ü ß ei ge pf tz ö lich".split(),
    "ru": "ов ни ст ра ко ени ый ть же щ".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from the given language's syllables."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_row = (-3, generate_text(rng, 40), "en", "web")
    return [
        (-9, None, None, None),
        (-8, "", "en", "web"),
        (-7, " \t\n\x0b\x0c\r", "en", ""),
        (-6, "One", None, "web"),
        (-5, "ÉCOLE école x\x00y 🙂 İ", "fr", None),
        (-4, generate_text(rng, 90_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (-2, generate_text(rng, 30), "en", "web"),
        (-2, generate_text(rng, 35, "de"), "de", "web"),
        (None, generate_text(rng, 25, "fr"), "fr", "books"),
        (None, None, None, None),
    ]


def table(
    spark: SparkSession, schema: dict[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, null-padding short rows and adding columns with conflicting names."""
    df = create_df(spark, schema, (dict(zip(schema, row)) for row in rows))
    return df.select(
        "*",
        *(
            F.lit("x").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in schema
        ),
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``table`` with the document schema: ``doc_id, text, lang, source``."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))
