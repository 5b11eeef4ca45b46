"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

type Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "text_key",
    "kept",
    "score",
    "ids",
    "block",
    "hash",
    "host",
    "identity",
    "document",
    "_lane",
)

_SYLLABLES = "ka lo mi ne su ra te vo di pé ñu Zo ba ge 中".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, a few of which occur frequently."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def make_edge_case_documents() -> list[Document]:
    """Return documents with null or duplicate IDs, null, empty or very long text, duplicate rows and unusual characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (None, generate_text(900, 40)),
        (None, generate_text(901, 40)),
        (None, None),
        (903, generate_text(901, 40)),
        (904, generate_text(904, 40)),
        (904, generate_text(904, 40)),
        (904, generate_text(905, 40)),
        (-5, "x"),
        (
            2**62,
            "\x00 nul \x00\x00 😀 İstanbul e\u0301 \u00a0\u2028 <|endoftext|> it's 1,000.5",
        ),
        (905, generate_text(906, 40_000)),
        (906, "a" * 20_000),
        (907, "la " * 5_000),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns that collide with the operators' internal ones."""
    template_df = spark.sql(
        "SELECT "
        + ", ".join(
            f"CAST(NULL AS {t}) AS {n}" for n, t in map(str.split, schema.split(","))
        )
    )
    arrow_schema = template_df.limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    df = (
        spark.createDataFrame(table).coalesce(3) if len(table) else template_df.limit(0)
    )
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, turning lists into tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending with nulls last."""
    return doc_id is None, doc_id or 0


def get_vocabulary_path(filename: str) -> Path:
    """Return the path to a public tokenizer's vocabulary file."""
    return Path(os.environ["TOKENIZER_DIR"], filename)
