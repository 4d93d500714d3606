"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on us".split()
# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"score size taken position ids spans secrets removed set_id n_shingles row key id label range block rank".split(),
    "with.dot",
    "with`tick",
]


def generate_text(
    seed: int, n_words: int = 80, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "😀 𝒜\x00 İß\ufeff",
    "a" * 200_000,
    generate_text(-1, 60_000),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from null-padded ``(doc_id, text, lang, source)`` tuples and add the conflicting columns."""
    docs = table(
        spark, DOCUMENT_SCHEMA, [(*row, *[None] * (5 - len(row))) for row in rows]
    )
    return docs.select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_from_texts(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect rows sorted by ``doc_id``, as a list of values for one column or a list of tuples for several."""
    arrow_table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [arrow_table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values, strict=True))


def read_sample_rows(sf_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(sf_dir / f"{table_name}.parquet").to_pylist()
