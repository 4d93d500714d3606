"""Convert raw documents to token ids in training order: filter, deduplicate, redact, mix and tokenize.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output DataFrame, and the input directory.
Null text is treated as empty, repeated rows are treated as duplicates, and extra columns pass through unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattloom.llm import bpe, jaccard_join, mixing, quality, queries, secret_scan
from wattloom.llm.tables import (
    read_documents,
    temp_column_name,
    stored,
    with_stored_order,
)
from wattloom.session import build_session

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MiB instead of the default 64 MiB, unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    _limit_arrow_batch_size(spark)
    return quality.drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.LEAST_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    _limit_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where redaction changes the text length."""
    original_length_col = temp_column_name()
    length = F.length("text")
    redacted = secret_scan.redact_secrets(docs.withColumn(original_length_col, length))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars",
            when(length != col(original_length_col), length).otherwise(col("n_chars")),
        )
    return redacted.drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size and sort the documents into training order."""
    schedules = mixing.assign_schedules_round_robin(docs, queries.SCHEDULES)
    return mixing.mix(docs, schedules, queries.MIX_BUDGET, queries.MIX_EPOCHS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and their decoded text. ``position`` records the training order."""
    _limit_arrow_batch_size(spark)
    ordered = with_stored_order(docs, "position")
    return bpe.encode(
        ordered, bpe.tokenizer_path(queries.VOCABULARY), with_decoded=True
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the tokenized corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.target)
