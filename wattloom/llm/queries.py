"""Queries that run each operator on a full table from an input directory, using production settings."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
    try_element_at,
)

from wattloom.llm import (
    bpe,
    jaccard_join,
    language,
    line_dedup,
    minhash,
    mixing,
    neighbours,
    quality,
    secret_scan,
    toxicity,
)
from wattloom.llm.spans import total
from wattloom.llm.tables import held_out, read_documents, read_table

VOCABULARY = "word_bpe_49k.json"
# Weights 5, 2 and 1 are assigned round-robin. High-weight sources dominate early, and low-weight ones ramp up later.
SCHEDULES = ((6.5, 5.0, 3.5), (1.5, 2.5, 1.5), (0.5, 1.0, 1.5))
MIX_BUDGET, MIX_EPOCHS = 1.5, 2
LEAST_QUALITY, LEAST_TOXICITY = 0.5, 0.7

# Brute-force DuckDB reference query for ``jaccard_classes``.
JACCARD_CLASSES_SQL = (files(__package__) / "sql" / "jaccard_classes.sql").read_text(
    encoding="utf-8"
)


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)


def _training_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "labels").filter(~held_out())


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def quality_model(spark: SparkSession, source: str) -> quality.QualityModel:
    """Fit the quality classifier on the labelled documents that are not held out."""
    return quality.fit_quality(
        read_table(spark, source, "documents"), _training_labels(spark, source)
    )


def token_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    path = bpe.tokenizer_path(VOCABULARY, tokenizer_dir)
    return bpe.encode(read_documents(spark, source), path, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def jaccard_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, using exact Jaccard similarity."""
    return jaccard_join.jaccard_components(read_documents(spark, source)).drop(
        "set_id", "is_first"
    )


def minhash_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using verified MinHash candidate pairs."""
    return minhash.near_duplicates(read_documents(spark, source)).drop(
        "set_id", "is_first"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality, and flag those held out from training."""
    scored = quality.score_quality(
        read_documents(spark, source), quality_model(spark, source)
    )
    return _predictions(scored, LEAST_QUALITY)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    model = toxicity.fit_toxicity(
        read_table(spark, source, "documents"), _training_labels(spark, source)
    )
    return _predictions(
        toxicity.score_toxicity(read_documents(spark, source), model), LEAST_TOXICITY
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, with the spans of each language in it."""
    docs = read_documents(spark, source)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def curriculum_plan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count and training positions, sorted by first position."""
    docs = read_documents(spark, source)
    plan = mixing.plan_mix(
        docs,
        mixing.assign_schedules_round_robin(docs, SCHEDULES),
        MIX_BUDGET,
        MIX_EPOCHS,
    )
    first_position = try_element_at("positions", lit(1)).asc_nulls_last()
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    ).orderBy(first_position, "doc_id")


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's secrets by kind, and list them as ``kind:start:end``. Rule spans cover the full match."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.KINDS
    }
    return secret_scan.find_secrets(
        read_documents(spark, source), whole_matches=True
    ).select(
        "doc_id",
        *(counts[kind] for kind in secret_scan.RULES),
        _sha256(format_spans(filter_by_kind(*secret_scan.RULES))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        counts["random"],
    )


def nearest_embeddings(
    spark: SparkSession, source: str, query_step: int = 100
) -> DataFrame:
    """Index all embeddings, and find the ten nearest neighbours of each whose id is divisible by ``query_step``."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_step == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries)


def deduplicated_texts(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus, returning each cleaned text and its removed spans."""
    cleaned = line_dedup.remove_duplicate_spans(read_documents(spark, source))
    removed_chars = total(
        transform("removed", lambda span: span["end"] - span["start"])
    ).alias("removed_chars")
    return cleaned.select(
        "doc_id",
        size("removed").cast("long").alias("n_removed"),
        removed_chars,
        "removed",
        "text",
    )
