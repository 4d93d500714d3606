"""Test each pipeline stage by comparing its output with that of the previous stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, read_sample_rows
from tests.support import records, table, collect_sorted_tuples
from wattloom.llm.tables import stored

# This key is made up for the test.
FAKE_SECRET = "q8Zr2LxV0bT7nKc4WmY1sHd9"


@pytest.fixture(scope="module")
def planted(data_dir, tmp_path_factory):
    """Write the sample corpus with an injected near duplicate, low-quality text, secret and null text.

    Return the corpus directory and the id of the clean document they were derived from.
    """
    corpus_dir, docs = tmp_path_factory.mktemp("corpus"), read_sample_rows(
        data_dir / "sf0.01", "documents"
    )
    labels = read_sample_rows(data_dir / "sf0.01", "labels")
    clean_doc = next(
        docs[row["doc_id"]]
        for row in labels
        if row["quality"] and docs[row["doc_id"]]["n_chars"] > 1500
    )
    words = clean_doc["text"].split(" ")
    texts = [
        clean_doc["text"] + " end",
        "!! ".join(words).upper(),
        " ".join([*words[::-1], FAKE_SECRET]),
        None,
    ]
    docs += [
        clean_doc | {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(texts, 5000)
    ]
    for name, rows in {"documents": docs, "labels": labels}.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir), clean_doc["doc_id"]


def test_each_stage_produces_expected_output(spark, planted, monkeypatch):
    corpus_dir, original_id = planted
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df: stage_outputs.append(stored(df)) or stage_outputs[-1],
    )
    tokenized = records(corpus_pipeline.run(spark, corpus_dir))
    assert [df.columns for df in stage_outputs[:4]] == [
        ["doc_id", "text", "lang", "source", "n_chars"]
    ] * 4
    filtered, deduped, redacted, mixed = map(records, stage_outputs[:4])

    def get_sorted_ids(rows):
        return sorted(row["doc_id"] for row in rows)

    assert (
        {original_id, 5000, 5002} <= set(get_sorted_ids(filtered))
        and 5001 not in get_sorted_ids(filtered)
        and len(filtered) > 800
    )
    assert 5000 not in get_sorted_ids(deduped) and len(
        {row["text"] for row in deduped}
    ) == len(deduped) > 0.85 * len(filtered)
    assert get_sorted_ids(redacted) == get_sorted_ids(deduped)
    [redacted_doc] = [row for row in redacted if row["doc_id"] == 5002]
    assert redacted_doc["text"].endswith(" [REDACTED]") and redacted_doc[
        "n_chars"
    ] == len(redacted_doc["text"])
    n_words_before, n_words_after = (
        sum(len((row["text"] or "").split()) for row in rows)
        for rows in (redacted, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.02)
    files = sorted(stage_outputs[3].inputFiles())
    ids_in_training_order = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert sorted((row["position"], row["doc_id"]) for row in tokenized) == list(
        enumerate(ids_in_training_order)
    )
    assert all(row["n_tokens"] == len(row["ids"]) > 0 for row in tokenized)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, quality int",
    }.items():
        table(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_tokenize_accepts_unmaterialized_input(spark):
    tokenized_df = corpus_pipeline.tokenize(
        spark, documents(spark, [(1, "a b"), (1, "a b"), (None, None)]), ""
    )
    assert collect_sorted_tuples(
        tokenized_df, "sum(n_tokens)", "count(DISTINCT position)"
    ) == [(4, 3)]
