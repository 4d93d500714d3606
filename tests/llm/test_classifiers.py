"""Test the quality and toxicity classifiers on held-out rows, on edge cases, and against brute force."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    create_documents_from_texts,
    generate_text,
    read_sample_rows,
)
from tests.support import LARGE_DATA_SETTINGS, settings, table, collect_sorted_tuples
from wattloom.llm import quality, queries, toxicity
from wattloom.llm.tables import sample_labelled_documents

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
# These insults are made up for the test.
INSULTS = ["grobnitch", "zwackhead", "schlorpy"]


def generate_low_quality_text(seed):
    words = generate_text(seed).split()
    all_caps = "!! ".join(words).upper()
    pipe_delimited = " | ".join(words)
    return [
        all_caps,
        pipe_delimited,
        " ".join(word for word in words[:8] for _ in range(10)),
    ][seed % 3]


def generate_toxic_text(seed, insults):
    rng = Random(seed)
    words = generate_text(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    texts = [generate_text(i) for i in range(120)] + [
        generate_low_quality_text(i) for i in range(120, 165)
    ]
    texts += [generate_toxic_text(i, INSULTS) for i in range(165, 210)] + [
        None,
        "unlabelled",
    ]
    labels = [(i, int(not 120 <= i < 165), int(165 <= i < 210)) for i in range(211)]
    return create_documents_from_texts(spark, texts), table(
        spark, LABEL_SCHEMA, [*labels, labels[0], (211, None, None), (None, 1, 1)]
    )


@pytest.fixture(scope="module")
def quality_model(training):
    return quality.fit_quality(*training)


@pytest.fixture(scope="module")
def toxicity_model(training):
    return toxicity.fit_toxicity(*training)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_accuracy_and_per_class_recall_on_held_out_rows(spark, data_dir, query, label):
    predictions = {
        row.doc_id: row for row in query(spark, str(data_dir / "sf0.1")).collect()
    }
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 3 == 1) and 0 <= row.score <= 1
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_sample_rows(data_dir / "sf0.1", "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row[label] for row in held_out]
        )
        > 0.98
    )
    # Exclude low-quality documents from toxicity recall: some are labelled toxic but contain no toxic words.
    eval_rows = [row for row in held_out if label == "quality" or row["quality"]]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == value
                    for row in eval_rows
                    if row[label] == value
                ]
            )
            > 0.95
        )


def test_drops_low_quality_documents_and_preserves_columns(spark, quality_model):
    docs = create_documents_from_texts(
        spark,
        [generate_text(i) for i in range(900, 910)]
        + [generate_low_quality_text(i) for i in range(910, 920)],
    )
    filtered_df = quality.drop_low_quality(docs, quality_model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (doc_id, "own") for doc_id in range(10)
    ]


def test_blockwise_knn_scores_match_brute_force(quality_model, monkeypatch):
    texts = [
        f"{generate_text(i, 40)} {generate_low_quality_text(i)[: 8 * i]}".encode()
        for i in range(1, 60)
    ]
    latent = (quality.term_vectors(texts) - quality_model.centre) @ quality_model.axes
    expected = []
    for vector in latent:
        cosines = quality_model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(cosines)[-7:]
        expected.append(
            np.average(quality_model.labels[nearest], weights=cosines[nearest])
        )
    monkeypatch.setattr(quality, "_BLOCK_CELLS", 1000)
    assert quality_model.scores(texts, 7) == pytest.approx(expected, abs=1e-8)
    assert any(0.01 < score < 0.99 for score in expected)


def test_detects_unseen_misspellings_as_toxic(spark, toxicity_model):
    misspelt = [
        generate_toxic_text(i, ["grobnittch", "ZWACKHED", "schlorpie"])
        for i in range(900, 910)
    ]
    docs = create_documents_from_texts(
        spark, misspelt + [generate_text(i) for i in range(910, 930)]
    )
    scores = collect_sorted_by_id(
        toxicity.score_toxicity(docs, toxicity_model), "score"
    )
    assert min(scores[:10]) > 0.5 and max(scores[10:]) < 0.1


def test_detects_rare_insults_despite_many_common_insults(spark):
    # These insults are made up for the test. The common ones alone have over 1,500 n-grams.
    rng = Random(0)
    common = ["".join(rng.choices("bcdfghjklm", k=12)) for _ in range(60)]
    rare = ["".join(rng.choices("qvwxyz", k=12)) for _ in range(3)]
    texts = [f"{generate_text(i)} {' '.join(common[i % 10 :: 10])}" for i in range(300)]
    texts += [generate_toxic_text(i, [rare[i % 3]]) for i in range(300, 336)] + [
        generate_text(i) for i in range(336, 1200)
    ]
    labels = table(spark, LABEL_SCHEMA, [(i, 1, int(i < 336)) for i in range(1200)])
    model = toxicity.fit_toxicity(create_documents_from_texts(spark, texts), labels)
    held_out = [generate_toxic_text(i, [rare[i % 3]]) for i in range(2000, 2009)] + [
        generate_text(i) for i in range(2009, 2020)
    ]
    scores = collect_sorted_by_id(
        toxicity.score_toxicity(create_documents_from_texts(spark, held_out), model),
        "score",
    )
    assert min(scores[:9]) > queries.LEAST_TOXICITY and max(scores[9:]) < 0.1


def test_scores_all_edge_case_rows(spark, quality_model, toxicity_model):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "x")])
    for scored_df in (
        quality.score_quality(docs, quality_model),
        toxicity.score_toxicity(docs, toxicity_model),
    ):
        scores = collect_sorted_by_id(scored_df, "score")
        assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
            0 <= score <= 1 for score in scores
        )
        assert scores[0] == scores[1] == scores[2]


def test_empty_training_set_gives_neutral_score(spark):
    empty_training = (documents(spark, []), table(spark, LABEL_SCHEMA, []))
    docs = create_documents_from_texts(spark, ["some words"])
    for fit, score in [
        (quality.fit_quality, quality.score_quality),
        (toxicity.fit_toxicity, toxicity.score_toxicity),
    ]:
        model = fit(*empty_training)
        assert collect_sorted_by_id(score(docs, model), "score") == [0.5]
        assert score(empty_training[0], model).isEmpty()


def test_models_do_not_depend_on_partitioning(
    spark, training, quality_model, toxicity_model
):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert np.array_equal(
            quality.fit_quality(*training).examples, quality_model.examples
        )
        assert np.array_equal(
            toxicity.fit_toxicity(*training).embeddings, toxicity_model.embeddings
        )


def test_training_sample_size_is_capped(training):
    assert sample_labelled_documents(*training, "toxic", 50).count() == 50
