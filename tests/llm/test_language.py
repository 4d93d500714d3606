"""Test language identification on held-out rows, on mixed-language texts, and against exhaustive search."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    collect_sorted_by_id,
    create_documents_from_texts,
    generate_text,
    read_sample_rows,
)
from wattloom.llm import queries
from wattloom.llm.language import fit_languages, identify_languages
from wattloom.llm.language_model import viterbi

# Synthetic languages, two of which share a script.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "sch eux çà öl ung qui tz oy".split(),
    "cc": "да ну ко ли ще".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 200, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for i in range(10)
    ]
    return fit_languages(
        documents(spark, [*rows, (None, None, "aa"), (1, "zzz", None)])
    )


def test_viterbi_matches_exhaustive_search():
    def score_path(scores, labels):
        return scores[list(labels), range(len(labels))].sum() - 1.5 * sum(
            a != b for a, b in pairwise(labels)
        )

    lengths = np.array([3, 0, 7, 1, 7, 5, 2])
    scores = np.random.default_rng(0).normal(0, 2, (3, lengths.sum()))
    labels = viterbi(scores, lengths, 1.5)
    for start, end in pairwise([0, *lengths.cumsum()]):
        best_score = max(
            score_path(scores[:, start:end], path)
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(scores[:, start:end], labels[start:end]) == pytest.approx(
            best_score
        )


def test_segments_mixed_language_text_into_spans(spark, model):
    parts = [
        (lang, generate_text(99, n_words, SYLLABLES_BY_LANGUAGE[lang]))
        for lang, n_words in [("aa", 20), ("bb", 60), ("cc", 1)]
    ]
    text = "😀 " + ". ".join(part for _, part in parts) + "!"
    predictions_df = identify_languages(
        create_documents_from_texts(
            spark, [text, f"{generate_text(1)} oy {generate_text(2)}"]
        ),
        model,
    )
    (main_lang, score, spans), (_, _, smoothed_spans) = collect_sorted_by_id(
        predictions_df, "lang_pred", "score", "spans"
    )
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans
    ] == parts
    assert (main_lang, score) == (
        "bb",
        pytest.approx(sum(map(str.isalpha, parts[1][1])) / sum(map(str.isalpha, text))),
    )
    assert [span["lang"] for span in smoothed_spans] == ["aa"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 \u0301", "日本語"]
    predictions_df = identify_languages(
        documents(spark, [*enumerate(texts), (None, None)]), model
    )
    for text, (lang, score, spans) in zip(
        [*texts, None],
        collect_sorted_by_id(predictions_df, "lang_pred", "score", "spans"),
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES_BY_LANGUAGE and 0 < score <= 1 and spans
        else:
            assert (lang, score, spans) == ("und", 0, [])
    assert model.label([b"", b"1"], 12).field("lang_pred").to_pylist() == ["und", "und"]


def test_spans_include_combining_marks(model):
    text = "bade\N{COMBINING ACUTE ACCENT}\N{COMBINING TILDE}"
    assert model.label([text.encode()], 12).field("spans").to_pylist() == [
        [{"start": 0, "end": 6, "lang": "aa"}]
    ]


def test_empty_training_set_gives_undetermined_language(spark):
    untrained_model = fit_languages(documents(spark, []))
    assert collect_sorted_by_id(
        identify_languages(
            create_documents_from_texts(spark, ["words"]), untrained_model
        ),
        "lang_pred",
    ) == ["und"]
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(
            documents(spark, [(1, "a", lang) for lang in "xyz"]), max_languages=2
        )


def test_accuracy_on_held_out_documents(spark, data_dir):
    expected_langs = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(data_dir / "sf0.01", "documents")
    }
    held_out = (
        queries.language_predictions(spark, str(data_dir / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        len(held_out) > 300
        and np.mean([row.lang_pred == expected_langs[row.doc_id] for row in held_out])
        > 0.99
    )
