"""Test line deduplication against a sequential reference, and the removal of duplicate passages within lines."""

from random import Random

from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    create_documents_from_texts,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_tuples
from wattloom.llm import queries
from wattloom.llm.line_dedup import remove_duplicate_spans


def without(text, spans):
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


def test_keeps_only_first_occurrence_of_each_line(spark, as_if_large):
    rng = Random(0)
    lines = ["😀 é " + generate_text(i, i % 6) for i in range(60)]
    transforms = [str, str.upper, lambda line: line.replace(" ", " \t") + "\r"]
    texts = [
        "".join(rng.choice(transforms)(line) + "\n" for line in rng.choices(lines, k=5))
        for _ in range(60)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.split("\n")[:-1]:
            words = tuple(line.lower().split())
            expected[-1] += "" if words in seen and len(words) >= 4 else line + "\n"
            seen.add(words)
    actual = collect_sorted_by_id(
        remove_duplicate_spans(
            create_documents_from_texts(spark, texts), min_words=4, passage_words=None
        ),
        "text",
        "removed",
    )
    assert [text for text, _ in actual] == expected
    assert [
        without(text, removed) for text, (_, removed) in zip(texts, actual)
    ] == expected


def test_removes_short_duplicate_lines(spark, tmp_path):
    texts = [
        "Home\nAll rights reserved\none",
        "two\nall rights  reserved\nHome\nthree\ntwo",
    ]
    create_documents_from_texts(spark, [*texts, texts[0]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_by_id(
        queries.deduplicated_texts(spark, str(tmp_path)), "text"
    ) == [texts[0], "two\nthree\n", ""]


def test_keeps_duplicate_paragraph_in_top_ranked_document(spark):
    rows = [
        (1, "a b\nc\n\nd e", None, "web"),
        (2, "x y\n \nA b c", None, "books"),
        (0, "d e\n\na b", None, None),
    ]
    deduped_df = remove_duplicate_spans(
        documents(spark, rows), "paragraph", min_words=1, rank=col("source")
    )
    assert collect_sorted_by_id(deduped_df, "text") == ["a b", "d e", "x y\n \nA b c"]


def test_removes_duplicate_passages_regardless_of_line_breaks(spark):
    texts = [
        f"{generate_text(i, 20 + i)} {generate_text(1000 + i % 20, 50).replace(' ', chr(10), i % 7)} {generate_text(500 + i)}"
        for i in range(60)
    ]
    actual = collect_sorted_by_id(
        remove_duplicate_spans(create_documents_from_texts(spark, texts)), "text"
    )
    # The first occurrence of each passage loses only one-word lines that happen to be duplicates.
    seen = set()
    for text, cleaned in zip(texts[:20], actual):
        lines = [line for line in dict.fromkeys(text.split("\n")) if line not in seen]
        assert cleaned == "\n".join(lines)
        seen.update(lines)
    for i in range(20, 60):
        assert len(texts[i].split()) - len(actual[i].split()) == 50
        assert actual[i].startswith(generate_text(i, 20 + i)) and actual[i].endswith(
            generate_text(500 + i)
        )


def test_removes_full_span_of_duplicate_passage(spark, as_if_large):
    passages = [
        [f"é{i}w{word_idx}" for word_idx in range(50 + 7 * i)] for i in range(12)
    ]
    # The first occurrence of each passage is truncated at both ends, so the ends match only the second occurrence.
    texts = [
        " ".join([generate_text(i, 30), *words[4:-4], generate_text(50 + i, 30)])
        for i, words in enumerate(passages)
    ]
    texts += [" ".join(words) for words in passages]
    texts += [
        f"😀{i} {' '.join(words).upper()} end{i}" for i, words in enumerate(passages)
    ]
    texts += [f"one {generate_text(99, 70)} two {generate_text(99, 70)} three"]
    actual = collect_sorted_by_id(
        remove_duplicate_spans(create_documents_from_texts(spark, texts)),
        "text",
        "removed",
    )
    expected = [
        *(f"😀{i}  end{i}" for i in range(12)),
        f"one {generate_text(99, 70)} two  three",
    ]
    assert [text for text, _ in actual[24:]] == expected
    assert all(
        without(text, removed) == cleaned
        for text, (cleaned, removed) in zip(texts, actual)
    )


def test_returns_all_edge_case_rows(spark):
    line = generate_text(7, 30)
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, line), (20, line)]
    docs = documents(spark, [*rows, (None, line), (21, EDGE_CASE_TEXTS[-1])])
    deduped_df = remove_duplicate_spans(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, ""),
        *rows,
        (21, ""),
    ]
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()


def test_removes_duplicate_long_lines_from_sample_corpus(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(data_dir / "sf0.01", "documents")
    }
    actual = queries.deduplicated_texts(spark, str(data_dir / "sf0.01")).collect()
    assert {row.doc_id: row.text for row in actual} == {
        r.doc_id: without(texts[r.doc_id], r.removed) for r in actual
    }
    assert len(actual) == len(texts) and all(
        len(r.text) + r.removed_chars == len(texts[r.doc_id]) for r in actual
    )
    lines = [
        line
        for row in actual
        for line in row.text.split("\n")
        if line in texts[row.doc_id].split("\n")
    ]
    long_lines = [line for line in lines if len(line.split()) >= 20]
    assert len(long_lines) == len(set(long_lines)) > 1000
