"""Test the prefix join and the MinHash join against a brute-force all-pairs comparison."""

import re
from random import Random

import duckdb
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    create_documents_from_texts,
    generate_text,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples
from wattloom.llm import jaccard_join, linking, minhash, queries

JOINS = [jaccard_join.jaccard_components, minhash.near_duplicates]


def shingles(text, width=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_components(texts, threshold_percent=80, width=5):
    shingle_sets = [shingles(text, width) for text in texts]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    roots = list(range(len(shingle_sets)))
    while roots != (
        new_roots := [
            min(roots[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    ):
        roots = new_roots
    return [
        (len(shingle_set), root, len(neighbours))
        for shingle_set, root, neighbours in zip(
            shingle_sets, roots, adjacency, strict=True
        )
    ]


def generate_near_duplicate_texts():
    """Generate edits near the threshold, a transitive chain, templated texts, a shared passage and boundary pairs."""
    rng = Random(0)
    words = generate_text(0, 400).split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    for _ in range(90):
        edited = generate_text(rng.randrange(1, 4), 120).split()
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(120)] = rng.choice(["one", "two"])
        texts.append(" ".join(edited))
    texts += [f"{generate_text(5)} form{i}" for i in range(20)]
    texts += [f"{generate_text(6, 40)} {generate_text(100 + i, 30)}" for i in range(20)]
    texts += [
        generate_text(7, 84),
        *(
            f"{generate_text(7, 84)} {generate_text(200 + i, 20 + i // 2)}"
            for i in range(3)
        ),
    ]
    texts += [f"{generate_text(8, 84)} {generate_text(300 + i, 20)}" for i in (0, 1, 1)]
    texts += [
        "Two WORDS",
        "two\twords",
        "two\xa0words",
        "É",
        "é",
        *EDGE_CASE_TEXTS[:-1],
        None,
    ]
    texts += [generate_text(9, 9000), generate_text(9, 8000)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("join", JOINS)
def test_components_and_link_counts_match_brute_force(spark, as_if_large, join):
    texts = generate_near_duplicate_texts()
    components_df = join(create_documents_from_texts(spark, texts), block_sets=7)
    assert collect_sorted_by_id(
        components_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_components(texts)


@pytest.mark.parametrize("percent, width", [(55, 1), (30, 2)])
def test_prefix_join_is_exact_when_most_documents_overlap(spark, percent, width):
    rng = Random(percent)
    texts = [
        " ".join(rng.choices("abcdefghijklmnop"[: 16 // width], k=rng.randrange(14)))
        for _ in range(250)
    ]
    components_df = jaccard_join.jaccard_components(
        create_documents_from_texts(spark, texts), percent / 100, width, block_sets=16
    )
    assert collect_sorted_by_id(
        components_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_components(texts, percent, width)


def test_components_are_unchanged_without_link_counts(spark, as_if_large):
    texts = generate_near_duplicate_texts()
    components_df = jaccard_join.jaccard_components(
        create_documents_from_texts(spark, texts), block_sets=3, count_links=False
    )
    assert "n_links" not in components_df.columns
    assert collect_sorted_by_id(components_df, "n_shingles", "component_id") == [
        row[:2] for row in brute_force_components(texts)
    ]


def test_finds_large_component_without_comparing_all_blocks(spark, monkeypatch):
    # Every prefix and suffix is shared, so no texts collapse. The last text is similar but outside the component.
    texts = [f"head{i // 20} {generate_text(0)} tail{i % 20}" for i in range(400)] + [
        f"{generate_text(0)} {generate_text(1, 18)}"
    ]
    verified_links = linking.verified_links
    candidate_counts = []

    def spy_verified_links(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verified_links(candidates_df, *args)

    monkeypatch.setattr(linking, "verified_links", spy_verified_links)
    components_df = jaccard_join.jaccard_components(
        create_documents_from_texts(spark, texts), block_sets=10, count_links=False
    )
    assert collect_sorted_by_id(components_df, "component_id") == [0] * 400 + [400]
    assert sum(candidate_counts) < 4 * len(texts)


@pytest.mark.parametrize("join", JOINS)
def test_empty_input_has_no_components(spark, join):
    assert join(documents(spark, [])).isEmpty()


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    first = generate_text(1)
    second = generate_text(2)
    third = generate_text(3)
    long_text = EDGE_CASE_TEXTS[-1]
    expected = [
        (None, third),
        (1, first),
        (3, second),
        (4, ""),
        (4, ""),
        (5, None),
        (6, long_text),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (1, first),
            (2, first + " more"),
            (None, second),
            (3, first),
            (7, long_text + " end"),
        ],
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == expected


@pytest.mark.parametrize("query", [queries.jaccard_classes, queries.minhash_classes])
def test_components_match_reference_sql_on_sample_corpus(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_dir / "sf0.001" / "documents.parquet")
        ).create_view("documents")
        expected = connection.sql(queries.JACCARD_CLASSES_SQL).to_arrow_table()
    assert_same_rows(query(spark, str(data_dir / "sf0.001")), expected)


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    words = generate_text(0, 2000).split()
    pairs = [
        (" ".join(words[:1000]), " ".join(words[shift : shift + 1000]))
        for shift in range(0, 1001, 100)
    ]
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    pairs += [
        (None, ""),
        ("", "word"),
        ("A  b", "a\nB"),
        (EDGE_CASE_TEXTS[-1], EDGE_CASE_TEXTS[-1]),
    ]
    pairs_df = table(
        spark,
        "doc_id long, a string, b string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    signatures_df = pairs_df.withColumns(
        {name: minhash.minhash_signature(name) for name in "ab"}
    )
    estimates = collect_sorted_by_id(
        signatures_df.withColumn("likeness", minhash.likeness("a", "b")), "likeness"
    )
    assert estimates[: len(exact_jaccard)] == pytest.approx(exact_jaccard, abs=0.13)
    assert estimates[len(exact_jaccard) :] == [1, 0, 1, 1]
