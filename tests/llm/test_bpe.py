"""Test the BPE automaton against sequential merging, and the codec against the tokenizers library."""

from hashlib import sha256
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    create_documents_from_texts,
    read_sample_rows,
)
from tests.support import get_query_plan, table
from wattloom.llm import bpe, queries
from wattloom.llm.bpe_automaton import TokenAutomaton

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TOKENIZER_EDGE_CASES = [
    "It'S we'll  I'd\n\n 12.5",
    "ΟΔΟΣ İı e\u0301 ﬁ",
    "a<|endoftext|> <|ENDOFTEXT|>b</w>",
    "\x1c\x85\xa0x\u3000y 日本語",
]


@st.composite
def merge_lists(draw):
    n_merges = draw(st.integers(0, 12))
    return [
        (draw(st.integers(0, merged - 1)), draw(st.integers(0, merged - 1)), merged)
        for merged in range(2, 2 + n_merges)
    ]


def apply_merges_sequentially(tokens, merges):
    for left, right, merged in merges:
        output = []
        for token in tokens:
            if output and (output[-1], token) == (left, right):
                output[-1] = merged
            else:
                output.append(token)
        tokens = output
    return tokens


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(merge_lists(), st.lists(st.integers(0, 1), max_size=30))
def test_automaton_matches_sequential_merges(merges, word):
    automaton = TokenAutomaton([0, 1], merges)
    assert automaton.encode(word) == apply_merges_sequentially(word, merges)
    expansions = {0: [0], 1: [1]}
    for left, right, merged in merges:
        expansions[merged] = expansions[left] + expansions[right]
    for pair in map(list, product(expansions, repeat=2)):
        assert automaton.accepts(pair) == (
            apply_merges_sequentially(expansions[pair[0]] + expansions[pair[1]], merges)
            == pair
        )


def test_rejects_merges_referencing_later_tokens():
    with pytest.raises(ValueError, match="earlier merges"):
        TokenAutomaton([0, 1], [(3, 0, 2), (0, 1, 3)])


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encoding_matches_reference_across_unicode_scripts(name):
    path = bpe.tokenizer_path(name)
    code_points = [
        *range(0x600),
        *range(0x2000, 0x2100),
        *range(0x3000, 0x3100),
        *range(0x3100, 0xD800, 61),
        0x1F600,
    ]
    texts = [
        f"A{chr(code_point)}b {chr(code_point) * 2}1'S" for code_point in code_points
    ]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert bpe.compile_codec(path).encode(
        [text.encode() for text in texts]
    ).to_pylist() == [e.ids for e in expected]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    path = bpe.tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES]
    reference = Tokenizer.from_file(path)
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    actual = collect_sorted_by_id(
        bpe.decode(bpe.encode(create_documents_from_texts(spark, texts), path), path),
        "ids",
        "n_tokens",
        "decoded",
    )
    assert actual == [
        (ids, len(ids), reference.decode(ids, skip_special_tokens=False))
        for ids in expected_ids
    ]
    if name.startswith("byte"):
        assert [decoded for *_, decoded in actual] == [text or "" for text in texts]


def test_unknown_ids_are_skipped(spark):
    df = table(
        spark,
        "doc_id long, ids array<int>",
        [(1, None), (2, [64, None, -1, 10**6, 65])],
    )
    assert collect_sorted_by_id(
        bpe.decode(df, bpe.tokenizer_path(VOCABULARIES[1])), "decoded"
    ) == ["", "ab"]


def test_every_row_is_encoded_without_a_shuffle(spark):
    path = bpe.tokenizer_path(VOCABULARIES[0])
    assert bpe.encode(documents(spark, []), path).isEmpty()
    docs_with_duplicates = documents(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    assert collect_sorted_by_id(bpe.encode(docs_with_duplicates, path), "n_tokens") == [
        2,
        2,
        1,
    ]
    assert "Exchange" not in get_query_plan(
        bpe.encode(spark.range(1).selectExpr("string(id) AS text"), path)
    )


def test_token_digests_match_reference_on_sample_corpus(spark, data_dir):
    reference = Tokenizer.from_file(bpe.tokenizer_path(queries.VOCABULARY))
    expected = []
    for row in read_sample_rows(data_dir / "sf0.001", "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sorted(
        queries.token_digests(spark, str(data_dir / "sf0.001")).collect()
    ) == sorted(expected)
