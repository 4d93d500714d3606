"""Test the secret rules against Python regexes, and the randomness tests on keys and non-secrets.

All credentials in this file are synthetic test data.
"""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    create_documents_from_texts,
    generate_text,
    read_sample_rows,
)
from tests.support import get_query_plan, table
from wattloom.llm import queries, randomness, secret_scan

HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
TEXTS = [
    f'😀 é token = "{HEX}" and "API_KEY":\'abc.def-12\' apikey=12345678',
    "passwd: short secret=token: 12345678 ſecret=12345678 password\t=12345678",
    f"AKIA{'A' * 11} AKIAAKIA{'B' * 8}x {HEX[:31]} {HEX[:32]}",
    f"\ufeff{HEX}é{HEX}",
    f"{HEX}AKIA{'Z' * 12}",
    "".join(f"é{i} secret={i:09}\n" for i in range(3000)),
    *EDGE_CASE_TEXTS,
]


def by_rules(text, whole_matches=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, texts):
    findings = collect_sorted_by_id(
        secret_scan.find_secrets(create_documents_from_texts(spark, texts)), "secrets"
    )
    return [[tuple(span.values()) for span in spans] for spans in findings]


def generate_random_keys(count, lengths):
    rng = Random(0)
    alphabets = list(randomness.ENCODINGS.values())
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.choice(lengths)))
        for _ in range(count)
    ]


def test_rule_findings_match_python_regexes(spark):
    findings = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_findings(spark, TEXTS)
    ]
    assert findings == list(map(by_rules, TEXTS))


def test_detects_random_keys_without_false_positives(spark):
    keys = generate_random_keys(300, [24, 30, 40, 64, 500])
    word_lists = [generate_text(i, 8).split() for i in range(50)]
    non_secrets = ["-".join(words) for words in word_lists] + [
        "/".join(words) + "/v2" for words in word_lists
    ]
    non_secrets += ["".join(words) for words in word_lists] + [
        "_".join(words).upper() for words in word_lists
    ]
    non_secrets += [f"ID{i:024}" for i in range(50)]
    non_secrets += [
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "AbstractSingletonProxyFactoryBean",
    ]
    findings = collect_findings(
        spark, [f"see {token}." for token in keys + non_secrets]
    )
    hits = [
        any(span[1:] == (4, 4 + len(key)) for span in spans)
        for key, spans in zip(keys, findings)
    ]
    assert np.mean(hits) > 0.95 and max(map(len, findings[: len(keys)])) == 1
    assert not any(findings[len(keys) :])


def test_detects_keys_in_mixed_alphabet_tokens(spark):
    rng, cases = Random(0), []
    for prefix, encoding, separator, suffix in [
        ("é https://example.org/my-files/", "base62", "", "/get-item"),
        ("https://example.org/files/", "base64url", "-", "/raw"),
        ("sk_live_", "base64", "+", ""),
    ]:
        for _ in range(40):
            key = separator.join(
                "".join(rng.choices(randomness.ENCODINGS[encoding], k=14))
                for _ in range(2)
            )
            cases.append((prefix + key + suffix, len(prefix), len(prefix + key)))
    paths = [
        f"{generate_text(i, 8).replace(' ', '-')}/{generate_text(50 + i, 8).replace(' ', '_')}"
        for i in range(20)
    ]
    findings = collect_findings(spark, [text for text, _, _ in cases] + paths)
    hits = [
        any(span[1] <= start and end <= span[2] for span in spans)
        for (_, start, end), spans in zip(cases, findings)
    ]
    assert np.mean(hits) > 0.95 and max(map(len, findings)) == 1
    assert not any(findings[len(cases) :])


def test_detects_keys_of_16_to_19_characters(spark):
    keys = generate_random_keys(200, [16, 17, 18, 19])
    findings = collect_findings(
        spark, [f"see {token}." for token in keys + [f"ID{i:014}" for i in range(50)]]
    )
    assert (
        np.mean(
            [
                spans == [("random", 4, 4 + len(key))]
                for key, spans in zip(keys, findings)
            ]
        )
        > 0.95
    )
    assert not any(findings[len(keys) :])


def test_random_key_p_values_are_approximately_uniform(spark):
    keys_df = create_documents_from_texts(
        spark, generate_random_keys(3000, [24, 40, 100])
    )
    scored_df = keys_df.withColumn(
        "p",
        10
        ** -randomness.non_randomness_score(
            col("text"), randomness.infer_encoding(col("text"))
        ),
    )
    p_values = np.array(collect_sorted_by_id(scored_df, "p"))
    assert (
        np.mean(p_values < 0.01) < 0.015
        and 0.03 < np.mean(p_values < 0.1) < 0.12
        and 0.4 < p_values.mean() < 0.65
    )


def test_rejection_levels_match_benjamini_hochberg_threshold(spark):
    rng, expected = np.random.default_rng(0), {}
    levels_by_stratum = {
        stratum: np.floor(-20 * exponent * np.log10(rng.random(400)))
        for stratum, exponent in [("a", 3), ("b", 9)]
    }
    for stratum, levels in levels_by_stratum.items():
        sorted_levels = np.sort(levels)[::-1]
        expected[stratum] = sorted_levels[
            10 ** (-sorted_levels / 20) <= 0.05 * np.arange(1, 401) / 400
        ].min()
    rows = [
        (stratum, int(level))
        for stratum, levels in levels_by_stratum.items()
        for level in levels
    ] + [("all random", 3)]
    assert (
        secret_scan.compute_rejection_levels(
            table(spark, "stratum string, level long", rows), 0.05
        )
        == expected
    )


def test_redaction_masks_exactly_the_detected_spans(spark):
    def mask_spans(text, spans):
        masked_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        return "".join(
            c if i not in masked_offsets else "" if i - 1 in masked_offsets else "#"
            for i, c in enumerate(text)
        )

    docs_df = create_documents_from_texts(spark, TEXTS)
    redacted_df = secret_scan.redact_secrets(docs_df, "#")
    assert collect_sorted_by_id(redacted_df, "text") == [
        t and mask_spans(t, spans)
        for t, spans in zip(TEXTS, collect_findings(spark, TEXTS))
    ]
    assert redacted_df.columns == docs_df.columns and "Python" not in get_query_plan(
        redacted_df
    )


def test_handles_empty_input_and_duplicate_rows(spark):
    assert secret_scan.find_secrets(documents(spark, [])).isEmpty()
    findings_df = secret_scan.find_secrets(
        documents(spark, [(None, "token=12345678")] * 2)
    )
    assert (
        collect_sorted_by_id(findings_df, "secrets")
        == [[{"kind": "assign", "start": 6, "end": 14}]] * 2
    )


def test_reported_assignment_span_starts_at_keyword(spark, source):
    texts = [f"😀 Token: '{HEX}' password=1234567", *TEXTS]
    source.add("documents", pa.table({"doc_id": range(len(texts)), "text": texts}))
    findings = sorted(queries.secret_findings(spark, source).collect())
    assert findings[0].spans == "assign:2:50,hex:10:50"
    serialized_spans = [
        ",".join(
            ":".join(map(str, span)) for span in by_rules(text, whole_matches=True)
        )
        for text in texts
    ]
    assert [row.base_sha256 for row in findings] == [
        sha256(spans.encode()).hexdigest() for spans in serialized_spans
    ]


def test_sample_corpus_findings_match_python_regexes(spark, data_dir):
    expected = []
    for row in read_sample_rows(data_dir / "sf0.01", "documents"):
        spans = by_rules(row["text"], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (row["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    findings = queries.secret_findings(spark, str(data_dir / "sf0.01")).collect()
    assert sorted(row[:5] for row in findings) == sorted(expected)
    assert (
        sum(row.n_assign for row in findings) > 0
        and sum(row.n_random for row in findings) < 5
    )
