"""Detect and redact credentials using only built-in Spark functions.

Three regex rules match common formats. In addition, every long token in a known key encoding is a candidate, and
is dismissed only if the statistical tests show that it is not random. A corpus-wide Benjamini-Hochberg procedure
makes that decision, so at most ``false_discovery_rate`` of the dismissed tokens are expected to be keys.
The tests gain power with token length, so each encoding and length bucket has its own threshold.
Tokens that mix alphabets, such as a key after a prefix or inside a path, are split and their subtokens tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    flatten,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from wattloom.functions.columns import let, alias_columns
from wattloom.llm.randomness import infer_encoding, non_randomness_score
from wattloom.llm.spans import find_all, merge_spans, replace_spans
from wattloom.llm.tables import temp_column_name

# Maps each kind to its regex, the capture group containing the secret, and the minimum secret length.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = (*RULES, "random")
FALSE_DISCOVERY_RATE = 0.02
MIN_CANDIDATE_LENGTH = 16

_WORD_OR_NUMBER = r"\A([A-Z]?[a-z]+|[A-Z]+|[0-9]+)\z"
# P-values are rounded up into logarithmic bins (levels), so a histogram can summarise any number of tests.
_LEVELS_PER_DECADE, _DECADES = 20, 15


def _find_tokens(text: Column, punctuation: str, min_length: int) -> Column:
    """Find all maximal runs of letters, digits and ``punctuation`` with at least ``min_length`` characters."""
    return find_all(
        text, rf"(?<![A-Za-z0-9{punctuation}])[A-Za-z0-9{punctuation}]{{{min_length},}}"
    )


def _split_token(match: Column, min_length: int) -> Column:
    """Split a mixed-alphabet token three ways: on ``_-``, on ``+/`` and on both. Other tokens are kept whole."""

    def to_absolute_span(subtoken: Column) -> Column:
        span = {name: match["start"] + subtoken[name] for name in ("start", "end")}
        return struct(*alias_columns(**span, token=subtoken["token"]))

    # A subtoken without punctuation could come from all three splits, and must be counted only once.
    punctuated = concat(
        *(
            _find_tokens(match["token"], punctuation, min_length)
            for punctuation in ("+/", "_-")
        )
    )
    punctuated = F.filter(
        punctuated, lambda subtoken: subtoken["token"].rlike("[+/_-]")
    )
    subtokens = concat(punctuated, _find_tokens(match["token"], "", min_length))
    is_mixed = match["token"].rlike("[+/]") & match["token"].rlike("[_-]")
    return when(is_mixed, transform(subtokens, to_absolute_span)).otherwise(
        array(match)
    )


def _find_candidates(text: Column, min_length: int) -> Column:
    """Return each candidate token's span, ``stratum`` and p-value bin (``level``)."""

    def score_candidate(match: Column, encoding: Column) -> Column:
        length_bucket = floor(2 * log2(length(match["token"])))
        level = floor(
            least(non_randomness_score(match["token"], encoding), lit(_DECADES))
            * _LEVELS_PER_DECADE
        )
        stratum = concat_ws("/", encoding, length_bucket.cast("string"))
        span = (match[name].alias(name) for name in ("start", "end"))
        return struct(*span, stratum.alias("stratum"), level.alias("level"))

    tokens = flatten(
        transform(
            _find_tokens(text, "+/_-", min_length),
            lambda match: _split_token(match, min_length),
        )
    )
    tokens = F.filter(tokens, lambda match: ~match["token"].rlike(_WORD_OR_NUMBER))
    return transform(
        tokens,
        lambda match: let(
            infer_encoding(match["token"]),
            lambda encoding: score_candidate(match, encoding),
        ),
    )


def compute_rejection_levels(
    test_results: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the lowest ``level`` that Benjamini-Hochberg rejects in each ``stratum``. There are at most 500 strata."""
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy(desc("level"))
    ) / F.sum("count").over(stratum_window)
    histogram = (
        test_results.groupBy("stratum", "level")
        .count()
        .withColumn("share", cumulative_fraction)
    )
    significant = histogram.filter(
        10 ** (-col("level") / _LEVELS_PER_DECADE)
        <= false_discovery_rate * col("share")
    )
    return dict(significant.groupBy("stratum").agg(F.min("level")).collect())


def _rule_spans(text: Column, pattern: str, group: int, min_length: int) -> Column:
    """Return the span and ``match_start`` of each secret of at least ``min_length``. The secret must end its match."""

    def extract_secret_span(match: Column) -> Column:
        secret = (
            regexp_extract(match["token"], pattern, group) if group else match["token"]
        )
        return struct(
            *alias_columns(
                start=match["end"] - length(secret),
                end=match["end"],
                match_start=match["start"],
            )
        )

    return F.filter(
        transform(find_all(text, pattern), extract_secret_span),
        lambda span: span["end"] - span["start"] >= min_length,
    )


def _random_spans(
    text: Column, rejection_levels: dict[str, int], min_length: int
) -> Column:
    """Return the spans of candidates below their stratum's rejection level. Strata without one keep all candidates."""
    thresholds = create_map(
        *(lit(item) for entry in rejection_levels.items() for item in entry)
    ).cast("map<string, long>")

    def is_non_random(candidate: Column) -> Column:
        return (
            candidate["level"] >= try_element_at(thresholds, candidate["stratum"])
        ).eqNullSafe(True)

    # Merge the spans because subtokens of the same token can overlap.
    return let(
        F.filter(
            _find_candidates(text, min_length),
            lambda candidate: ~is_non_random(candidate),
        ),
        merge_spans,
    )


def _select_span_bounds(spans: Column, start_field: str) -> Column:
    return transform(
        spans,
        lambda span: struct(*alias_columns(start=span[start_field], end=span["end"])),
    )


def _exclude_spans(spans: Column, excluded: Column) -> Column:
    """Return the spans not in ``excluded``. Spans are packed into integers so Spark compares them with a hash set."""
    packed = (
        transform(side, lambda span: shiftleft(span["start"], 32) + span["end"])
        for side in (spans, excluded)
    )
    remaining = array_except(*packed)
    return transform(
        remaining,
        lambda key: struct(*alias_columns(start=shiftright(key, 32), end=key % 2**32)),
    )


def _merge_findings(spans_by_kind: Column) -> Column:
    """Merge one array of spans for each of ``KINDS`` into findings, sorted by start and then by kind."""

    def build_sort_keys(spans: Column, kind_idx: Column) -> Column:
        return transform(
            spans, lambda span: array(span["start"], kind_idx, span["end"])
        )

    keys = sort_array(flatten(transform(spans_by_kind, build_sort_keys)))
    return transform(
        keys,
        lambda key: struct(
            *alias_columns(kind=lit(list(KINDS))[key[1]], start=key[0], end=key[2])
        ),
    )


def _build_secrets_column(
    docs: DataFrame,
    false_discovery_rate: float,
    min_length: int,
    whole_matches: bool = False,
) -> Column:
    """Compute rejection levels in a first pass over the corpus, and return the expression for a row's findings."""
    text = col("text").cast("string")
    rejection_levels = compute_rejection_levels(
        docs.select(inline(_find_candidates(text, min_length))), false_discovery_rate
    )
    spans_by_rule = array(*(_rule_spans(text, *rule) for rule in RULES.values()))
    random_spans = _random_spans(text, rejection_levels, min_length)

    def build_spans_by_kind(rule_spans: Column) -> Column:
        reported = transform(
            rule_spans,
            lambda spans: _select_span_bounds(
                spans, "match_start" if whole_matches else "start"
            ),
        )
        return concat(
            reported, array(_exclude_spans(random_spans, flatten(rule_spans)))
        )

    return _merge_findings(let(spans_by_rule, build_spans_by_kind))


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    min_length: int = MIN_CANDIDATE_LENGTH,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and ``end``, sorted by start, then ``KINDS`` order.

    A span covers only the secret, which for an assignment is its value; with ``whole_matches`` it starts at the
    assignment's keyword. Findings of different kinds may overlap, but a secret matched by a rule is not also
    reported as random. Null and empty texts have no findings. Duplicate rows are scanned and counted separately.
    The corpus is read twice, and only a histogram is shuffled.
    """
    return docs.withColumn(
        "secrets",
        _build_secrets_column(docs, false_discovery_rate, min_length, whole_matches),
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    min_length: int = MIN_CANDIDATE_LENGTH,
) -> DataFrame:
    """Replace every span detected by ``find_secrets`` with ``mask``. All rows are kept, and null texts stay null."""
    secrets_col = temp_column_name()
    scanned = docs.withColumn(
        secrets_col, _build_secrets_column(docs, false_discovery_rate, min_length)
    )
    return scanned.withColumn(
        "text", replace_spans(col("text"), col(secrets_col), mask)
    ).drop(secrets_col)
