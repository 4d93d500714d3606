"""Statistical randomness tests for short strings, implemented as column expressions.

Each test's null hypothesis is that the characters were drawn independently and uniformly from the string's
alphabet, as in a generated key. Words, paths, identifiers and counters give small p-values.
"""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    exp,
    greatest,
    instr,
    least,
    length,
    lit,
    log,
    log1p,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from wattloom.functions.columns import let, map_lookup
from wattloom.llm.spans import total

# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
_CHARACTER_CLASSES = ("a-z", "A-Z", "0-9", "+/_-")


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all of the token's characters, or null if none does."""
    matches = (
        when(token.rlike(rf"\A[{re.escape(alphabet)}]+\z"), name)
        for name, alphabet in ENCODINGS.items()
    )
    return coalesce(*matches)


def _log_tail(z: Column) -> Column:
    """Return the log upper-tail probability of the standard normal, using the approximation of Lin (1989)."""

    def log_survival(value: Column) -> Column:
        log_tail_prob = math.log(0.5) - 0.717 * F.abs(value) - 0.416 * value * value
        return when(value >= 0, log_tail_prob).otherwise(log1p(-exp(log_tail_prob)))

    return let(z, log_survival)


def _log_both_tails(z: Column) -> Column:
    return math.log(2) + _log_tail(F.abs(z))


def _chi_squared_z_score(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty (1931) cube root transformation."""
    variance = 2 / (9 * dof)
    return (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)


def _symbol_uniformity(token: Column, alphabet: Column, n: Column, k: Column) -> Column:
    """Return the log p-value of a chi-squared test on the symbol counts.

    For a token shorter than its alphabet, the statistic only counts pairs of equal symbols. That count has a
    heavier, Poisson tail, so the more conservative of the two z-scores is used.
    """
    counts = transform(
        split(alphabet, ""), lambda symbol: n - octet_length(replace(token, symbol))
    )

    def compute_log_p_value(sum_of_squares: Column) -> Column:
        poisson_z = 2 * (sqrt((sum_of_squares - n) / 2) - sqrt(n * (n - 1) / 2 / k))
        return _log_tail(
            least(_chi_squared_z_score(sum_of_squares * k / n - n, k - 1), poisson_z)
        )

    return let(
        total(transform(counts, lambda count: count * count), "double"),
        compute_log_p_value,
    )


def _class_uniformity(token: Column, alphabet: Column, n: Column, k: Column) -> Column:
    """Return the log p-value of a chi-squared test on character classes, which has power even for short tokens."""
    statistic, num_classes = lit(0.0), lit(0)
    for char_class in _CHARACTER_CLASSES:
        observed, class_size = (
            length(regexp_replace(text, f"[^{char_class}]+", ""))
            for text in (token, alphabet)
        )
        expected = n * class_size / k
        statistic += coalesce(
            try_divide((observed - expected) ** 2, expected), lit(0.0)
        )
        num_classes += (class_size > 0).cast("int")
    return _log_tail(
        let(num_classes - 1, lambda dof: _chi_squared_z_score(statistic, dof))
    )


def _order_tests(centred: Column, n: Column, k: Column) -> Column:
    """Sum the log p-values of a runs test on the two halves of the alphabet and a lag-1 serial correlation test."""
    num_pairs = (n - 1).cast("int")
    products = zip_with(
        F.slice(centred, 1, num_pairs),
        F.slice(centred, 2, num_pairs),
        lambda x, y: x * y,
    )

    def sum_log_p_values(lag_products: Column) -> Column:
        sign_changes = size(F.filter(lag_products, lambda product: product < 0))
        runs_z = (sign_changes - num_pairs / 2) / sqrt(num_pairs / 4)
        correlation_z = total(lag_products, "double") / (
            (k * k - 1) / 12 * sqrt(num_pairs)
        )
        return _log_both_tails(runs_z) + _log_both_tails(correlation_z)

    return let(products, sum_log_p_values)


def non_randomness_score(token: Column, encoding: Column) -> Column:
    """Return -log10 of the tests' combined p-value, for a token of two or more characters.

    The four tests are combined with Fisher's method, scaled following Brown (1975) because the runs and serial
    correlation tests are not independent.
    """

    def sum_log_p_values(alphabet: Column) -> Column:
        n, k = (octet_length(text).cast("double") for text in (token, alphabet))
        centred = transform(
            split(token, ""), lambda symbol: instr(alphabet, symbol) - (k + 1) / 2
        )
        uniformity = _symbol_uniformity(token, alphabet, n, k) + _class_uniformity(
            token, alphabet, n, k
        )
        return uniformity + let(centred, lambda values: _order_tests(values, n, k))

    half_chi_squared = -0.75 * let(map_lookup(encoding, ENCODINGS), sum_log_p_values)
    return let(
        half_chi_squared,
        lambda x: greatest(lit(0.0), (x - log(1 + x + x * x / 2)) / math.log(10)),
    )
