"""Column expressions for text spans: structs of ``start`` and exclusive ``end``, as zero-based code point offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from wattloom.functions.columns import let

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def total(numbers: Column, data_type: str = "long") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def cumulative_sum(numbers: Column, block_size: int = 256) -> Column:
    """Return the inclusive prefix sums of an array. Block sums are precomputed to keep long arrays cheap."""

    def prefix_sums_from_blocks(values: Column, block_sums: Column) -> Column:
        def prefix_sum_at(_: Column, index: Column) -> Column:
            preceding_sums = F.slice(
                block_sums, 1, floor(index / block_size).cast("int")
            )
            return total(preceding_sums) + total(
                F.slice(values, index - index % block_size + 1, index % block_size + 1)
            )

        return transform(values, prefix_sum_at)

    def compute_prefix_sums(values: Column) -> Column:
        block_starts = sequence(lit(1), greatest(size(values), lit(1)), lit(block_size))
        block_sums = transform(
            block_starts, lambda start: total(F.slice(values, start, block_size))
        )
        return let(block_sums, lambda sums: prefix_sums_from_blocks(values, sums))

    return let(numbers, compute_prefix_sums)


def find_all(text: Column, pattern: str) -> Column:
    """Return the span and ``token`` of every leftmost, non-overlapping regex match.

    Spark does not report match offsets, so they are computed from the cumulative lengths of the matches and gaps.
    """

    def build_span(end: Column, token: Column) -> Column:
        return struct(
            (end - length(token)).alias("start"), end.alias("end"), token.alias("token")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sum(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(size(matches) > 0, zip_with(ends, matches, build_span)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are overlapping or adjacent."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, index: (index == 0) | (start > get(ends, index - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(end < get(starts, index + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(
        array(starts, ends), lambda bounds: merge_sorted_bounds(bounds[0], bounds[1])
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each group of overlapping or adjacent spans with one ``replacement``. Null spans are a no-op."""

    def rebuild_text(utf32_bytes: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            with_bom = concat(
                lit(_BYTE_ORDER_MARK),
                substr(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return when(
                (start < end) | (start == 0) | (4 * end > length(utf32_bytes)),
                decode(with_bom, "UTF-32"),
            )

        # With starts and ends sorted independently, no span covers the text between the n-th end and the next start.
        gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
        gap_ends = array_append(
            sort_array(spans["start"]), (length(text) + 1).cast("long")
        )
        return array_join(zip_with(gap_starts, gap_ends, decode_segment), replacement)

    # Use fixed-width UTF-32: in UTF-8, every substring would require a scan from the start of the text.
    return when(size(spans) > 0, let(encode(text, "UTF-32"), rebuild_text)).otherwise(
        text
    )
