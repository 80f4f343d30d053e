"""Find and replace text spans using built-in Spark functions.

A span is a struct of 0-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive). All
operations are row-local, and their cost is roughly linear in the text length and number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it, so ``body`` can reuse it while iterating an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_spans(
    text: Column, pattern: str, group: int = 0, whole_match: bool = False
) -> Column:
    """Return a group's ``start``, ``end`` and ``value`` for each leftmost, non-overlapping match.

    The group must end where the match ends. With ``whole_match``, ``start`` is that of the match.
    """
    # Each segment runs from the end of one match to the end of the next.
    segments = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), 0)

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def extend_to_match(span: Column, match: Column) -> Column:
        return span.withField("start", span["end"] - F.length(match))

    def locate_values(values: Column) -> Column:
        ends = let(
            F.transform(segments, lambda segment: F.length(segment)),
            _blocked_prefix_sums,
        )
        spans = F.zip_with(values, ends, build_span)
        if whole_match and group:
            spans = F.zip_with(
                spans, F.regexp_extract_all(text, F.lit(pattern), 0), extend_to_match
            )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), group), locate_values)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in a text, merging overlapping spans into a single replacement."""
    # With starts and ends sorted independently, each gap runs from the n-th end to the next start.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), 0).alias("start"),
        F.array_append(F.sort_array(spans["start"]), F.length(text)).alias("end"),
    )
    valid_gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    # UTF-32 is fixed-width, so an offset can be reached without scanning the text.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = F.substring(
            utf32, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), gap_bytes), "UTF-32")

    segments = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(valid_gaps, lambda gap: extract_gap(utf32, gap)),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, replacement)).otherwise(
        text
    )


def _blocked_prefix_sums(numbers: Column) -> Column:
    """Compute a non-empty array's inclusive prefix sums, in blocks because each append copies."""
    block_size = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    block_starts = F.sequence(F.lit(1), F.size(numbers), block_size)

    def merge_blocks(blocks: Column) -> Column:
        running_totals = _prefix_sums(F.transform(blocks, _last))
        return F.flatten(F.zip_with(blocks, running_totals, _offset_prefix_sums))

    return let(
        F.transform(
            block_starts,
            lambda start: _prefix_sums(F.slice(numbers, start, block_size)),
        ),
        merge_blocks,
    )


def _prefix_sums(numbers: Column) -> Column:
    empty_array = F.array().cast("array<int>")
    return F.aggregate(
        numbers, empty_array, lambda acc, x: F.array_append(acc, _last(acc) + x)
    )


def _offset_prefix_sums(sums: Column, total: Column) -> Column:
    return F.transform(sums, lambda partial_sum: partial_sum + total - _last(sums))


def _last(sums: Column) -> Column:
    return F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))
