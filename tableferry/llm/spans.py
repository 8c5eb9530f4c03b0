"""Helpers for arrays of (kind, start, end) text spans, in code points and with exclusive ends.

All helpers use built-in Spark expressions and run in near-linear time in the text length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.llm.columns import let, prefix_sums

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_matches(text: Column, pattern: str) -> Column:
    """Return (start, end, value) of the leftmost non-overlapping matches; none may be empty."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda a, b: F.length(a) + F.length(b))
        )
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by their kind's position in `kinds`."""

    def add_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(
            span["start"].alias("start"), kind_rank.alias("place"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated kind:start:end entries."""
    formatted = F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return F.array_join(formatted, ",")


def redact_spans(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Merge overlapping or adjacent spans and replace each with `mask`. Null text stays null."""

    def to_events(span: Column) -> Column:
        endpoints = (span["start"], -1), (span["end"], 1)
        return F.array(
            *(
                F.struct(pos.alias("at"), F.lit(delta).alias("by"))
                for pos, delta in endpoints
            )
        )

    def find_bounds(events: Column) -> Column:
        """Return 0, the start and end of each merged span, and the text length."""
        offsets = F.zip_with(
            events,
            prefix_sums(events["by"]),
            lambda event, depth: F.when(
                (depth == 0) | (depth == event["by"]), event["at"]
            ),
        )
        return F.concat(
            F.array(F.lit(0)), F.array_compact(offsets), F.array(F.length(text))
        )

    def extract_gaps(bounds: Column, utf32_text: Column) -> Column:
        """Return the text outside the spans. UTF-32 allows slicing without scanning the prefix."""

        def extract_gap(i: Column) -> Column:
            gap_bytes = utf32_text.substr(
                4 * bounds[i] + 1, 4 * (bounds[i + 1] - bounds[i])
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        return F.transform(
            F.sequence(F.lit(0), F.size(bounds) - 1, F.lit(2)), extract_gap
        )

    all_bounds = let(
        F.sort_array(F.flatten(F.transform(spans, to_events))), find_bounds
    )
    gaps = let(
        all_bounds,
        lambda bounds: let(F.encode(text, "UTF-32"), lambda x: extract_gaps(bounds, x)),
    )
    return F.when(F.size(spans) > 0, F.array_join(gaps, mask)).otherwise(text)
