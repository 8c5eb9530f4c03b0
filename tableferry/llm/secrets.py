"""Detect credentials in text with regex patterns and randomness tests, entirely in the JVM.

Patterns match secrets with a known format. In addition, every long token is tested against the
null hypothesis that it is random. The hypothesis is rejected for words, paths and identifiers;
the remaining tokens are reported. A corpus has millions of such tokens, so the Benjamini-Hochberg
procedure sets the rejection threshold: it bounds the expected fraction of truly random tokens
among those classified as non-random. It is stratified by encoding and length band, because test
power grows with length, and highly significant long tokens must not loosen the threshold for
short ones.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.columns import let, text_or_empty
from tableferry.llm.randomness import run_randomness_tests
from tableferry.llm.spans import sort_spans, find_matches

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "(?<![0-9a-f])[0-9a-f]{24,}"
_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_BANDS_PER_DOUBLING = 2
_SCORE_STEPS_PER_DECADE = 20
_MAX_SCORE = 20 * _SCORE_STEPS_PER_DECADE


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    into: str = "spans",
    *,
    false_discovery_rate: float = 0.001
) -> DataFrame:
    """Add or replace column `into` with (kind, start, end) spans, sorted by start and `KINDS`.

    A `random` span is a token of 20 or more characters that passes the randomness tests, unless
    it lies within a pattern match with the same end. Null and empty texts have no spans.
    Duplicate rows get identical spans, other columns are preserved, and empty input gives an
    empty result. Computing the thresholds takes an extra pass over the texts.
    """
    thresholds = compute_score_thresholds(docs, text, false_discovery_rate)
    return docs.withColumn(
        into,
        let(text_or_empty(text), lambda body: _find_secret_spans(body, thresholds)),
    )


def compute_score_thresholds(
    docs: DataFrame, text: str, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum score at which a token is classified as non-random, per stratum.

    Score s means p <= 10 ** (-s / 20). Rounding the p-value up keeps it valid, and replaces the
    Benjamini-Hochberg global sort with a histogram of at most 401 scores for each of a few
    hundred possible strata.
    """
    tokens = F.explode(
        F.regexp_extract_all(text_or_empty(text), F.lit(_TOKEN_PATTERN), 0)
    )
    scored = docs.select(tokens.alias("token")).select(
        F.inline(F.array(_score_token(F.col("token"))))
    )
    window = Window.partitionBy("stratum")
    cumulative_share = F.sum("count").over(window.orderBy(F.desc("grade"))) / F.sum(
        "count"
    ).over(window)
    histogram = (
        scored.groupBy("stratum", "grade").count().withColumn("share", cumulative_share)
    )
    p_value = F.pow(F.lit(10), -F.col("grade") / _SCORE_STEPS_PER_DECADE)
    significant = histogram.filter(p_value <= false_discovery_rate * F.col("share"))
    return dict(significant.groupBy("stratum").agg(F.min("grade")).collect())


def _score_token(token: Column) -> Column:
    def to_stratum_and_score(result: Column) -> Column:
        band = F.floor(_BANDS_PER_DOUBLING * F.log2(result["length"]))
        score = F.least(
            F.floor(-_SCORE_STEPS_PER_DECADE * F.log10(result["p"])), F.lit(_MAX_SCORE)
        )
        stratum = F.concat_ws("/", result["encoding"], band)
        return F.struct(stratum.alias("stratum"), score.alias("grade"))

    return let(run_randomness_tests(token), to_stratum_and_score)


def _find_secret_spans(text: Column, thresholds: Mapping[str, int]) -> Column:
    threshold_map = F.create_map(
        *(F.lit(part) for pair in thresholds.items() for part in pair)
    )

    def is_random(token: Column) -> Column:
        is_non_random = let(
            _score_token(token["value"]),
            lambda x: x["grade"] >= threshold_map[x["stratum"]],
        )
        return ~F.coalesce(is_non_random, F.lit(False)) if thresholds else F.lit(True)

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    assignment_text = F.when(text.contains("=") | text.contains(":"), text).otherwise(
        ""
    )
    spans = F.concat(
        _tag_spans(
            "assign",
            F.filter(
                find_matches(assignment_text, _ASSIGNMENT_PATTERN), has_long_value
            ),
        ),
        _tag_spans("access", find_matches(text, _ACCESS_KEY_PATTERN)),
        _tag_spans("hex", find_matches(text, _HEX_PATTERN)),
        _tag_spans("random", F.filter(find_matches(text, _TOKEN_PATTERN), is_random)),
    )
    return sort_spans(_drop_redundant_token_spans(spans), KINDS)


def _tag_spans(kind: str, matches: Column) -> Column:
    spans = F.transform(
        matches, lambda match: F.struct(F.lit(kind), match["start"], match["end"])
    )
    return spans.cast("array<struct<kind: string, start: int, end: int>>")


def _drop_redundant_token_spans(spans: Column) -> Column:
    """Drop `random` spans contained in a pattern match with the same end.

    Sorting by end and start puts such a match directly before the token it contains.
    """

    def add_sort_key(span: Column) -> Column:
        sort_key = {
            "end": span["end"],
            "start": span["start"],
            "tested": span["kind"] == "random",
        }
        return F.struct(
            *(value.alias(name) for name, value in sort_key.items()), span.alias("span")
        )

    def drop_redundant(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda x, i: ~(
                x["tested"] & F.get(entries, i - 1)["end"].eqNullSafe(x["end"])
            ),
        )

    return let(F.sort_array(F.transform(spans, add_sort_key)), drop_redundant)["span"]
