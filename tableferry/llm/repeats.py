"""Remove substrings that occurred earlier in the corpus, using a sharded suffix array.

A window is the first `min_bytes` of a suffix. Sorting all suffixes on one machine or shuffling
them individually is too expensive, so they are distributed in segments:

1. Each window is bucketed by its minimizer, the q-gram with the lowest hash. Identical windows
   share a bucket, as do runs of adjacent windows, which are shuffled together as one segment.
2. A bucket with a single segment has no duplicates. Bytes are fetched only for the other buckets.
3. Identical segments are deduplicated, keeping the earliest. Buckets that are still oversized are
   split by the hash of the whole window, so that common phrases cannot cause task skew.
4. Each shard of buckets is suffix-sorted by bucket-pointer refinement to find the first
   occurrence of each window. All other windows from step 2 are duplicates.

Hashes only determine where bytes are compared; collisions affect performance but not results.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    apply_row_udf,
    ranges,
    mark_run_starts,
)
from tableferry.llm.columns import concat_binary, let, text_bytes
from tableferry.llm.suffixes import pack_eight_grams, mark_first_occurrences
from tableferry.storage import Materializer, scratch_tables, materialize_result

_DOCUMENT_KEYS = ("place", "digest")
_RUNS_SCHEMA = "place long, digest long, start int, windows int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_QGRAM_SIZE = 32
_HASH_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    min_bytes: int = 100,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Return each row's id, `n_bytes`, the `removed` byte spans and the `kept` bytes.

    A byte is removed if it is part of a substring of `min_bytes` that also starts earlier: in a
    document with a smaller id, or at a lower offset in the same one. Substrings are matched
    against the original input and never cross documents. Spans are maximal, have exclusive ends,
    and may split a multi-byte character.

    Null text is treated as empty. Rows with the same id and text count as one document, and each
    gets its result. Different texts with the same id are ordered by hash, and null ids sort last.
    Other columns are ignored, and empty input gives an empty result. `bucket_rows` limits the
    segments per bucket and does not affect the result.
    """
    if not 8 <= min_bytes <= 1 << 20:
        raise ValueError("min_bytes must lie between 8 and 1,048,576")
    keyed_docs = docs.select(
        column(id_column).alias("id"),
        F.coalesce(column(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("place"),
        F.xxhash64(text_bytes(text)).alias("digest"),
        text_bytes(text).alias("body"),
    )
    spark = docs.sparkSession
    with scratch_tables(
        spark, "repeat-search", "zstd"
    ) as materialize, _enable_shuffle_cleanup(spark):
        candidates = materialize(
            _find_candidate_runs(keyed_docs, min_bytes, materialize)
        )
        # Materialize twice so that the document and segment shuffle files never coexist.
        segments = materialize(
            _deduplicate_segments(
                materialize(_extract_segments(candidates, keyed_docs, min_bytes))
            )
        )
        first_runs = _find_first_occurrences(
            segments, min_bytes, bucket_rows, materialize
        )
        spans = materialize_result(
            _find_duplicate_spans(candidates, first_runs, min_bytes), "repeated-spans"
        )
    with_spans = keyed_docs.join(spans, list(_DOCUMENT_KEYS), "left")
    with_spans = with_spans.withColumn(
        "removed", F.coalesce("removed", F.array().cast(_SPANS_TYPE))
    )
    return with_spans.select(
        F.col("id").alias(id_column),
        F.length("body").cast("long").alias("n_bytes"),
        "removed",
        _remove_spans(F.col("body"), F.col("removed")).alias("kept"),
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each step's shuffle files once it is materialized; they are as large as the corpus."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_candidate_runs(
    docs: DataFrame, length: int, materialize: Materializer
) -> DataFrame:
    """Return each document's `runs` of windows that share a bucket with another run."""
    eligible_docs = docs.filter(F.length("body") >= length).drop("id")
    runs = map_batches(
        eligible_docs,
        partial(_bucket_runs, length=length),
        f"bucket long, {_RUNS_SCHEMA}",
    )
    # Materialize first so that Spark can split the join on skewed buckets.
    shared_buckets = materialize(
        runs.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    candidates = runs.join(shared_buckets, "bucket", "left_semi").groupBy(
        *_DOCUMENT_KEYS
    )
    return candidates.agg(
        F.collect_set(F.struct("start", "windows", "bucket")).alias("runs")
    )


def _bucket_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Columns]:
    for batch in batches:
        text, offsets = _flatten_binary_array(batch["body"])
        changes, buckets = _find_minimizer_changes(text, length)
        # Clip the runs so that no window crosses a document boundary.
        doc_start = offsets[:-1]
        doc_stop = offsets[1:] - length + 1
        first_run = np.searchsorted(changes, doc_start, "right") - 1
        counts = np.searchsorted(changes, doc_stop) - first_run
        run_idx, row_idx = ranges(first_run, counts), np.repeat(
            np.arange(len(doc_start)), counts
        )
        start = np.maximum(changes[run_idx], doc_start[row_idx])
        stop = np.minimum(np.append(changes, len(text))[run_idx + 1], doc_stop[row_idx])
        yield {name: batch[name].take(row_idx) for name in _DOCUMENT_KEYS} | {
            "bucket": buckets[run_idx],
            "start": start - doc_start[row_idx],
            "windows": stop - start,
        }


def _find_minimizer_changes(
    text: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer position changes, and each minimizer's hash.

    Ties go to the leftmost q-gram, so two identical windows never belong to the same run.
    """
    q = min(_QGRAM_SIZE, length // 8 * 8)
    changes, buckets, last_position = [], [], -1
    for batch_start in range(0, len(text) - length + 1, _HASH_BATCH_SIZE):
        grams = pack_eight_grams(
            text[batch_start : batch_start + _HASH_BATCH_SIZE + length - 1]
        )
        hashes = np.zeros(len(grams) - q + 1, np.uint64)
        for offset in range(0, q, 8):
            hashes ^= grams[offset : offset + len(hashes)]
            hashes ^= hashes >> np.uint64(29)
            hashes *= _HASH_MULTIPLIER
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, length - q + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions = (minima & _POSITION_MASK).view(np.int64)
        change_idx = np.flatnonzero(
            np.diff(positions, prepend=last_position - batch_start)
        )
        changes.append(batch_start + change_idx)
        buckets.append(hashes[positions[change_idx]].view(np.int64))
        last_position = batch_start + positions[-1]
    return np.concatenate(changes), np.concatenate(buckets)


def _extract_segments(candidates: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Return one segment per run: the bytes that its windows cover."""

    def slice_segments(body: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "bytes", body.substr(run.start + 1, run.windows + length - 1)
            ),
        )

    joined = docs.join(candidates, list(_DOCUMENT_KEYS))
    return joined.select(*_DOCUMENT_KEYS, F.inline(let(F.col("body"), slice_segments)))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment; later copies cannot contain a first occurrence."""
    earliest = F.min(F.struct(*_DOCUMENT_KEYS, "start")).alias("at")
    deduplicated = segments.groupBy("bucket", "windows", "bytes").agg(earliest)
    return deduplicated.select("bucket", "at.*", "windows", "bytes")


def _find_first_occurrences(
    segments: DataFrame, length: int, bucket_rows: int, materialize: Materializer
) -> DataFrame:
    """Return the runs of windows in the deduplicated segments that have no earlier occurrence."""
    skewed_buckets = materialize(
        segments.groupBy("bucket").count().filter(F.col("count") > bucket_rows)
    )
    unskewed = segments.join(skewed_buckets, "bucket", "left_anti")
    skewed = segments.join(skewed_buckets, "bucket", "left_semi")
    exploded = skewed.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    window = F.col("bytes").substr(F.col("shift") + 1, F.lit(length))
    single_windows = exploded.withColumns(
        {
            "bucket": F.xxhash64(window),
            "start": F.col("start") + F.col("shift"),
            "windows": F.lit(1),
            "bytes": window,
        }
    )
    shards = unskewed.unionByName(_deduplicate_segments(single_windows))
    return map_groups(
        shards, ["bucket"], partial(_sort_shard, length=length), _RUNS_SCHEMA
    )


def _sort_shard(
    batch: pa.RecordBatch, bounds: np.ndarray, length: int
) -> Iterator[Columns]:
    is_singleton = np.repeat(np.diff(bounds) == 1, np.diff(bounds))
    yield {
        name: batch[name].filter(is_singleton)
        for name in (*_DOCUMENT_KEYS, "start", "windows")
    }
    if is_singleton.all():
        return
    batch = batch.filter(~is_singleton).sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")]
    )
    text, offsets = _flatten_binary_array(batch["bytes"])
    window_offsets = ranges(offsets[:-1], np.asarray(batch["windows"]))
    first_offsets = window_offsets[mark_first_occurrences(text, window_offsets, length)]
    run_starts = np.flatnonzero(
        mark_run_starts(first_offsets - np.arange(len(first_offsets)))
    )
    row_idx = np.searchsorted(offsets, first_offsets[run_starts], "right") - 1
    yield {name: batch[name].take(row_idx) for name in _DOCUMENT_KEYS} | {
        "start": np.asarray(batch["start"])[row_idx]
        + first_offsets[run_starts]
        - offsets[row_idx],
        "windows": np.diff(run_starts, append=len(first_offsets)),
    }


def _find_duplicate_spans(
    candidates: DataFrame, first_runs: DataFrame, length: int
) -> DataFrame:
    def get_bounds(run: Column) -> Column:
        return F.array(run.start, run.start + run.windows)

    first_bounds = F.collect_list(get_bounds(F.struct("start", "windows"))).alias(
        "cleared"
    )
    joined = candidates.join(
        first_runs.groupBy(*_DOCUMENT_KEYS).agg(first_bounds),
        list(_DOCUMENT_KEYS),
        "left",
    )
    all_bounds = F.concat(
        F.transform("runs", get_bounds), F.coalesce("cleared", F.array())
    )
    removed = apply_row_udf(
        partial(_boundaries_to_byte_spans, length=length),
        _SPANS_TYPE,
        F.flatten(all_bounds),
    )
    return joined.select(*_DOCUMENT_KEYS, removed.alias("removed")).filter(
        F.size("removed") > 0
    )


def _boundaries_to_byte_spans(edges: list[int], length: int) -> list[tuple[int, int]]:
    """Convert run boundaries to merged byte spans of duplicate windows.

    First-occurrence runs lie within candidate runs, so each boundary toggles duplicate status.
    """
    positions, counts = np.unique(edges, return_counts=True)
    spans = []
    for start, stop in positions[counts % 2 == 1].reshape(-1, 2).tolist():
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + length - 1))
    return spans


def _remove_spans(body: Column, spans: Column) -> Column:
    def extract_gaps(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        return F.zip_with(
            starts, ends, lambda start, end: content.substr(start + 1, end - start)
        )

    return concat_binary(let(body, extract_gaps))


def _flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and value offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
