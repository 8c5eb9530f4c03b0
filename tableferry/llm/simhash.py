"""Group near-duplicate texts by SimHash fingerprint (Charikar, 2002), with no missed matches.

Fingerprints are deduplicated first. Each one is indexed by its value in every bit partition, and
probes the values within its own thresholds (see `pigeonhole`). A value's leading bits determine
its bucket, so only probes that flip those bits are shuffled; the rest are looked up locally.
Buckets are split into tiles of bounded size, which verify the full Hamming distance and emit a
spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tableferry.functions.columns import column
from tableferry.llm.batches import (
    Columns,
    to_numpy_arrays,
    map_batches,
    map_groups,
    apply_row_udf,
    split_by_size,
    ranges,
)
from tableferry.llm.columns import text_bytes
from tableferry.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    to_star_edges,
)
from tableferry.llm.pigeonhole import BITS, SearchPlan, bit_mask, to_bit_matrix, flips
from tableferry.llm.tiles import TILE_COLUMNS, assign_tiles
from tableferry.storage import Materializer, scratch_tables, materialize_result

_BUCKET_COLUMNS = ("partition", "bucket")
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
_ROW_BATCH_SIZE = 1 << 18
_TILE_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def fingerprint(text: str, shingle_words: int = 4) -> Column:
    """Return the signed 64-bit SimHash of a text column, or 0 if the text is null or has no words.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in over
    half of the shingles' XXH64 hashes. A text with too few words forms a single shingle.
    """
    return apply_row_udf(
        partial(_compute_fingerprint, size=shingle_words), "long", text_bytes(text)
    )


def duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int = 3,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Null and empty texts
    have fingerprint 0 and are matched like any other. Duplicate rows are preserved, and different
    texts with the same id may merge their groups. A row with a null id adds no edges; it gets the
    component of an identical fingerprint, or null if there is none. Other columns are ignored,
    and empty input gives an empty result.

    `partitions` and `block_rows` only affect performance. A partition should have about log2(rows)
    bits: two partitions are cheaper than three beyond a few billion distinct texts.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS or not 1 <= partitions <= BITS:
        raise ValueError("shingle_words, max_distance or partitions is out of range")
    hashed_docs = docs.select(
        column(id_column).cast("long").alias("id"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    with scratch_tables(docs.sparkSession, "simhash") as materialize:
        hashed_docs = materialize(hashed_docs)
        nodes = materialize(
            hashed_docs.dropna().groupBy("fingerprint").agg(F.min("id").alias("node"))
        )
        plan = SearchPlan.measure(nodes, max_distance, partitions)
        # Two Python steps in one stage would double the worker processes for the whole session.
        parents = find_connected_components(
            materialize(_find_verified_edges(nodes, plan, block_rows, materialize)),
            materialize,
        )
        groups = hashed_docs.join(
            materialize(nodes.join(parents, "node", "left")), "fingerprint", "left"
        )
        component = F.coalesce("parent", "node").alias("component_id")
        result = groups.select(F.col("id").alias(id_column), "fingerprint", component)
        return materialize_result(result, "simhash-groups")


def _compute_fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(size, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += to_bit_matrix(hash_batch).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return (
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8").item()
    )


def _find_verified_edges(
    nodes: DataFrame, plan: SearchPlan, block_rows: int, materialize: Materializer
) -> DataFrame:
    # Use enough leading bits that a typical bucket, including its probes, fits in one block.
    leading = (
        plan.fingerprints * BITS // len(plan.partitions) // block_rows
    ).bit_length()
    bucketed = map_batches(
        nodes,
        partial(_assign_buckets, plan=plan, leading=leading),
        "partition byte, bucket long, fingerprint long, node long, filed boolean, spare byte",
    )
    tiles = assign_tiles(
        bucketed, _BUCKET_COLUMNS, "fingerprint", block_rows, materialize
    )
    return map_groups(
        tiles,
        [*_BUCKET_COLUMNS, *TILE_COLUMNS],
        partial(_verify_candidates, plan=plan, leading=leading),
        EDGE_SCHEMA,
    )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], plan: SearchPlan, leading: int
) -> Iterator[Columns]:
    """Assign each fingerprint to the bucket that indexes it and to the buckets that it probes.

    `spare` is the threshold remaining after subtracting the flipped leading bits.
    """
    for batch in batches:
        fingerprints, nodes = to_numpy_arrays(batch, "fingerprint", "node")
        for partition, thresholds in enumerate(plan.thresholds(fingerprints).T):
            bits = plan.partitions[partition][:leading]
            for rows, masks in _iter_flip_masks(np.maximum(thresholds, 0), bits):
                yield {
                    "partition": np.full(len(rows), partition, np.int8),
                    "bucket": (fingerprints[rows] ^ masks) & bit_mask(bits),
                    "fingerprint": fingerprints[rows],
                    "node": nodes[rows],
                    "filed": masks == 0,
                    "spare": thresholds[rows] - np.bitwise_count(masks.view(np.uint64)),
                }


def _verify_candidates(
    batch: pa.RecordBatch, bounds: np.ndarray, plan: SearchPlan, leading: int
) -> Iterator[Columns]:
    fingerprints, nodes = to_numpy_arrays(batch, "fingerprint", "node")
    for left, right in _candidates(
        batch, bounds, [bits[leading:] for bits in plan.partitions]
    ):
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        )
        if (is_match := (left != right) & (distances <= plan.distance)).any():
            yield dict(
                zip(
                    ("node", "parent"),
                    to_star_edges(nodes[left[is_match]], nodes[right[is_match]]),
                )
            )


def _candidates(
    batch: pa.RecordBatch, bounds: np.ndarray, trailing_bits: list[tuple[int, ...]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches pairing each row with the indexed rows that its probes match in its tile."""
    fingerprints, partitions = to_numpy_arrays(batch, "fingerprint", "partition")
    is_indexed, remaining_flips = to_numpy_arrays(batch, "filed", "spare")
    tile_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for partition, bits in enumerate(trailing_bits):
        keys = fingerprints & bit_mask(bits) ^ tile_ids * _TILE_HASH_MULTIPLIER
        index = np.flatnonzero(is_indexed & (partitions == partition))
        index = index[np.argsort(keys[index])]
        for rows, masks in _iter_flip_masks(
            np.where(partitions == partition, remaining_flips, -1), bits
        ):
            starts = np.searchsorted(keys[index], keys[rows] ^ masks)
            counts = np.searchsorted(keys[index], keys[rows] ^ masks, "right") - starts
            for chunk in split_by_size(counts, _ROW_BATCH_SIZE):
                yield np.repeat(rows[chunk], counts[chunk]), index[
                    ranges(starts[chunk], counts[chunk])
                ]


def _iter_flip_masks(
    thresholds: np.ndarray, bits: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches pairing each row with every mask that flips at most its threshold of `bits`."""
    for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
        rows = np.flatnonzero(thresholds == threshold)
        masks = flips(bits, threshold)
        for chunk in split_by_size(np.full(len(rows), len(masks)), _ROW_BATCH_SIZE):
            yield np.repeat(rows[chunk], len(masks)), np.tile(masks, len(rows[chunk]))
