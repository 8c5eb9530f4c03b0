"""Pack tokenised documents into training sequences by Karmarkar-Karp differencing.

`tokenize_and_chunk` splits documents into token chunks; `pack_chunks` assigns them to sequences,
preserving the input columns; `assemble_sequences` concatenates the token ids of each sequence.
"""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column, make_unique_column_name
from tableferry.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    split_by_size,
    ranges,
    mark_run_starts,
)
from tableferry.llm.columns import concat_binary, text_or_empty
from tableferry.llm.differencing import assign_windows
from tableferry.llm.tokens import ID, shared_encoder
from tableferry.storage import materialize_result

_BATCH_BYTES = 4 << 20
_SEQUENCES_PER_SHARD = 1 << 24
_MAX_COLOCATED_COPIES = 64


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_file: str | Path,
    eos_token_id: int,
    chunk_size: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (id, start, length, doc_tokens, ids) for chunks of at most `chunk_size` tokens.

    `eos_token_id` is appended to each document. `ids` holds a chunk's token ids as little-endian
    unsigned 32-bit integers. Null or empty text gives only `eos_token_id`. Every row is chunked,
    including duplicates and rows with a null id. Other columns are ignored. The tokenizer file is
    read only on the driver.
    """
    if chunk_size < 1:
        raise ValueError("piece_tokens must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = np.array(eos_token_id, ID).tobytes()
    bytes_per_chunk = chunk_size * ID.itemsize

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        encoded = [
            ids + eos_bytes
            for ids in shared_encoder(tokenizer_json).encode(batch["text"])
        ]
        token_counts = np.array([len(ids) for ids in encoded]) // ID.itemsize
        chunk_counts = -(-token_counts // chunk_size)
        row_indices = np.repeat(np.arange(len(encoded)), chunk_counts)
        starts = ranges(np.zeros_like(chunk_counts), chunk_counts) * chunk_size
        return {
            "id": batch["id"].take(row_indices),
            "start": starts,
            "length": np.minimum(token_counts[row_indices] - starts, chunk_size),
            "doc_tokens": token_counts[row_indices],
            "ids": [
                encoded[i][offset : offset + bytes_per_chunk]
                for i, offset in zip(row_indices, starts * ID.itemsize)
            ],
        }

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = np.asarray(pc.binary_length(batch["text"]))
            yield from (
                chunk_batch(batch[row_slice])
                for row_slice in split_by_size(sizes, _BATCH_BYTES)
            )

    texts_df = docs_df.select(
        column(id_column).cast("long"), text_or_empty(text_column)
    ).toDF("id", "text")
    schema = "id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts_df, chunk_partition, schema).withColumnRenamed(
        "id", id_column
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int,
    *,
    payload: Collection[str] = (),
    shard_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, replacing columns of those names.

    Chunks need a `length` between 1 and `capacity`. They are hash-partitioned into shards of about
    `shard_rows` rows, which mixes the sources within a sequence, and each shard is packed
    independently. Sequence ids are unique but not consecutive. Duplicate chunks are all kept. The
    result depends only on the rows and the seed, except that a chunk with more than 64 copies is
    salted across shards based on input order. Columns named in `payload` are passed through
    without affecting the assignment. Empty input gives an empty result.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    input_cols = chunks_df.columns
    schema = f"{chunks_df.schema.toDDL()}, sequence_id long, offset long"
    hash_col, row_id_col, count_col, shard_col = (
        make_unique_column_name(input_cols, x)
        for x in ("lot", "serial", "copies", "shard")
    )
    helper_exprs = {
        hash_col: F.xxhash64(
            F.lit(seed), *(column(name) for name in input_cols if name not in payload)
        ),
        row_id_col: F.monotonically_increasing_id(),
    }
    hashed_df = materialize_result(chunks_df.withColumns(helper_exprs), "pieces")
    hot_keys_df = hashed_df.groupBy(hash_col).agg(F.count("*").alias(count_col))
    hot_keys_df = materialize_result(
        hot_keys_df.filter(F.col(count_col) > _MAX_COLOCATED_COPIES), "piece-copies"
    )
    salted_hash = F.xxhash64(
        hash_col, F.when(F.col(count_col).isNotNull(), F.col(row_id_col))
    )
    sharded_df = hashed_df.join(hot_keys_df, hash_col, "left").withColumn(
        shard_col, F.pmod(salted_hash, F.lit(hashed_df.count() // shard_rows + 1))
    )
    pack_fn = partial(_pack_shards, shard=shard_col, lot=hash_col, capacity=capacity)
    return map_groups(
        sharded_df.drop(row_id_col, count_col), [shard_col], pack_fn, schema
    )


def _pack_shards(
    batch: pa.RecordBatch, bounds: np.ndarray, shard: str, lot: str, capacity: int
) -> Iterator[Columns]:
    for start, end in pairwise(bounds):
        chunks = batch[start:end].sort_by(lot)
        lengths = np.asarray(chunks["length"]).astype(np.int64)
        is_full = lengths == capacity
        window_ids = np.cumsum(is_full) - 1
        if not is_full.all():
            window_ids[~is_full] = is_full.sum() + assign_windows(
                lengths[~is_full], capacity
            )
        order = np.argsort(window_ids, kind="stable")
        window_ids = window_ids[order]
        shard_offsets = np.cumsum(lengths[order]) - lengths[order]
        yield dict(zip(chunks.schema.names, chunks.take(order).columns)) | {
            "sequence_id": chunks[shard][0].as_py() * _SEQUENCES_PER_SHARD + window_ids,
            "offset": shard_offsets
            - shard_offsets[mark_run_starts(window_ids)][window_ids],
        }


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return (sequence_id, length, ids) from packed chunks, which must include the `ids` column."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        concat_binary(sorted_chunks["ids"]).alias("ids"),
    )
