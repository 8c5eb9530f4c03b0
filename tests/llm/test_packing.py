import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tableferry.llm import jobs, packing
from tableferry.llm.differencing import balance, assign_windows
from tableferry.llm.tokens import TextEncoder
from tests.llm.corpora import (
    create_df,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)


def encode_reference_token_ids(tokenizer_file, texts, suffix_ids=()):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, *suffix_ids], "<u4").tobytes() for ids in encoded]


def get_sequence_lengths(chunks, capacity) -> Counter:
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda x: x.offset):
        assert chunk.offset == lengths[chunk.sequence_id] <= capacity - chunk.length
        lengths[chunk.sequence_id] += chunk.length
    return lengths


def test_differencing_matches_known_results():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(balance(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(balance(sizes, 3), sizes)) == [8, 11, 11]


@pytest.mark.parametrize(
    ("sizes", "windows"),
    [([1], 1), ([51] * 300, 300), ([50] * 300, 150), ([99, 1] * 40, 40)],
)
def test_window_count_increases_until_no_window_overflows(sizes, windows):
    loads = np.bincount(assign_windows(np.array(sizes), 100), sizes)
    assert len(loads) == windows and loads.max() <= 100


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer(tokenizer_dir, name):
    rng = random.Random(22)
    parts = [
        *"  \n\t\x0b\x1c\x85\xa0\u2003\u0301\0.,'sAZİΣé漢😀1",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    encoder = TextEncoder((tokenizer_dir / name).read_text())
    actual = encoder.encode(pa.array(texts[:1500])) + encoder.encode(
        pa.array(texts)[1500:]
    )
    assert actual == encode_reference_token_ids(tokenizer_dir / name, texts)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_dir, scattered):
    rng = random.Random(23)
    tokenizer_file = tokenizer_dir / jobs.TOKENIZER_FILE
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(150)]
    texts += [None, "", "a " * 63, "a " * 64, generate_text(rng, 9_000), texts[0]]
    chunks_df = with_conflicting_columns(
        packing.tokenize_and_chunk(create_texts_df(spark, texts), tokenizer_file, 1, 64)
    )
    packed_df = packing.pack_chunks(chunks_df, 64, shard_rows=200)
    packed_chunks = packed_df.collect()
    reconstructed = defaultdict(bytes)
    token_ids = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    for chunk in sorted(packed_chunks, key=lambda x: x.start):
        reconstructed[chunk.doc_id] += token_ids[chunk.sequence_id][4 * chunk.offset :][
            : 4 * chunk.length
        ]
    assert reconstructed == dict(
        enumerate(encode_reference_token_ids(tokenizer_file, texts, [1]))
    )
    assert get_sequence_lengths(packed_chunks, 64) == {
        x: len(sequence) // 4 for x, sequence in token_ids.items()
    }
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]


def test_duplicate_chunks_are_distributed_across_shards(spark):
    chunks_df = create_df(spark, [(None, 3)] * 600, "doc_id long, length long")
    lengths = get_sequence_lengths(
        packing.pack_chunks(chunks_df, 10**6, shard_rows=100).collect(), 10**6
    )
    assert lengths.total() == 1800 and max(lengths.values()) < 450


def test_empty_input_returns_no_chunks(spark):
    assert jobs.build_packing_manifest(create_texts_df(spark, [])).collect() == []


def test_job_packs_every_token_once_with_little_padding(
    spark, corpus_dir, documents, tokenizer_dir
):
    texts = [doc.text for doc in documents.values()]
    token_ids = dict(
        zip(
            documents,
            encode_reference_token_ids(tokenizer_dir / jobs.TOKENIZER_FILE, texts, [1]),
        )
    )
    chunks = jobs.packed_sequences(spark, corpus_dir).collect()
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda x: x.start):
        encoded_doc = token_ids[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(encoded_doc) // 4,
        )
        assert chunk.ids_crc32 == zlib.crc32(
            encoded_doc[4 * chunk.start :][: 4 * chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(encoded_doc) // 4 for doc_id, encoded_doc in token_ids.items()
    }
    assert token_counts.total() >= 0.98 * 2048 * len(get_sequence_lengths(chunks, 2048))
