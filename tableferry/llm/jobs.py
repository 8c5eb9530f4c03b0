"""Predefined corpus jobs for a directory with `documents`, `embeddings` and `labels` tables.

Each job applies one operator to a full table with production settings. Text is reported as counts
and digests, which are cheap to store and compare across runs.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs.tables import table_path
from tableferry.llm import embedding_dedup, neighbours, packing, secrets, simhash, spans
from tableferry.llm.columns import text_or_empty
from tableferry.llm.language import LanguageModel
from tableferry.llm.mixing import MixPlan, round_robin_weights
from tableferry.llm.pii import PiiModel
from tableferry.llm.pii_patterns import HIGH_CONFIDENCE_KINDS
from tableferry.llm.repeats import remove_duplicate_substrings
from tableferry.llm.toxicity import ToxicityModel
from tableferry.storage import materialize_result

TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    index = materialize_result(neighbours.build_index(embeddings), "neighbour-index")
    return neighbours.search(index, embeddings.filter(F.col("vec_id") % 20 == 0), k=20)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings (cosine similarity >= 0.98) within each label."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_duplicate_groups(
        embeddings, within="label", min_cosine=0.98
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = _read_table(spark, data_dir, "documents")
    predictions_df = LanguageModel.fit(docs.filter(~_is_holdout())).predict(docs)
    return predictions_df.select(
        "doc_id",
        _is_holdout(),
        F.col("language.code").alias("lang_pred"),
        "language.score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of high-confidence matches."""
    docs = _read_table(spark, data_dir, "documents")
    high_confidence = F.filter("spans", lambda span: span["certain"])
    return _build_span_report(
        PiiModel.fit(docs).find(docs), high_confidence, HIGH_CONFIDENCE_KINDS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from deduplicating substrings of at least 100 bytes."""
    return remove_duplicate_substrings(
        _read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a digest of known-pattern matches."""
    secrets_df = secrets.find_secrets(_read_table(spark, data_dir, "documents"))
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secrets.PATTERN_KINDS)
    )
    return _build_span_report(secrets_df, pattern_spans, secrets.PATTERN_KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    report_df = plan_training_mix(_read_table(spark, data_dir, "documents")).report()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return report_df.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(_read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and score every document for toxicity.

    Labels supply the positive examples and the class prior; duplicate texts count once in both.
    Training is positive-unlabelled: no text is given a negative label.
    """
    docs = _read_table(spark, data_dir, "documents")
    labels = _read_table(spark, data_dir, "labels").filter(~_is_holdout())
    is_toxic = F.col("toxic").cast("int") == 1
    unlabelled_df = docs.filter(~_is_holdout())
    # Materialize the ids for size statistics; if they are few, Spark can broadcast them and
    # avoid shuffling the documents.
    toxic_ids = materialize_result(
        labels.filter(is_toxic).select("doc_id"), "toxic-ids"
    )
    positive_df = unlabelled_df.join(toxic_ids, "doc_id", "left_semi")
    model = ToxicityModel.fit(
        positive_df,
        unlabelled_df,
        _estimate_toxic_fraction(unlabelled_df, labels, is_toxic),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs, into="score").select(
        "doc_id", _is_holdout(), "score", predicted
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents' tokens into training sequences."""
    return build_packing_manifest(_read_table(spark, data_dir, "documents"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents by SimHash of 4-word shingles, matching at Hamming distance <= 4."""
    return simhash.duplicate_groups(docs, shingle_words=4, max_distance=4)


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the word count, with round-robin weights 3, 1, 2 and a 2-epoch cap."""
    return MixPlan.plan(docs, round_robin_weights([3, 1, 2]), share=1.5, max_epochs=2)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed sequences and the checksum of its token ids.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    return packing.pack_chunks(
        _build_token_chunks(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def build_token_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return (sequence_id, length, ids) for the sequences described by `build_packing_manifest`."""
    chunks_df = _build_token_chunks(docs, tokenizer_dir)
    return packing.assemble_sequences(
        packing.pack_chunks(chunks_df, SEQUENCE_TOKENS, payload=["ids"])
    )


def _build_token_chunks(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks_df = packing.tokenize_and_chunk(
        docs, tokenizer_file, EOD_TOKEN_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _is_holdout() -> Column:
    """Flag the deterministic one-third holdout split, which is excluded from all training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def _estimate_toxic_fraction(
    docs: DataFrame, labels: DataFrame, is_toxic: Column
) -> float:
    """Estimate the fraction of distinct texts with at least one copy labelled toxic."""
    valid_labels = labels.filter(F.col("toxic").isNotNull()).select(
        "doc_id", is_toxic.alias("toxic")
    )
    digests_df = docs.select(
        "doc_id", F.xxhash64(text_or_empty("text")).alias("digest")
    )
    labelled_df = digests_df.join(valid_labels.distinct(), "doc_id")
    texts_df = labelled_df.groupBy("digest").agg(F.bool_or("toxic").alias("toxic"))
    num_toxic, num_labelled = texts_df.agg(F.count_if("toxic"), F.count("*")).first()
    return (num_toxic + 0.5) / (num_labelled + 1)


def _build_span_report(
    spans_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return spans_df.select("doc_id", "spans", base_spans.alias("base")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.format_spans(F.col("base")), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
