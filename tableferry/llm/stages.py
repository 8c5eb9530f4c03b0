"""Pipeline stages that turn raw documents into training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. It fits models and makes
decisions using only its own input, and never truncates texts. All but the packing stages preserve
the input columns, including extra columns of any name. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.columns import columns, make_unique_column_name
from tableferry.llm import jobs
from tableferry.llm.language import UNDETERMINED, LanguageModel
from tableferry.llm.secrets import find_secrets
from tableferry.llm.spans import redact_spans
from tableferry.operators.skew import first_row_per_group, lookup_join
from tableferry.storage import materialize_result

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident language, and fill in null `lang` values.

    Null and empty texts are dropped, as are texts where two languages tie. Duplicate rows are
    kept or dropped together. If no document has a `lang` to train on, all rows are kept.
    """
    model = LanguageModel.fit(docs)
    temp_column = make_unique_column_name(docs.columns, "language")
    if not model.families:
        return docs
    language = F.col(temp_column)
    is_confident = (language["code"] != UNDETERMINED) & (
        language["score"] >= MIN_LANGUAGE_SCORE
    )
    identified = model.predict(docs, into=temp_column).filter(is_confident)
    return identified.withColumn("lang", F.coalesce("lang", language["code"])).drop(
        temp_column
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group of near duplicates.

    Ties are broken by text, source, language and `n_chars`. Rows with a null id belong to no
    group and are all kept. Null and empty texts form one group.
    """
    is_smallest = F.bool_or(F.col("doc_id") == F.col("component_id")).alias(
        "is_smallest"
    )
    ids = jobs.near_duplicate_groups(docs).groupBy("doc_id")
    ids = ids.agg(F.count("*").alias("n_rows"), is_smallest)
    # Materialized ids have size statistics; if small, Spark can avoid shuffling the documents.
    duplicate_ids = materialize_result(
        ids.filter("n_rows > 1 OR NOT is_smallest"), "contested-ids"
    )
    typed_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    tied_ids = materialize_result(
        duplicate_ids.filter("is_smallest").select(typed_id), "repeated-ids"
    )
    tied_docs = lookup_join(docs, tied_ids, ["doc_id"], "semi")
    deduplicated = first_row_per_group(
        tied_docs, ["doc_id"], columns(["text", "source", "lang", "n_chars"])
    )
    return deduplicated.unionByName(docs.join(duplicate_ids, "doc_id", "anti"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask every secret, and update `n_chars` for the affected rows.

    All rows are kept, including duplicates. Overlapping secrets get one mask, and null or empty
    texts are unchanged.
    """
    temp_column = make_unique_column_name(docs.columns, "secrets")
    redacted = find_secrets(docs, into=temp_column).withColumn(
        "text", redact_spans(F.col("text"), F.col(temp_column))
    )
    n_chars = F.when(F.size(temp_column) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(temp_column)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the training mix, returning each zero, one or two times.

    Null is treated as a separate source, null or empty texts count as zero words, and duplicate
    rows are sampled equally often.
    """
    return jobs.plan_training_mix(docs).rows()


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return a manifest of each document chunk's position in the packed sequences.

    Duplicate rows and rows with a null id are packed like any other. A null or empty text yields
    only the end token, and a text longer than a sequence is split into several chunks.
    """
    return jobs.build_packing_manifest(docs)


def assemble_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pack like `pack_sequences`, but return each sequence with its token ids."""
    return jobs.build_token_sequences(docs)
