"""Convert the `documents` table in a data directory into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--manifest]

Each stage consumes the full output of the previous one. Stage outputs are checkpointed as Parquet
in shared scratch storage, so losing an executor only requires recomputing part of one stage.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.tables import table_path
from tableferry.llm import stages
from tableferry.session import start_session
from tableferry.storage import scratch_tables, scratch_tidied, materialize_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("secret_scan", stages.redact_secrets),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the packing manifest, which locates each chunk."""
    return _run_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (sequence_id, length, ids) for the sequences in the manifest returned by `run`.

    `ids` holds token IDs as little-endian unsigned 32-bit integers, without padding.
    """
    return _run_stages(
        [*STAGES[:-1], ("sequences", stages.assemble_sequences)], spark, data_dir
    )


def _run_stages(
    steps: Sequence[tuple[str, Stage]], spark: SparkSession, data_dir: str
) -> DataFrame:
    docs_df = spark.read.parquet(table_path(data_dir, "documents"))
    *intermediate_steps, (final_name, final_stage) = steps
    with scratch_tables(spark, "corpus") as checkpoint:
        for _, stage in intermediate_steps:
            docs_df = checkpoint(stage(spark, docs_df, data_dir))
        return materialize_result(final_stage(spark, docs_df, data_dir), final_name)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--manifest",
        action="store_true",
        help="write where each piece lies instead of token ids",
    )
    args = parser.parse_args(argv)
    job = run if args.manifest else training_sequences
    with scratch_tidied():
        result_df = job(spark or start_session("corpus-pipeline"), args.data_dir)
        result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
