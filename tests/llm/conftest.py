"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

# Simulate a large cluster with many small Arrow batches and no partition coalescing.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.fixture
def scattered(spark):
    for name, value in MULTI_PARTITION_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in MULTI_PARTITION_CONF:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def documents(spark, corpus_dir) -> dict:
    return {
        row.doc_id: row
        for row in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    }
