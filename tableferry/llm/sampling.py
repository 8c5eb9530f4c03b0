"""Draw size-limited stratified samples for training classifiers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OVERSAMPLING_FACTOR = 2
_SAMPLE_HASH_RANGE = 1 << 62


def count_distinct_per_label(df: DataFrame) -> DataFrame:
    """Return (label, count) of the distinct rows. Only their hashes are shuffled."""
    row_hash = F.xxhash64(*df.drop("label").columns)
    return df.groupBy("label").agg(F.count_distinct(row_hash).alias("count"))


def sample_per_label(
    df: DataFrame, counts: Mapping[str, int], quotas: Mapping[str, int], seed: int
) -> DataFrame:
    """Sample distinct rows up to each `label`'s quota, adding the sampling hash as `lot`.

    `counts` must hold the distinct row count per label; counting duplicates would underfill the
    quota. `lot` hashes all columns except `label`, so the sample is independent of row order and
    partitioning, and duplicates count once. Only about twice each quota is shuffled.
    """

    def lookup_by_label(values: Mapping[str, int]) -> Column:
        cases = (
            F.when(F.col("label") == label, value) for label, value in values.items()
        )
        return F.coalesce(*cases, F.lit(0))

    cutoffs = {
        label: min(
            _SAMPLE_HASH_RANGE,
            _SAMPLE_HASH_RANGE * _OVERSAMPLING_FACTOR * quota // max(counts[label], 1),
        )
        for label, quota in quotas.items()
    }
    sample_hash = F.pmod(
        F.xxhash64(F.lit(seed), *df.drop("label").columns), F.lit(_SAMPLE_HASH_RANGE)
    )
    sampled = df.withColumn("lot", sample_hash).filter(
        F.col("lot") < lookup_by_label(cutoffs)
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    ranked = sampled.distinct().withColumn("place", row_number)
    return ranked.filter(F.col("place") <= lookup_by_label(quotas)).drop("place")
