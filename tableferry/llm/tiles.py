"""Split the pairwise comparisons within buckets into tasks of bounded size.

A bucket's rows are hash-partitioned into blocks. A tile holds two blocks, or one on the diagonal,
so each pair of rows is compared in exactly one tile, regardless of bucket size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.storage import Materializer

TILE_COLUMNS = ("low_block", "high_block")


def assign_tiles(
    df: DataFrame,
    bucket_columns: Sequence[str],
    id_column: str,
    block_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Replicate each row to every tile that needs it, adding its `block` and `TILE_COLUMNS`.

    Single-row buckets have no pairs to compare and are dropped.
    """
    sizes = df.groupBy(*bucket_columns).count().filter(F.col("count") > 1)
    # Materialize first so that Spark can split the join on skewed buckets.
    sizes = materialize(
        sizes.select(
            *bucket_columns, F.ceil(F.col("count") / block_rows).alias("blocks")
        )
    )
    replicated = df.join(sizes, list(bucket_columns)).select(
        *df.columns,
        F.pmod(F.xxhash64(id_column), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"),
    )
    low_column, high_column = TILE_COLUMNS
    return replicated.withColumns(
        {
            low_column: F.least("block", "partner"),
            high_column: F.greatest("block", "partner"),
        }
    ).drop("partner")
