"""Run NumPy code on the executors, over Arrow batches of bounded size."""

import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

Columns = dict[str, Any]

# Keep batches small: the JVM and its Python worker hold several off-heap copies of each one.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_package_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, even if it is not installed there.

    The archive is written under the SparkFiles root, so Spark can serve it to every executor,
    including those added later, for the application's lifetime. Scratch space may expire sooner.
    """
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        path = Path(
            SparkFiles.getRootDirectory(), "archives", f"modules-{uuid.uuid4().hex}.zip"
        )
        path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(path, "x", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        sc.addPyFile(str(path))
        _contexts_with_package.add(sc)


def apply_row_udf(
    func: Callable[..., Any], return_type: str, *inputs: Column
) -> Column:
    """Apply `func` to each row's values as an Arrow UDF; `return_type` is a DDL type string.

    Values are converted one row at a time to avoid a second copy of a batch of long texts. The
    UDF is marked nondeterministic so that Spark does not re-evaluate it in a filter.
    """
    prepare_session(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return F.arrow_udf(apply, spark_type).asNondeterministic()(*inputs)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty Arrow batches.

    `func` may yield any number of column dicts matching `schema`.
    """
    prepare_session(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()  # The worker stays alive during later stages

    return df.mapInArrow(apply, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `func(batch, bounds)` on batches of complete groups; group i is bounds[i]:bounds[i + 1].

    One call can process many small groups. The caller must limit group sizes and ensure that
    keys are non-null.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            bounds = _find_group_starts(batch, keys)
            if bounds[-1]:
                yield from func(batch.slice(0, bounds[-1]), bounds)
            carryover = [batch.slice(bounds[-1])]
        for batch in carryover:
            yield from func(batch, np.array([0, batch.num_rows]))

    return map_batches(df.repartition(*keys).sortWithinPartitions(*keys), apply, schema)


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_start = np.zeros(batch.num_rows, bool)
    is_start[0] = True
    for key in keys:
        is_start[1:] |= np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
    return np.flatnonzero(is_start)


def sum_counters(
    df: DataFrame,
    count_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum fixed-shape integer counters over all batches, collecting only the totals."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = sum(map(count_batch, batches), np.zeros(shape, np.int64)).ravel()
        slots = np.flatnonzero(counters)
        yield {"slot": slots, "n": counters[slots]}

    partial_sums_df = map_batches(df, sum_partition, "slot long, n long")
    slot_totals = partial_sums_df.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(shape, np.int64)
    totals.flat[slot_totals["slot"].to_numpy()] = slot_totals["n"].to_numpy()
    return totals


def to_numpy_arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [np.asarray(batch[name]) for name in names]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices, each totalling less than `limit` plus its first item's size."""
    starts = np.flatnonzero(
        mark_run_starts(np.cumsum(sizes, dtype=np.int64) // limit)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]
