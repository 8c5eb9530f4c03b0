"""Tests that approximate jobs stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tableferry.jobs import catalog, profiling
from tableferry.jobs.tables import WAREHOUSE_LAYOUTS, read_table
from tableferry.operators.inventory import balance_batches
from tableferry.operators.sketches import estimate_split_bounds
from tableferry.parallel import parallel_map
from tableferry.plans.sizing import estimate_size
from tests.helpers import query_duckdb, row_multiset, collect_tuples


def get_non_null_values(data_dir, table, column):
    return (
        query_duckdb(f"SELECT {column} FROM {table}", data_dir)[column]
        .drop_null()
        .to_pylist()
    )


def assert_quantile_bounds(bounds, values):
    values, n = sorted(values), len(values)
    assert [row[0] for row in bounds] == (list(range(1, 16)) if values else [])
    assert [row[1] for row in bounds] == sorted(row[1] for row in bounds)
    for bound_index, bound, n_values in bounds:
        assert n_values == n and bound in values
        assert bisect_left(values, bound) <= (bound_index / 16 + 0.01) * n
        assert bisect_right(values, bound) >= (bound_index / 16 - 0.01) * n


def test_cardinality_estimates_within_tolerance(spark, tables):
    estimates = collect_tuples(profiling.approx_cluster_cardinality(spark, str(tables)))
    assert [row[0] for row in estimates] == profiling.CLUSTER_CANDIDATES
    for column, n_values, estimate in estimates:
        values = get_non_null_values(tables, "usage_changes", column)
        assert n_values == len(values)
        assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))


def test_split_bounds_within_tolerance(spark, tables):
    bounds = sorted(collect_tuples(profiling.approx_split_bounds(spark, str(tables))))
    assert_quantile_bounds(
        bounds, get_non_null_values(tables, "payments", "account_id")
    )


def test_split_bounds_preserve_64_bit_precision(spark):
    values = range(2**62, 2**62 + 500)
    df = spark.range(values.start, values.stop)
    assert_quantile_bounds(
        sorted(collect_tuples(estimate_split_bounds(df, "id", 16))), values
    )


def test_hot_key_estimates_within_tolerance(spark, tables):
    counts = Counter(get_non_null_values(tables, "usage_changes", "account_id"))
    hot_keys = dict(collect_tuples(profiling.approx_hot_keys(spark, str(tables))))
    n = counts.total()
    assert {
        value for value, count in counts.items() if count >= 0.01 * n
    } <= hot_keys.keys()
    for value, estimate in hot_keys.items():
        assert counts[value] >= 0.005 * n
        assert abs(estimate - counts[value]) <= 0.0025 * n


def test_batch_sizes_differ_by_at_most_largest_table(spark, tables):
    assignments = collect_tuples(catalog.balance_table_batches(spark, str(tables)))
    sizes_sql = """
        SELECT table_id, if(stat_bytes > 0, stat_bytes, 1) FROM sys_tables
        WHERE table_type = 'TABLE' AND NOT ends_with(lower(table_name), '_bigquery_temp')
    """
    assert row_multiset([row[:2] for row in assignments]) == row_multiset(
        query_duckdb(sizes_sql, tables)
    )
    totals = dict.fromkeys(range(1, 9), 0)
    for _, size, batch in assignments:
        totals[batch] += size
    assert max(totals.values()) - min(totals.values()) <= max(
        (r[1] for r in assignments), default=0
    )


def test_batches_do_not_depend_on_row_order(spark, data_root):
    catalog_df = read_table(spark, str(data_root / "sf0.01"), "sys_tables")
    shuffled_df = catalog_df.repartition(5).sortWithinPartitions(F.rand(1))
    assert row_multiset(balance_batches(catalog_df, 8)) == row_multiset(
        balance_batches(shuffled_df, 8)
    )


def get_measured_and_estimated_sizes(spark, data_root, table, fraction):
    df = read_table(spark, str(data_root / "sf0.1"), table)
    layout = profiling.TARGET_LAYOUTS[table]
    change_log = WAREHOUSE_LAYOUTS[table].change_log
    return parallel_map(
        spark,
        partial(estimate_size, df, layout, change_log, least_rows=1),
        [1, fraction],
    )


@pytest.mark.parametrize("table", ["usage_changes", "invoices"])
def test_one_percent_sample_estimates_size_with_many_partitions(
    spark, data_root, table
):
    actual, estimate = get_measured_and_estimated_sizes(spark, data_root, table, 0.01)
    assert estimate.sample_rows == pytest.approx(actual.sample_rows / 100, rel=0.2)
    assert estimate.target_bytes == pytest.approx(actual.target_bytes, rel=0.25)


@pytest.mark.parametrize("table", profiling.TARGET_LAYOUTS)
def test_twenty_percent_sample_estimates_full_table_size(spark, data_root, table):
    actual, estimate = get_measured_and_estimated_sizes(spark, data_root, table, 0.2)
    assert estimate.sample_rows == pytest.approx(actual.sample_rows / 5, rel=0.1)
    assert estimate.est_rows == pytest.approx(actual.est_rows, rel=0.02)
    assert estimate.stage_bytes == pytest.approx(actual.stage_bytes, rel=0.25)
    assert estimate.target_bytes == pytest.approx(actual.target_bytes, rel=0.25)


def test_estimates_size_for_every_table(spark, tables):
    sizes = profiling.estimate_target_size(spark, str(tables)).collect()
    assert [row.table_name for row in sizes] == list(profiling.TARGET_LAYOUTS)
    assert all(
        row.stage_bytes > 0 and row.target_bytes > 0 for row in sizes if row.est_rows
    )
