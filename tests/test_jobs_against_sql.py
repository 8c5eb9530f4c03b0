"""Tests that each job with an exact result matches its reference SQL on normal and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tableferry.jobs import (
    catalog,
    cloud,
    dependencies,
    increments,
    migrations,
    offsets,
    partitioning,
    profiling,
    publishing,
    reconciliation,
    runs,
    snapshots,
    streams,
)
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    catalog.list_schema_tables: catalog.LISTED_TABLES_SQL,
    catalog.table_layouts: catalog.TABLE_LAYOUTS_SQL,
    catalog.column_type_inventory: catalog.TYPE_FAMILIES_SQL,
    catalog.migration_plan: catalog.WAREHOUSE_PLAN_SQL,
    catalog.find_leaked_stages: catalog.ORPHANED_STAGING_TABLES_SQL,
    catalog.schema_drift: catalog.CHANGED_COLUMNS_SQL,
    catalog.cloud_load_obstacles: catalog.LOAD_BLOCKERS_SQL,
    cloud.load_cloud_warehouse: cloud.LOADED_MONTHS_SQL,
    dependencies.dependency_waves: dependencies.MIGRATION_WAVES_SQL,
    dependencies.blocked_by_failures: dependencies.NEAREST_UPSTREAM_FAILURES_SQL,
    dependencies.cutover_groups: dependencies.CONNECTED_COMPONENTS_SQL,
    dependencies.account_hierarchy_check: dependencies.ACCOUNT_HIERARCHY_SQL,
    increments.catch_up_after_offset: increments.INVOICES_BY_LOAD_PHASE_SQL,
    increments.compact_appended_partitions: increments.LOADS_PER_MONTH_SQL,
    increments.merge_changes_into_target: increments.MERGED_USAGE_SQL,
    increments.upsert_newer_rows: increments.UPSERTED_INVOICES_SQL,
    increments.refresh_changed_partitions: increments.REFRESH_ACTIONS_SQL,
    increments.backfill_partition_range: increments.BACKFILLED_INVOICES_SQL,
    migrations.migrate_transactional_table: migrations.USAGE_UP_TO_OFFSET_SQL,
    migrations.migrate_table_id_offset: migrations.INVOICES_UP_TO_OFFSET_SQL,
    migrations.migrate_unpartitioned_table: migrations.ACCOUNTS_UP_TO_OFFSET_SQL,
    migrations.migrate_null_key_table: migrations.PERMITS_BY_ARCHIVE_KEY_SQL,
    migrations.migrate_unstaged_table: migrations.PERMITS_BY_YEAR_SQL,
    migrations.migrate_chosen_key: migrations.PRIOR_INVOICES_BY_MONTH_SQL,
    migrations.migrate_without_control_table: migrations.TICKETS_NO_CUTOFF_OUTCOME_SQL,
    migrations.migrate_warehouse_schema: migrations.WAREHOUSE_RUN_LOG_SQL,
    migrations.verify_migrated_tables: migrations.VERIFIED_TABLES_SQL,
    offsets.offset_lookup: offsets.TABLE_OFFSETS_SQL,
    offsets.offset_mapping_audit: offsets.MAPPING_VALIDATION_SQL,
    offsets.cutoff_impact: offsets.CUTOFF_COUNTS_SQL,
    offsets.cutoff_orphans: offsets.ORPHANED_ACCOUNTS_SQL,
    offsets.advance_offsets: offsets.UPDATED_CONTROL_TABLE_SQL,
    partitioning.key_profile: partitioning.KEY_FORMATS_SQL,
    partitioning.convert_mixed_keys: partitioning.DATED_TICKETS_SQL,
    partitioning.partition_gaps: partitioning.MISSING_PERIODS_SQL,
    partitioning.misfiled_rows: partitioning.MISPARTITIONED_TICKETS_SQL,
    partitioning.granularity_options: partitioning.PARTITION_SIZES_SQL,
    partitioning.partition_size_skew: partitioning.DAY_SKEW_SQL,
    partitioning.late_change_lag: partitioning.CHANGE_LAGS_SQL,
    profiling.column_profile: profiling.COLUMN_STATS_SQL,
    profiling.duplicate_key_report: profiling.DUPLICATE_IDS_SQL,
    publishing.quarantine_bad_keys: publishing.INVALID_KEY_USAGE_SQL,
    publishing.publish_clustered_partitions: publishing.USAGE_PER_DAY_SQL,
    publishing.readmit_quarantined_rows: publishing.REPROCESSED_TICKETS_SQL,
    publishing.publish_by_timestamp: publishing.PAYMENTS_BY_MONTH_SQL,
    publishing.overwrite_with_new_schema: publishing.INVOICES_BY_MONTH_SQL,
    publishing.rollback_target: publishing.RESTORED_INVOICES_SQL,
    publishing.append_with_added_fields: publishing.EVOLVED_INVOICES_SQL,
    publishing.relax_required_fields: publishing.EVOLVED_FIELDS_SQL,
    publishing.wide_decimal_round_trip: publishing.BASE_AMOUNT_TOTALS_SQL,
    publishing.query_target_by_name: publishing.MONTHLY_AMOUNTS_SQL,
    reconciliation.reconcile_partition_totals: reconciliation.MONTHLY_RECONCILIATION_SQL,
    reconciliation.reconcile_rows: reconciliation.MISMATCHED_ROWS_SQL,
    reconciliation.reconcile_columns: reconciliation.COLUMN_DIFFERENCES_SQL,
    reconciliation.partition_fingerprints: reconciliation.MONTH_FINGERPRINTS_SQL,
    reconciliation.spot_check_sample: reconciliation.DAILY_USAGE_SAMPLE_SQL,
    runs.run_attempts: runs.ATTEMPT_OUTCOMES_SQL,
    runs.pending_tables: runs.UNFINISHED_TABLES_SQL,
    runs.schema_progress: runs.STATES_PER_SCHEMA_SQL,
    runs.failure_causes: runs.FAILURES_BY_CAUSE_SQL,
    runs.learn_table_duration: runs.PREDICTED_DURATIONS_SQL,
    snapshots.latest_snapshot: snapshots.LIVE_USAGE_SQL,
    snapshots.snapshot_as_of: snapshots.USAGE_AT_CUTOVER_SQL,
    snapshots.net_changes_between_snapshots: snapshots.NET_USAGE_CHANGES_SQL,
    snapshots.row_version_history: snapshots.USAGE_VERSIONS_SQL,
    streams.stream_replicate_changes: streams.REPLICATED_USAGE_SQL,
    streams.stream_append_landed_rows: streams.LANDED_INVOICES_SQL,
    streams.stream_change_totals: streams.DAILY_CHANGE_TOTALS_SQL,
    streams.stream_run_monitor: streams.RUN_STATUS_SQL,
}

EXCLUDED_COLUMNS = {
    cloud.load_cloud_warehouse: ["load_options"],
    migrations.migrate_without_control_table: ["warning_text"],
    publishing.publish_clustered_partitions: ["n_files"],
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected jobs concurrently, since a single job would leave most cores idle."""

    def run_and_compare(job):
        result_df = job(spark, str(tables))
        assert_matches_sql(
            result_df, SQL_BY_JOB[job], tables, EXCLUDED_COLUMNS.get(job, ())
        )

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in module_tests)
    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(run_and_compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
