"""Analyze table and account dependencies to determine migration order and grouping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import read_table, read_tables
from tableferry.operators import progress
from tableferry.operators.dependencies import DependencyGraph
from tableferry.operators.graphs import find_roots

_EDGES_CTE = """links AS (
    SELECT DISTINCT reader, table_id AS input
    FROM (SELECT table_id AS reader, unnest(depends_on) AS entry FROM sys_tables)
    JOIN (FROM sys_tables JOIN sys_schemas USING (schema_id))
        ON lower(entry) = lower(schema_name || '.' || table_name) AND reader <> table_id
)"""


def _load_dependencies(spark: SparkSession, data_dir: str) -> DependencyGraph:
    return DependencyGraph(*read_tables(spark, data_dir, "sys_tables", "sys_schemas"))


MIGRATION_WAVES_SQL = f"""
    WITH RECURSIVE {_EDGES_CTE}, reach AS (
        FROM links UNION SELECT r.reader, l.input FROM reach r JOIN links l ON l.reader = r.input
    ), looping AS (
        SELECT reader FROM reach WHERE input IN (SELECT input FROM reach WHERE input = reader)
    ), chains AS (
        SELECT table_id, 0 AS length FROM sys_tables ANTI JOIN links ON reader = table_id
        UNION
        SELECT reader, length + 1 FROM chains JOIN links ON input = table_id
        WHERE reader NOT IN (FROM looping)
    )
    SELECT table_id, (SELECT count(*) FROM links WHERE reader = t.table_id) AS n_depends,
        (SELECT max(length) FROM chains c WHERE c.table_id = t.table_id) AS wave
    FROM sys_tables t
"""


def dependency_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort all objects into migration waves, with dependencies in earlier waves."""
    return _load_dependencies(spark, data_dir).waves()


NEAREST_UPSTREAM_FAILURES_SQL = f"""
    WITH RECURSIVE {_EDGES_CTE}, blocked(table_id, distance, failed_table_id) USING KEY (table_id) AS (
        SELECT table_id, 0, table_id
        FROM sys_tables JOIN {sql.LATEST_EVENTS} USING (schema_id, table_name) WHERE word = 'Failed'
        UNION ALL
        SELECT reader, min(distance) + 1, min(failed_table_id)
        FROM blocked JOIN links ON input = table_id
        WHERE reader NOT IN (SELECT table_id FROM recurring.blocked) GROUP BY reader
    )
    FROM blocked
"""


def blocked_by_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose cutover is blocked by their own or an upstream migration failure."""
    failed_df = progress.find_failed_objects(
        *read_tables(spark, data_dir, "sys_tables", "run_lines")
    )
    return _load_dependencies(spark, data_dir).blocked_by(failed_df)


CONNECTED_COMPONENTS_SQL = f"""
    WITH RECURSIVE {_EDGES_CTE}, both_ways AS (
        FROM links UNION SELECT input, reader FROM links
    ), labels(table_id, group_id) USING KEY (table_id) AS (
        SELECT table_id, table_id FROM sys_tables
        UNION ALL
        SELECT known.table_id, min(offered.group_id)
        FROM labels offered JOIN both_ways ON input = offered.table_id
        JOIN recurring.labels known ON known.table_id = reader
        WHERE offered.group_id < known.group_id GROUP BY known.table_id
    )
    SELECT table_id, group_id, count(*) OVER members AS group_size,
        (sum(if(stat_bytes > 0, stat_bytes, 0)) OVER members)::BIGINT AS group_bytes
    FROM labels JOIN sys_tables USING (table_id) WINDOW members AS (PARTITION BY group_id)
"""


def cutover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dependency graph's connected components, each of which must cut over as a unit."""
    return _load_dependencies(spark, data_dir).cutover_groups()


ACCOUNT_HIERARCHY_SQL = """
    WITH RECURSIVE chains AS (
        SELECT account_id, if(parent_account_id IS NULL, 'rooted', 'orphaned') AS status,
            account_id AS top_account_id, 0 AS chain_depth
        FROM accounts child ANTI JOIN accounts parent ON parent.account_id = child.parent_account_id
        UNION ALL
        SELECT child.account_id, status, top_account_id, chain_depth + 1
        FROM chains JOIN accounts child ON child.parent_account_id = chains.account_id
    )
    SELECT account_id, coalesce(status, 'loop') AS chain_status, top_account_id, chain_depth
    FROM accounts LEFT JOIN chains USING (account_id)
"""


def account_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's root account, to load parents first and detect orphans and cycles."""
    accounts_df = read_table(spark, data_dir, "accounts").select(
        "account_id", "parent_account_id"
    )
    return find_roots(accounts_df.toDF("node", "parent")).select(
        F.col("node").alias("account_id"),
        F.col("status").alias("chain_status"),
        F.col("top").alias("top_account_id"),
        F.col("depth").cast("int").alias("chain_depth"),
    )
