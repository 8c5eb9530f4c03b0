"""Parse and summarize the progress logs of previous schema runs.

`logs_df` has `run_id`, `line_no`, `schema_id`, `logged_at` and `line_text`. Rows with the same
`run_id` and `line_no` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.skew import lookup_join

# Log label for each state. A progress line is `<label> : <table>` or `<label> : <table> : <message>`.
STATE_LABELS = {"running": "running", "success": "success", "failed": "Failed"}
SEPARATOR = " : "

TABLE = ["schema_id", "table_name"]


def format_progress_line(state: str, table: str, message: str | None = None) -> str:
    """Format a table's state as a log line that `parse_events` can parse."""
    return SEPARATOR.join([STATE_LABELS[state], table, *([message] if message else [])])


def parse_events(logs_df: DataFrame) -> DataFrame:
    """Parse `line_text` into `state`, `table_name` and `message`, dropping non-progress lines.

    Does not deduplicate, as most consumers use max aggregates, which duplicates cannot affect.
    Supports streaming DataFrames.
    """
    line_text = F.col("line_text")
    state = F.coalesce(
        *(
            F.when(line_text.startswith(label + SEPARATOR), name)
            for name, label in STATE_LABELS.items()
        )
    )
    fields = F.split(line_text, SEPARATOR, 3)
    return (
        logs_df.filter(state.isNotNull())
        .withColumns(
            {"state": state, "table_name": fields[1], "message": F.get(fields, 2)}
        )
        .drop("line_text")
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def summarize_attempts(logs_df: DataFrame) -> DataFrame:
    """Return one row per run and table: `status`, `started_at`, `elapsed_seconds`, `error_text`.

    The last event determines the status; a table last seen running is reported as stopped.
    """
    last_event = F.col("last")
    is_finished = last_event["state"] != "running"
    return (
        parse_events(logs_df)
        .groupBy("run_id", *TABLE)
        .agg(
            F.min(F.when(F.col("state") == "running", F.col("logged_at"))).alias(
                "started_at"
            ),
            F.max_by(F.struct("state", "logged_at", "message"), "line_no").alias(
                "last"
            ),
        )
        .select(
            "run_id",
            *TABLE,
            F.when(is_finished, last_event["state"])
            .otherwise("stopped")
            .alias("status"),
            "started_at",
            F.when(
                is_finished,
                seconds_between(F.col("started_at"), last_event["logged_at"]),
            ).alias("elapsed_seconds"),
            F.when(last_event["state"] == "failed", last_event["message"]).alias(
                "error_text"
            ),
        )
    )


def get_latest_states(logs_df: DataFrame) -> DataFrame:
    """Return each table's latest `state`, `last_event_at` and `n_failures` across all runs."""
    return (
        parse_events(logs_df)
        .drop("message")
        .distinct()
        .groupBy(TABLE)
        .agg(
            F.max_by("state", F.struct("logged_at", "run_id", "line_no")).alias(
                "state"
            ),
            F.count_if(F.col("state") == "failed").alias("n_failures"),
            F.max("logged_at").alias("last_event_at"),
        )
    )


def find_pending_tables(tables_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Return tables whose latest state is not success, with `reason` failed, stopped or never_run."""
    state = F.col("state")
    reason = F.when(state.isNull(), "never_run").when(state == "running", "stopped")
    return (
        lookup_join(tables_df, get_latest_states(logs_df), TABLE, "left")
        .filter(~state.eqNullSafe("success"))
        .withColumn("reason", reason.otherwise(state))
        .fillna({"n_failures": 0})
        .drop("state")
    )


def progress_by_schema(tables_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Return each schema's table counts by latest state, with its `done_bytes` and `open_bytes`.

    A table of unknown size counts as zero bytes.
    """
    state = F.col("state")
    size_bytes = F.greatest("stat_bytes", F.lit(0)).cast("decimal(28,0)")
    is_done = state.eqNullSafe("success")
    return (
        lookup_join(tables_df, get_latest_states(logs_df), TABLE, "left")
        .groupBy("schema_id", "schema_name")
        .agg(
            F.count_if(is_done).alias("n_done"),
            F.count_if(state == "failed").alias("n_failed"),
            F.count_if(state == "running").alias("n_stopped"),
            F.count_if(state.isNull()).alias("n_never_run"),
            F.sum(F.when(is_done, size_bytes).otherwise(0)).alias("done_bytes"),
            F.sum(F.when(is_done, 0).otherwise(size_bytes)).alias("open_bytes"),
        )
    )


def find_failed_objects(objects_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Return the objects whose latest event is a failure."""
    failures_df = get_latest_states(logs_df).filter(F.col("state") == "failed")
    return lookup_join(objects_df, failures_df, TABLE, "semi")


def group_failures(logs_df: DataFrame) -> DataFrame:
    """Group failures by `cause`: the message's first line with the table name and numbers masked."""
    first_line = F.substring_index(F.coalesce("message", F.lit("")), "\n", 1)
    cause = F.regexp_replace(
        F.replace(first_line, "table_name", F.lit("<table>")), "[0-9]+", "#"
    )
    return (
        parse_events(logs_df)
        .filter(F.col("state") == "failed")
        .select("run_id", "line_no", *TABLE, "logged_at", cause.alias("cause"))
        .distinct()
        .groupBy("cause")
        .agg(
            F.count("*").alias("n_failures"),
            F.count_distinct(*TABLE).alias("n_tables"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
