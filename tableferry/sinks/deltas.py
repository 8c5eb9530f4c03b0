"""Merge-on-read for targets whose latest changes are still in small, uncompacted deltas."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableferry.functions.columns import quoted, make_unique_column_name


@dataclass(frozen=True)
class RowVersions:
    """Deduplicate stored rows by `keys`, keeping the latest version according to `order`.

    If that version's `tombstone` column is true, it marks a delete and is hidden from readers.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    tombstone: str

    def __post_init__(self):
        object.__setattr__(self, "keys", tuple(self.keys))
        object.__setattr__(self, "order", tuple(self.order))

    def resolve(self, base_df: DataFrame, delta_df: DataFrame | None) -> DataFrame:
        """Merge a target's base rows with its deltas and return the current, non-deleted rows."""
        spark = base_df.sparkSession
        views = {
            f"rows_{uuid.uuid4().hex}": df
            for df in (base_df, delta_df)
            if df is not None
        }
        try:
            for name, df in views.items():
                df.createTempView(name)
            return spark.sql(self.live_rows(base_df.columns, *views))
        finally:
            for name in views:
                spark.catalog.dropTempView(name)

    def live_rows(
        self,
        column_names: Sequence[str],
        base_relation: str,
        delta_relation: str | None = None,
    ) -> str:
        """Build the merge-on-read query, as SQL so that it can define a catalog view.

        Both relations must have `column_names`, and keys must be unique in `base_relation`. The
        joins are therefore not skewed, and as long as the deltas are small, only they are shuffled.
        """
        select_list = ", ".join(
            quoted(name) for name in column_names if name != self.tombstone
        )
        not_deleted = f"{quoted(self.tombstone)} IS NOT TRUE"
        if delta_relation is None:
            return f"SELECT {select_list} FROM {base_relation} WHERE {not_deleted}"
        key_cols = list(map(quoted, self.keys))
        order_cols = list(map(quoted, self.order))
        row_number_col = make_unique_column_name(column_names, "age")
        join_condition = " AND ".join(f"old.{key} <=> new.{key}" for key in key_cols)
        old_order, new_order = (
            ", ".join(f"{alias}.{name}" for name in order_cols)
            for alias in ("old", "new")
        )
        return f"""
            WITH aged AS (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(key_cols)} ORDER BY {" DESC, ".join(order_cols)} DESC
                ) AS {row_number_col}
                FROM {delta_relation}
            ),
            newest AS (SELECT * FROM aged WHERE {row_number_col} = 1),
            rivals AS (SELECT * FROM {base_relation} old LEFT SEMI JOIN newest new ON {join_condition})
            SELECT {select_list} FROM {base_relation} old
            LEFT ANTI JOIN newest new ON {join_condition} AND struct({new_order}) > struct({old_order})
            WHERE {not_deleted}
            UNION ALL
            SELECT {select_list} FROM newest new
            LEFT ANTI JOIN rivals old ON {join_condition} AND struct({new_order}) <= struct({old_order})
            WHERE {not_deleted}
        """
