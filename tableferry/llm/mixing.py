"""Mix sources to target weights by capped water-filling, using only built-in Spark operations.

Every source is allocated the same number of words per unit of weight, up to its epoch limit.
The excess from capped sources is redistributed to the rest. Each source is then repeated for as
many full epochs as fit its target, and a seeded sample of its documents fills the remainder.
Neither the sources nor a source's documents are ever collected on a single node.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import column, make_unique_column_name
from tableferry.llm.columns import word_count
from tableferry.operators.skew import with_global_row_index
from tableferry.storage import scratch_tables, materialize_result

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

# Sample keys (`lot`) have 62 bits, so a source's documents fall into 4,096 ranges.
_SAMPLE_KEY_BITS_PER_RANGE = 50


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get a weight of zero."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed_df = with_global_row_index(
            sources, [F.asc_nulls_last("source")], "place"
        )
        weight_idx = (F.col("place") % len(weights)).cast("int")
        return indexed_df.withColumn(
            "weight", F.lit([float(w) for w in weights])[weight_idx]
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `sources` has each source's `source_size`, `weight` and `target` in words."""

    sources: DataFrame
    _docs: DataFrame
    _sized: DataFrame
    _source: Column
    _lot: Column

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: WeightFunction,
        *,
        share: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
        id_column: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ) -> MixPlan:
        """Plan a mix of `share` times the total word count, capped at `max_epochs` per source.

        Each source comes within half a document of its target. Null is treated as a regular
        source, null text has zero words, and sources with no words are excluded. All rows count,
        including those with a null id; rows with the same id and text are sampled as one unit.
        Empty input produces an empty mix, and the result is deterministic for a given input
        and seed.
        """
        if share < 0 or max_epochs <= 0:
            raise ValueError(
                "share must not be negative, and max_epochs must be positive"
            )
        source_col = column(source).cast("string")
        sample_key = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), column(id_column), column(text)), 2
        )
        columns = {
            "id": column(id_column),
            "source": source_col,
            "size": word_count(text),
            "lot": sample_key,
        }
        sizes_df = materialize_result(
            docs.select([x.alias(name) for name, x in columns.items()]), "sizes"
        )
        with scratch_tables(docs.sparkSession, "mixing") as materialize:
            sources = materialize(
                sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
            sources = materialize(weight_fn(sources))
            max_words = float(max_epochs) * F.col("source_size")
            words_per_weight = _solve_words_per_weight(sources, share, max_words)
            sources = sources.withColumn(
                "target", F.least(words_per_weight * F.col("weight"), max_words)
            )
            return cls(
                materialize_result(_with_sampling_thresholds(sources, sizes_df), "mix"),
                docs,
                sizes_df,
                source_col,
                sample_key,
            )

    def report(self) -> DataFrame:
        """Return (id, source, size, source_size, target, copies) for every input row."""
        joined_df = self._sized.join(
            self._plans("plan"), F.expr("source <=> plan.source")
        )
        copies = _num_copies(F.col("plan"), F.col("lot")).alias("copies")
        return joined_df.select(
            "id", "source", "size", "plan.source_size", "plan.target", copies
        )

    def rows(self) -> DataFrame:
        """Return each input row, with all its columns, repeated by its planned copy count."""
        plan_name = make_unique_column_name(self._docs.columns, "plan")
        plan = F.col(plan_name)
        joined_df = self._docs.join(
            self._plans(plan_name), self._source.eqNullSafe(plan["source"])
        )
        repeats = F.array_repeat(F.lit(0), _num_copies(plan, self._lot).cast("int"))
        return joined_df.withColumn(plan_name, F.explode(repeats)).drop(plan_name)

    def _plans(self, name: str) -> DataFrame:
        return self.sources.select(F.struct("*").alias(name))


def _num_copies(plan: Column, lot: Column) -> Column:
    return plan["whole_epochs"] + (lot < plan["drawn_below"]).cast("long")


def _solve_words_per_weight(
    sources: DataFrame, share: float, max_words: Column
) -> float:
    """Increase the words per unit of weight until no additional source reaches its cap."""
    words_per_weight, weight = 0.0, F.col("weight")
    while True:
        is_capped = words_per_weight * weight >= max_words
        total_words, capped_words, uncapped_weight, num_invalid = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(weight.isNull() | (weight < 0) | (weight >= float("inf"))),
        ).first()
        if num_invalid:
            raise ValueError("every weight must be finite and not negative")
        if (
            not uncapped_weight
            or (share * total_words - capped_words) / uncapped_weight
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (share * total_words - capped_words) / uncapped_weight


def _with_sampling_thresholds(sources: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Add each source's `whole_epochs` and sampling threshold `drawn_below`.

    Documents with a sample key below the threshold get one extra copy. Word totals per key range
    identify the range containing the threshold, so only that range's documents need sorting.
    """
    whole_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    join_key = F.array("source")  # Wrap in an array to make the join null-safe
    sources = sources.withColumns({"key": join_key, "whole_epochs": whole_epochs})
    keyed_df = sizes_df.withColumns(
        {"key": join_key, "range": F.shiftright("lot", _SAMPLE_KEY_BITS_PER_RANGE)}
    )
    remainders_df = sources.selectExpr(
        "key", "target - whole_epochs * source_size AS due"
    )

    def sum_preceding_words(order_by: str) -> Column:
        return F.sum("words").over(Window.partitionBy("key").orderBy(order_by)) - F.col(
            "words"
        )

    cutoff_ranges_df = (
        keyed_df.groupBy("key", "range")
        .agg(F.sum("size").alias("words"))
        .join(remainders_df, "key")
        .withColumn("due", F.col("due") - sum_preceding_words("range"))
        .filter((F.col("due") > 0) & (F.col("due") <= F.col("words")))
    )
    is_sampled = sum_preceding_words("lot") + F.col("words") / 2 < F.col("due")
    range_start = F.shiftleft("range", _SAMPLE_KEY_BITS_PER_RANGE)
    thresholds_df = (
        keyed_df.join(cutoff_ranges_df.drop("words"), ["key", "range"])
        .groupBy("key", "range", "due", "lot")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "bound", F.when(is_sampled, F.col("lot") + 1).otherwise(range_start)
        )
        .groupBy("key")
        .agg(F.max("bound").alias("drawn_below"))
    )
    return (
        sources.join(thresholds_df, "key", "left")
        .fillna({"drawn_below": 0})
        .drop("key")
    )
