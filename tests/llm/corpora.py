"""Small synthetic test corpora and single-machine reference implementations."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

# Syllables for four synthetic languages, forming two similar pairs.
SYLLABLES = {
    "en": "th er an ing st nd wh ly ed sh".split(),
    "de": "th er an ung st nd sch keit ü pf".split(),
    "fr": "la que ment on ri eau é oi è ç".split(),
    "es": "la que ment on ri ción ñ ado ó ll".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """id lot plan place size count node parent bucket block label language secrets spans
    fingerprint shard serial copies vector body digest key range toxicity""".split()

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_df(spark, rows, schema: str, num_partitions: int = 3):
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).repartition(num_partitions)


def create_texts_df(spark, texts):
    """Create documents with IDs from 0, plus columns that collide with internal column names."""
    return with_conflicting_columns(
        create_df(spark, enumerate(texts), "doc_id long, text string")
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'own' AS `{name}`"
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def collect_by_id(df) -> dict:
    rows = df.collect()
    assert max(Counter(row[0] for row in rows).values(), default=1) == 1
    return {row[0]: row for row in rows}


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("EvalPython", "InArrow", "InPandas"))
