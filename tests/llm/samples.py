"""Synthetic texts and vectors for the tests."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

SYLLABLES = "ka lo mi ren tus vo pa ner il do shi qué".split()
# Column names the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "record spread bucket path key tokens epoch score spans shard slot fingerprint identity salt "
    "label licenses lang_pred rank floor vector list_id query_id group piece a.b"
).split()

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def prose(seed: int, words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return regular rows plus nulls in each column, blank and long texts, and duplicates."""
    regular_rows = [
        (n, prose(n, 20 + 7 * n), "en", f"src{n % 20}") for n in range(10, 50)
    ]
    return regular_rows + [
        (0, None, "en", "src0"),
        (1, "", None, "src0"),
        (2, " \t\n", "de", None),
        (3, prose(3, 60_000), "de", "src1"),
        (4, "\ufeffÉté 😀 İß\x00 \u00a0x", "fr", "src1"),
        (5, "12 34 !?", None, None),
        (-6, regular_rows[0][1], "en", "src2"),
        (None, prose(7, 30), "en", "src2"),
        (None, None, None, None),
        (11, prose(8, 40), "en", "src3"),
        *[regular_rows[5]] * 3,
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding colliding columns."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    docs = spark.createDataFrame(table).repartition(3)
    return _add_colliding_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    table = pa.table({"vec_id": ids, "embedding": vectors})
    return _add_colliding_columns(spark.createDataFrame(table).repartition(3))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _add_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )
