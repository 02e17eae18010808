"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starassay.llm.tasks import arrow_schema

DOCUMENT_SCHEMA = "doc_id long, text string"

# Nulls, empty and wordless texts, duplicate ids and rows, and characters of every UTF-8 length.
EDGE_CASE_ROWS = [
    (None, "A row without an id."),
    (None, None),
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "?!"),
    (904, "Twice the same row."),
    (904, "Twice the same row."),
    (904, "The same id with another text."),
    (905, "Émile ÉMILE naïve space 日本語 🙂\x00nul\r\nend"),
    (-906, "x" * 5_000),
]
# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "digest",
    "salt",
    "row",
    "keep_id",
    "group_size",
    "node",
    "n_words",
    "n_tokens",
    "spans",
    "matches",
    "features",
    "quality",
    "shard",
    "parity",
    "ok",
    "_key_hash",
    "a.b c",
)


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema)).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def generate_text(rng: Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate synthetic text with frequencies skewed towards the first few vocabulary words."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def batch(texts: Iterable[str]) -> pa.Array:
    """Encode texts as an Arrow binary array, the format that tasks receive."""
    return pa.array([text.encode() for text in texts], pa.binary())


def split_words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    """Split text into words with a regular expression, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_reference_sql(
    sql: str, data_dir: str, table_name: str = "documents"
) -> Counter:
    """Run DuckDB SQL against one table in ``data_dir`` and return the rows as a multiset."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return to_multiset(conn.sql(sql).fetchall())
