"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row node keeper lines starts removed keys count size weight quality origin copies score "
    "toxic n_words rank draw _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n\n\n",
    "one",
    "ÀÉ 😀 x y\x00z \x1c",
    "w" * 70_000,
]


def table(spark: SparkSession, rows: Sequence[tuple], *extra_cols: str) -> DataFrame:
    """Build a multi-partition ``(doc_id, text, *extra_cols)`` DataFrame plus conflicting columns."""
    fields = [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", *extra_cols)),
    ]
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(fields)
    }
    docs = spark.createDataFrame(pa.table(columns)).repartition(3)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Return ``n_words`` space-separated words built from random syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )
