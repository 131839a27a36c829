"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "size",
    "position",
    "keep_runs",
    "label",
    "grade",
    "part",
    "score",
    "length",
    "votes",
    "a.b",
)


def generate_random_words(rng: Random, n_words: int) -> list[str]:
    """Generate a random word sequence that is very unlikely to repeat."""
    return [
        "".join(rng.choices("bdgklmnaeiou", k=rng.randint(2, 7)))
        for _ in range(n_words)
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to expose name collisions with an operator's internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (`doc_id`, `text`) pairs, with conflicting extra columns."""
    return add_conflicting_columns(frame(spark, "doc_id bigint, text string", rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
