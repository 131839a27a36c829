"""Build a packing plan for training sequences from raw documents.

The pipeline removes toxic documents, duplicate lines, near duplicates and benchmark-contaminated documents, in
that order, then tokenizes and packs the rest. Each stage reads the persisted output of the previous stage.

Edge cases: null and empty texts pass every filter and are packed as a single end token. Toxicity and contamination
are evaluated per row. In the two deduplication stages, rows with the same `doc_id` are treated as one document and
rows with a null `doc_id` pass through unchanged. Extra columns are preserved until packing, and an empty table
produces an empty plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.llm.decontamination import drop_contaminated
from tilltrace.llm.jaccard.join import drop_near_duplicates
from tilltrace.llm.line_dedup import deduplicate_lines
from tilltrace.llm.queries import build_packing_plan, train_severity_model
from tilltrace.llm.tables import read_benchmark, read_documents, read_labels
from tilltrace.llm.toxicity import drop_toxic
from tilltrace.runtime.scratch import new_folder, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_severity_model(read_documents(spark, sf_dir), read_labels(spark, sf_dir)),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and recompute `n_chars`."""
    return deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the plan that packs documents into training sequences."""
    return build_packing_plan(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, storing each result under `spark.checkpoint.dir`."""
    output_dir = new_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
