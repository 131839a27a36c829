"""Corpus queries: functions that take `(spark, data_dir)` and apply one operator to a whole input table.

Each query's expected result is defined in DuckDB SQL by `<name>.sql` in this directory.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.llm import tables
from tilltrace.llm.decontamination import find_contamination
from tilltrace.llm.jaccard.join import find_similar_groups
from tilltrace.llm.language_id import fit_text_model, identify_languages
from tilltrace.llm.licenses.scan import find_notices, summarize_notices
from tilltrace.llm.line_dedup import build_keep_bitmaps, filter_lines_by_bitmap
from tilltrace.llm.packing.best_fit import pack_best_fit
from tilltrace.llm.packing.pieces import tokenize_into_pieces
from tilltrace.llm.top_k import quantize, find_top_inner_products
from tilltrace.llm.toxicity import SeverityModel, fit_severity, score_severity

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096

# Severity grades: mild, moderate and severe.
TOXIC_GRADES = 3


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return each document's line counts and deduplicated text hash."""
    documents = tables.read_documents(spark, data_dir).select("doc_id", "text")
    bitmaps = build_keep_bitmaps(documents)
    return documents.join(bitmaps.hint("shuffle_hash"), "doc_id").select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(filter_lines_by_bitmap("text", "keep_runs"), 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    documents = tables.read_documents(spark, data_dir)
    matches = find_contamination(documents, tables.read_benchmark(spark, data_dir))
    summary = matches.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min(F.struct("edits", "item_id")).alias("closest")
    )
    return (
        documents.select("doc_id")
        .join(summary, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            "closest.item_id",
            "closest.edits",
        )
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL, using a text model trained on the documents."""
    model = fit_text_model(tables.read_documents(spark, data_dir))
    return identify_languages(tables.read_pages(spark, data_dir), model)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and Jaccard similarity of at least 0.8."""
    return find_similar_groups(tables.read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (harmless) to 3, and whether to reject it."""
    documents = tables.read_documents(spark, data_dir)
    return score_severity(
        documents, train_severity_model(documents, tables.read_labels(spark, data_dir))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document, or each piece of a long one, in 4,096-token training sequences."""
    return build_packing_plan(tables.read_documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or is released under."""
    return summarize_notices(find_notices(tables.read_documents(spark, data_dir)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for every 100th embedding, quantized to steps of 1/1024."""
    vectors = tables.read_embeddings(spark, data_dir).select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return find_top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def train_severity_model(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Train the toxicity model on the binary ratings in `labels`."""
    return fit_severity(
        documents, labels.select("doc_id", F.col("toxic").alias("grade")), TOXIC_GRADES
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's placement and a checksum of its token ids. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def load_sql_definition(name: str) -> str:
    """Load the reference SQL for the query `name`."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
