"""Deduplicate lines repeated across documents, such as menus and disclaimers. Uses only built-in Spark functions.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased. When a key of at least `min_chars`
code points occurs in several documents, only the document with the lowest `doc_id` keeps those lines.

Edge cases: a null or empty text is one empty line. Rows that share a `doc_id` are treated as copies of one
document. Rows with a null `doc_id` are ignored and pass through unchanged. Other columns are never read.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.runtime.scratch import materialize

MIN_CHARS = 10

# Use several salt buckets per key and shuffle partition, so that range boundaries can fall between them.
SALT_BUCKETS_PER_PARTITION = 2


def split_lines(text: Column | str) -> Column:
    """Split a text into lines on line feeds."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def build_keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return each `doc_id` with `n_lines`, `n_dropped` and `keep_runs`, a run-length encoded bitmap of lines to keep.

    Each run of ones is stored as a zero-based `start` and a `length`, so an unchanged document needs one run.
    Only 128-bit hashes are shuffled, never text.
    """
    lines = materialize(_hash_lines(documents, min_chars))
    duplicates = _find_duplicate_lines(
        lines.filter(F.col("key").isNotNull()).select("key", "doc_id", "position")
    )
    line_counts = lines.filter(F.col("position") == 0).select("doc_id", "n_lines")
    dropped_by_doc = (
        line_counts.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.sort_array(F.collect_set("position")).alias("dropped"),
        )
    )
    return dropped_by_doc.select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("dropped").cast("long").alias("n_dropped"),
        _build_keep_runs(F.col("dropped"), F.col("n_lines")).alias("keep_runs"),
    )


def filter_lines_by_bitmap(text: Column | str, keep_runs: Column | str) -> Column:
    """Return the lines of `text` selected by `keep_runs`, joined by line feeds."""

    def select_lines(lines: Column) -> Column:
        return F.flatten(
            F.transform(
                keep_runs, lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        )

    # Pass the lines as a lambda argument so that the text is split once, not once per run.
    return F.array_join(F.transform(F.array(split_lines(text)), select_lines)[0], "\n")


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each document's `text` by its bitmap. Texts with no dropped lines are unchanged, even nulls."""
    edits = bitmaps.filter(F.col("n_dropped") > 0).select("doc_id", "keep_runs")
    # Use a shuffle hash join, with the bitmaps as the build side, to avoid sorting the texts.
    joined = documents.join(
        edits.hint("shuffle_hash"), documents["doc_id"] == edits["doc_id"], "left"
    )
    text, runs = documents["text"], edits["keep_runs"]
    filtered_text = (
        F.when(runs.isNull(), text)
        .otherwise(filter_lines_by_bitmap(text, runs))
        .alias("text")
    )
    return joined.select(
        *(
            filtered_text if name == "text" else documents[f"`{name}`"]
            for name in documents.columns
        )
    )


def deduplicate_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove lines that also occur in a document with a lower `doc_id`, preserving all rows and columns."""
    return apply_bitmaps(documents, build_keep_bitmaps(documents, min_chars))


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return each line's `doc_id`, `position`, hashed `key` (null if too short) and its document's `n_lines`."""
    line_arrays = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", split_lines("text").alias("lines")
    )
    with_counts = line_arrays.select(
        "doc_id", F.size("lines").alias("n_lines"), "lines"
    )
    lines = with_counts.select(
        "doc_id", "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(whitespace))).withColumn(
        "chars", F.length("line")
    )
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    lowercased = F.when(
        F.col("chars") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", ascii_uppercase, ascii_lowercase))
    key = F.when(F.col("chars") >= min_chars, F.unhex(F.md5(lowercased)))
    return trimmed.select("doc_id", "position", "n_lines", key.alias("key"))


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the `doc_id` and `position` of lines whose key also occurs in a document with a lower `doc_id`.

    Keys are first salted by document to avoid skew, so that even a line found everywhere is spread over all tasks.
    Only the first document of each salt bucket moves to a final bucket, which finds the key's lowest `doc_id`.
    """
    n_salt_buckets = SALT_BUCKETS_PER_PARTITION * int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_flags = _flag_first_occurrences(
        lines.withColumns(
            {"lane": F.pmod(F.xxhash64("doc_id"), n_salt_buckets), "first": F.lit(True)}
        )
    )
    global_flags = _flag_first_occurrences(
        bucket_flags.withColumn(
            "lane", F.when(F.col("first"), n_salt_buckets).otherwise(F.col("lane"))
        )
    )
    return global_flags.filter(~F.col("first")).select("doc_id", "position")


def _flag_first_occurrences(lines: DataFrame) -> DataFrame:
    """Range-partition by `key` and salt bucket (`lane`), and clear `first` for all but each group's first document."""
    window = (
        Window.partitionBy("key", "lane")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_first_document = F.col("doc_id") == F.first("doc_id").over(window)
    return lines.repartitionByRange("key", "lane").withColumn(
        "first", F.col("first") & in_first_document
    )


def _build_keep_runs(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the non-empty runs of positions below `n_lines` that remain after removing the sorted `dropped_positions`."""
    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: F.struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
