"""Read and write directories of log dumps: JSON Lines files, or files holding one multiline JSON message."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.functions.json_values import Json, with_columns_no_pushdown, with_json
from tilltrace.operators.timeline import Previous, RunningSum, Timeline, concat_in_order
from tilltrace.runtime.folders import Location
from tilltrace.runtime.scratch import force_evaluation, materialize
from tilltrace.runtime.session import read_with_defaults, get_target_parallelism
from tilltrace.sources.tables import create_file_stream_reader

# Spark's default maximum input split size.
SPLIT_BYTES = 128 * 1024 * 1024

# For line sources, `seq` is the batch id followed by this many bits for the line's position in the batch.
_LINE_BITS = 36

# On these file systems, a metadata lookup costs about as much as collecting it from a task. Object stores are slower.
_FAST_LISTING_SCHEMES = ("file", "hdfs", "viewfs")


def write_dump_files(files_df: DataFrame, folder: str) -> None:
    """Write each row of `log_files` from the executors as a UTF-8 file under `folder`, which must not exist.

    File names are escaped; use `decode_dump_path` to recover them. An unescaped name could allow path traversal,
    exceed the length limit, be ignored by Spark due to a leading `_`, or be treated as compressed due to its
    extension. Spark cannot control output file names, so Arrow writes the files to a mounted disk, HDFS, S3 or GCS.
    """
    target = Location(files_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.make_folder()
    uri = re.sub(r"\As3a:", "s3:", target.uri())

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                escaped_path = (
                    quote(path)
                    .replace(".", "%2E")
                    .replace("_", "%5F")
                    .replace("/", "%2F/")
                )
                output_path = (
                    f"{root}/"
                    + re.sub(r"([^/]{200})(?=[^/])", r"\1/", escaped_path)
                    + "+dump"
                )
                file_system.create_dir(output_path.rpartition("/")[0])
                with file_system.open_output_stream(output_path) as output:
                    output.write(content.as_buffer() if content.is_valid else b"")
            yield batch.select(["path"])

    force_evaluation(
        files_df.select("path", "content").mapInArrow(write_batches, "path string")
    )


def decode_dump_path(path: Column | str) -> Column:
    """Return the original path of a file written by `write_dump_files`."""
    return F.url_decode(F.regexp_replace(path, r"/|\+dump\z", ""))


def read_dump_text(
    spark: SparkSession,
    folder: str,
    *,
    streaming: bool = False,
    max_files_per_batch: int | None = None,
    whole_file_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the text under `folder` as a batch or file stream, in the schema `extract_dump_messages` expects.

    Files that fit in one input split are read whole. Larger files are read line by line, with one task
    per split. Both modes yield the same messages.
    """
    prefix = Location(spark, folder).uri().rstrip("/") + "/"
    depth = re.sub(r"\A\w+:/+", "", prefix).count("/")
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A\w+:/+([^/]*/){{{depth}}}", ""
    )
    path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))

    def read(session: SparkSession, whole: bool) -> DataFrame:
        reader = (
            create_file_stream_reader(session, max_files_per_batch)
            if streaming
            else session.read
        )
        text = reader.text(
            folder, wholetext=whole, lineSep="\n", recursiveFileLookup=True
        )
        is_small_file = F.col("_metadata.file_size") <= whole_file_bytes
        return text.filter(is_small_file if whole else ~is_small_file).select(
            path.alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_size").alias("n_bytes"),
            F.lit(whole).alias("whole"),
            F.col("value").alias("text"),
        )

    settings = _get_small_file_settings(spark, prefix, streaming)
    return read_with_defaults(
        spark,
        settings,
        lambda session: read(session, whole=True).unionByName(
            read(session, whole=False)
        ),
    )


def _get_small_file_settings(
    spark: SparkSession, uri: str, streaming: bool
) -> dict[str, str]:
    """Return Spark settings that avoid kilobytes of task results per file when reading many small files.

    Both of a stream's readers list the entire directory at startup and on every poll for new files. When the
    listing runs as a Spark job, its result size grows with the directory, regardless of micro-batch size.
    """
    settings = {
        # Streams fetch file metadata again for each micro-batch, using one task per file by default.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_target_parallelism(spark)
        ),
        # The default open cost of 4 MiB per file would pack only a few files into each partition.
        "spark.sql.files.openCostInBytes": "256k",
        # A task reading hundreds of files cannot be local to all of them, so skip block location lookups.
        "spark.sql.sources.ignoreDataLocality": "true",
    }
    scheme = uri.partition(":")[0]
    if scheme in _FAST_LISTING_SCHEMES:
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = str(
            2**31 - 1
        )
    elif streaming:
        # Use one recursive listing, as Spark already does on S3. Tasks then look up only the current batch's files.
        settings["spark.sql.sources.useListFilesFileSystemList"] = scheme
    return settings


def extract_dump_messages(text: DataFrame) -> DataFrame:
    """Return one row per message in a batch of dump text: `path`, `modified_at`, `line_no` and `raw`.

    A file containing a single JSON object yields one message at line 1. Other files yield one message per
    line. Blank lines are dropped but still count toward line numbers.
    """
    files_df = text.filter("whole").select("path", "modified_at", "text")
    raw_lines_df = text.filter(~F.col("whole"))
    if raw_lines_df.isEmpty():
        messages_df = _split_files_into_messages(files_df)
    else:
        lines_df = materialize(_add_line_metadata(raw_lines_df))
        candidates_df = materialize(_find_json_document_candidates(lines_df))
        line_messages_df = lines_df.join(candidates_df, "path", "left_anti").withColumn(
            "raw", F.regexp_replace("text", r"\r\z", "")
        )
        file_messages_df = _split_files_into_messages(
            files_df.unionByName(
                _reassemble_files(lines_df.join(candidates_df, "path", "left_semi"))
            )
        )
        messages_df = file_messages_df.unionByName(
            line_messages_df.select(*file_messages_df.columns)
        )
    return messages_df.filter(F.col("raw").rlike(r"[^ \t]"))


def _split_files_into_messages(files_df: DataFrame) -> DataFrame:
    lines = F.when(Json.parsed("document").is_object(), F.array("text")).otherwise(
        F.split("text", r"\r?\n")
    )
    return (
        with_columns_no_pushdown(
            with_json(files_df, "text", "document"), {"lines": lines}
        )
        .select("path", "modified_at", F.posexplode("lines").alias("place", "raw"))
        .select(
            "path",
            "modified_at",
            (F.col("place") + 1).cast("bigint").alias("line_no"),
            "raw",
        )
    )


def _add_line_metadata(raw_lines_df: DataFrame) -> DataFrame:
    """Add `line_no`, `opens_with` (first non-whitespace character) and `before` (the last one before the line)."""
    # Tasks read splits sequentially, so the per-partition row index gives the line order within a split.
    # Mask out the upper bits: they hold the partition id, which can differ between scans of the same file.
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    trimmed_text = F.nullif(F.btrim("text", F.lit(" \t\r")), F.lit(""))
    timeline = Timeline.of(
        raw_lines_df.withColumn("arrival", row_index),
        ["path"],
        ["split_start", "arrival"],
    )
    lines_df = timeline.add(
        line_no=RunningSum(F.lit(1)), before=Previous(F.right(trimmed_text, F.lit(1)))
    ).rows
    return lines_df.withColumn("opens_with", F.left(trimmed_text, F.lit(1)))


def _find_json_document_candidates(lines_df: DataFrame) -> DataFrame:
    """Return the `path` of each file that may be a single JSON object, based on its lines' first and last characters.

    In JSON, only `,`, `]` or `}` can follow a closing brace, so files with consecutive messages are excluded.
    """
    first_char = F.col("opens_with")
    previous_char = F.col("before")
    is_valid_boundary = F.when(previous_char.isNull(), first_char == "{").when(
        previous_char == "}", first_char.isin(",", "]", "}")
    )
    return (
        lines_df.groupBy("path")
        .agg(F.bool_and(is_valid_boundary).alias("fits"))
        .filter("fits")
        .select("path")
    )


def _reassemble_files(lines_df: DataFrame) -> DataFrame:
    files_df = lines_df.groupBy("path", "modified_at", "n_bytes").agg(
        concat_in_order("text", ["line_no"], "\n").alias("text")
    )
    trailing_newline = F.when(
        F.octet_length("text") < F.col("n_bytes"), "\n"
    ).otherwise("")
    return files_df.select(
        "path", "modified_at", F.concat("text", trailing_newline).alias("text")
    )


def lines_as_messages(text: DataFrame, batch_id: int) -> DataFrame:
    """Convert a micro-batch of dump text to the `log_messages` schema, assigning `seq` to older files first."""
    numbered_timeline = Timeline.of(
        extract_dump_messages(text), [], ["modified_at", "path", "line_no"]
    ).add(place=RunningSum(F.lit(1)))
    seq = F.col("place") + (batch_id << _LINE_BITS)
    return numbered_timeline.rows.select(
        seq.alias("seq"), F.col("modified_at").alias("received_at"), "raw"
    )
