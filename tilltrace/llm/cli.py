"""Run one training-data job from a Parquet table to a new Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.cli import add_session_options
from tilltrace.llm import decontamination, line_dedup, toxicity
from tilltrace.llm.chat_format import format_conversations
from tilltrace.llm.jaccard.join import DEFAULT_SIMILARITY, drop_near_duplicates
from tilltrace.llm.jaccard.shingles import Similarity
from tilltrace.llm.language_id import fit_text_model, identify_languages
from tilltrace.llm.licenses.scan import find_notices
from tilltrace.llm.main_text.extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from tilltrace.llm.packing.pieces import tokenize_into_pieces
from tilltrace.llm.packing.sequences import pack_sequences
from tilltrace.llm.top_k import quantize, find_top_inner_products
from tilltrace.runtime.session import build_session

Job = Callable[[DataFrame, argparse.Namespace], DataFrame]


def extract_text(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Extract the main text from pages (page_id, url, html)."""
    labelled_pages = (
        pages.sparkSession.read.parquet(args.labelled)
        if args.labelled
        else label_by_markup(pages)
    )
    return extract_main_text(pages, fit_content_model(labelled_pages))


def tell_languages(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Identify the language of each page (page_id, url, html)."""
    return identify_languages(
        pages, fit_text_model(pages.sparkSession.read.parquet(args.labelled))
    )


def drop_toxic(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter out toxic documents (doc_id, text)."""
    labels = documents.sparkSession.read.parquet(args.labels).select(
        "doc_id", F.col(args.grade).alias("grade")
    )
    model = toxicity.fit_severity(documents, labels, max_examples=args.max_examples)
    return toxicity.drop_toxic(documents, model, args.reject_above)


def drop_lines(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate lines across documents (doc_id, text), removing those found in an earlier document."""
    return line_dedup.deduplicate_lines(documents, args.min_chars)


def drop_duplicates(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate documents (doc_id, text), keeping the first in each near-duplicate cluster."""
    return drop_near_duplicates(documents, Similarity(args.width, args.percent))


def drop_leaks(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter out documents (doc_id, text) that contain a benchmark item."""
    benchmark = documents.sparkSession.read.parquet(args.benchmark)
    return decontamination.drop_contaminated(documents, benchmark, args.error_rate)


def scan_licenses(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find licence notices and their positions in documents (doc_id, text)."""
    return find_notices(documents)


def format_chats(turns: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Format chat turns (conv_id, turn, role, text) as training text with a loss mask."""
    return format_conversations(turns, args.trained_role)


def pack(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize documents (doc_id, text) and pack the token ids into training sequences."""
    return pack_sequences(
        tokenize_into_pieces(documents, args.tokenizer, args.end_id, args.tokens),
        args.tokens,
    )


def search(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the top-k rows (vec_id, embedding) by inner product for each query, excluding the query's own id."""
    vector = quantize("embedding", args.scale).alias("vector")
    queries = embeddings.sparkSession.read.parquet(args.queries)
    return find_top_inner_products(
        embeddings.select("vec_id", vector), queries.select("vec_id", vector), args.k
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets `job` to a function of the input DataFrame and parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m tilltrace.llm", description=__doc__
    )
    add_session_options(parser)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(job: Job) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="the table to read")
        subparser.add_argument(
            "output", help="the table to write, which must not exist"
        )
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_option = add_job(extract_text)
    add_option(
        "--labelled",
        help="a table of html and main_text (default: the input pages that mark their article)",
    )

    add_option = add_job(tell_languages)
    add_option("--labelled", required=True, help="a table of text and lang")

    add_option = add_job(drop_toxic)
    add_option(
        "--labels",
        required=True,
        help="a table that grades some of the documents by doc_id",
    )
    add_option(
        "--grade", default="toxic", help="its column of grades, 0 being harmless"
    )
    add_option(
        "--max-examples",
        type=int,
        default=toxicity.MAX_EXAMPLES,
        help="the labelled documents to learn from",
    )
    add_option(
        "--reject-above",
        type=float,
        default=0.5,
        help="the probability of being toxic above which a text goes",
    )

    add_option = add_job(drop_lines)
    add_option(
        "--min-chars",
        type=int,
        default=line_dedup.MIN_CHARS,
        help="shorter lines always stay",
    )

    add_option = add_job(drop_duplicates)
    add_option(
        "--width",
        type=int,
        default=DEFAULT_SIMILARITY.width,
        help="the words in a shingle",
    )
    add_option(
        "--percent",
        type=int,
        default=DEFAULT_SIMILARITY.percent,
        help="the Jaccard similarity that links two texts",
    )

    add_option = add_job(drop_leaks)
    add_option("--benchmark", required=True, help="a table of item_id and text")
    add_option(
        "--error-rate",
        type=float,
        default=decontamination.ERROR_RATE,
        help="the share of words that may differ",
    )

    add_job(scan_licenses)

    add_option = add_job(format_chats)
    add_option(
        "--trained-role",
        default="assistant",
        help="the role whose texts the loss is taken on",
    )

    add_option = add_job(pack)
    add_option(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    add_option(
        "--end-id", type=int, required=True, help="the token that ends each document"
    )
    add_option("--tokens", type=int, default=4096, help="the length of a sequence")

    add_option = add_job(search)
    add_option("--queries", required=True, help="a table of vec_id and embedding")
    add_option("-k", type=int, default=10, help="the results per query")
    add_option(
        "--scale",
        type=int,
        default=1024,
        help="components are floored to steps of one over this",
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by `args` and write its output."""
    args.job(spark.read.parquet(args.input), args).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, build a Spark session and run the selected job."""
    args = build_parser().parse_args(argv)
    run(build_session(args.master, dict(args.conf)), args)
