"""Train a content model on labelled pages and use it to extract the main text of any page.

A block is a run of text uninterrupted by block elements or line breaks, with character references decoded
and whitespace collapsed to single spaces. Scripts, styles, controls and hidden elements produce no blocks.

Edge cases: null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. Every
row is treated as a page, including duplicates and rows with no id or URL. Labelled pages with a null in either
column are dropped, and a model trained on no pages extracts nothing. Other columns are never read.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.llm.batches import Columns, map_texts
from tilltrace.llm.main_text.dom import Forest
from tilltrace.llm.main_text.features import (
    marked_as_boilerplate,
    extract_node_features,
)
from tilltrace.llm.main_text.tree_model import (
    BOILERPLATE,
    CONTENT,
    WRAPPER,
    ContentModel,
    Trees,
)
from tilltrace.llm.ragged import matrix_to_lists
from tilltrace.llm.selection import sample_rows

MAX_TRAINING_PAGES = 1000


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Extract the main text from each `(page_id, url, html)` row.

    Returns `page_id`, `url`, `text` (one block per line) and `n_chars`. A block is kept if its marginal
    probability of being content exceeds `threshold`. Requires no shuffle.
    """

    def extract_batch(chunk: pa.RecordBatch) -> Columns:
        forest = Forest.parse(chunk["text"].to_pylist())
        content_probs = model.marginals(
            Trees(forest.parent, forest.depth, extract_node_features(forest))
        )[:, CONTENT]
        texts = forest.texts((content_probs > threshold) & model.weights.any())
        return {
            "page_id": chunk["page_id"],
            "url": chunk["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    schema = "page_id long, url string, text string, n_chars long"
    return map_texts(
        pages.select("page_id", "url", F.col("html").alias("text")),
        extract_batch,
        schema,
    )


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Fit a model on at most `max_pages` distinct `(html, main_text)` rows. `main_text` has one block per line."""
    sample = sample_rows(
        labelled_pages.select(F.col("html").alias("text"), "main_text").dropna(),
        max_pages,
    )
    schema = "to_parent long, depth long, state long, features array<boolean>"
    nodes = map_texts(sample, _build_labelled_nodes, schema).toArrow()
    parent_offsets, depth, states = (
        nodes[name].to_numpy() for name in ("to_parent", "depth", "state")
    )
    flat_features = (
        nodes["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    features = flat_features.reshape(
        -1, extract_node_features(Forest.parse([""])).shape[1]
    )
    parent = np.where(depth > 0, np.arange(len(depth)) - parent_offsets, -1)
    return ContentModel.fit(Trees(parent, depth, features), states)


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Derive weak labels from semantic markup.

    Samples at most `max_pages` pages and keeps those with exactly one non-boilerplate `<article>`, using its text
    as `main_text`. A model fitted on the many sites that use semantic markup generalizes to those that do not.
    """

    def label_batch(chunk: pa.RecordBatch) -> Columns:
        forest = Forest.parse(chunk["text"].to_pylist())
        outside_boilerplate = ~forest.within(marked_as_boilerplate(forest))
        is_article = forest.is_a("article") & outside_boilerplate
        texts = pa.array(forest.texts(forest.within(is_article) & outside_boilerplate))
        has_single_article = (
            np.bincount(forest.page[is_article], minlength=chunk.num_rows) == 1
        )
        return {
            "html": chunk["text"].filter(has_single_article),
            "main_text": texts.filter(has_single_article),
        }

    sample = sample_rows(pages.select(F.col("html").alias("text")).dropna(), max_pages)
    return map_texts(sample, label_batch, "html string, main_text string")


def _build_labelled_nodes(chunk: pa.RecordBatch) -> Columns:
    forest = Forest.parse(chunk["text"].to_pylist())
    is_content = np.zeros(len(forest.parent), dtype=bool)
    page_offsets = np.searchsorted(
        forest.page[forest.leaves], np.arange(chunk.num_rows + 1)
    )
    for (start, end), main_text in zip(
        pairwise(page_offsets), chunk["main_text"].to_pylist()
    ):
        lines = [" ".join(line.split()) for line in main_text.split("\n")]
        for match_start, _, length in SequenceMatcher(
            None, forest.blocks[start:end], lines
        ).get_matching_blocks():
            is_content[
                forest.leaves[start + match_start : start + match_start + length]
            ] = True

    n_content = forest.sum_below(is_content)
    states = np.where(n_content > 0, CONTENT, BOILERPLATE)
    has_all_content = (
        (n_content > 0)
        & (n_content == forest.page_max(n_content))
        & (forest.parent >= 0)
    )
    states[forest.parent[has_all_content]] = WRAPPER
    return {
        "to_parent": np.arange(len(states)) - forest.parent,
        "depth": forest.depth,
        "state": states,
        "features": matrix_to_lists(extract_node_features(forest)),
    }
