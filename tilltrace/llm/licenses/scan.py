"""Scan full texts for licence notices, in a single pass over the corpus with no shuffle.

Edge cases: a null or empty text has no words and no matches. A match never spans two texts. Every row is
scanned, including duplicates and rows with a null `doc_id`. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.llm.batches import Columns, map_texts
from tilltrace.llm.licenses.automata import Automaton, tokenize_notices
from tilltrace.llm.licenses.templates import (
    FAMILY_NAMES,
    IDENTIFIER_TAGS,
    NOTICES,
    Template,
)
from tilltrace.llm.ragged import to_lists

TEMPLATES = (*FAMILY_NAMES, *NOTICES, *IDENTIFIER_TAGS)

# Number of additional matched template words that halves the uncertainty (1 - score).
CONFIDENCE_HALF_LIFE_WORDS = 3

_MATCH_FIELDS = {
    "template": "int",
    "label": "string",
    "start": "long",
    "end": "long",
    "n_matched": "int",
}


def find_notices(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and all `matches`, sorted by start position.

    A match has its `template` index, its `label`, zero-based word offsets `start` and `end` (exclusive), and
    `n_matched`, the number of literal template words matched. A template matches at most once per start position,
    so one with an optional prefix also matches again after that prefix.
    """
    automata = [Automaton.compile(template.wording) for template in templates]
    template_words = sorted(
        {word for automaton in automata for word in automaton.steps if word}
    )
    labels = pa.array([template.label for template in templates], pa.string())

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_notices(batch["text"])
        vocab_indices = (
            pc.index_in(
                pa.array(template_words, words.vocabulary.type), words.vocabulary
            )
            .fill_null(-1)
            .to_numpy()
        )
        word_codes = dict(zip(template_words, vocab_indices))
        positions = np.flatnonzero(np.isin(words.codes, vocab_indices))
        match_arrays = [np.empty((0, 4), dtype=np.int64)]
        for template_index, automaton in enumerate(automata):
            starts = positions[
                np.isin(
                    words.codes[positions],
                    [word_codes[word] for word in automaton.first_words()],
                )
            ]
            match_arrays.append(
                np.insert(
                    automaton.find(words, word_codes, starts), 0, template_index, axis=1
                )
            )

        matches = np.concatenate(match_arrays)
        template_indices, start, end, n_matched = matches[
            np.argsort(matches[:, 1], kind="stable")
        ].T
        text_start = words.offsets[words.text_at(start)]
        fields = [
            template_indices,
            labels.take(template_indices),
            start - text_start,
            end - text_start,
            n_matched,
        ]
        match_lists = to_lists(
            pa.StructArray.from_arrays(fields, list(_MATCH_FIELDS)),
            np.searchsorted(start, words.offsets),
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.lengths(),
            "matches": match_lists,
        }

    match_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in _MATCH_FIELDS.items()
    )
    schema = f"doc_id long, n_words long, matches array<struct<{match_schema}>>"
    return map_texts(documents.select("doc_id", "text"), scan_batch, schema)


def summarize_notices(notices: DataFrame) -> DataFrame:
    """Summarize the output of `find_notices` run with the default templates.

    `n_base` counts licence family mentions, `first_word` and `last_word` are their first and last start offsets,
    and `base_labels` lists their labels. `labels` also includes specific licences. `score` rises from 0 towards 1
    with the number of literal words in the best match.
    """
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    max_matched = F.coalesce(F.array_max("matches.n_matched"), F.lit(0))
    return notices.select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        _concat_distinct_labels(family_matches["label"]).alias("base_labels"),
        _concat_distinct_labels(F.col("matches.label")).alias("labels"),
        (1 - F.pow(0.5, max_matched / CONFIDENCE_HALF_LIFE_WORDS)).alias("score"),
    )


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
