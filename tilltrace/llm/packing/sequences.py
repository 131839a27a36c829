"""Assemble training sequences from the token ids of their pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.llm.packing.best_fit import pack_best_fit
from tilltrace.operators.joins import attach
from tilltrace.runtime.scratch import materialize

_PROVENANCE_COLUMNS = ("doc_id", "piece", "start", "length")


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces from `tokenize_into_pieces`, each with at most `capacity` ids, into training sequences.

    Returns one row per `sequence_id` with its `ids` and ordered `pieces`. Each piece has its `offset` in the
    sequence (for attention masks), `doc_id`, `piece`, `start` and `length`. Packing runs without the ids, which
    are joined back on their digest, so every piece appears exactly once even if `doc_id` is null or duplicated.
    """
    pieces = materialize(
        pieces.select(
            *_PROVENANCE_COLUMNS, F.unhex(F.md5("ids")).alias("digest"), "ids"
        )
    )
    placed = attach(
        pack_best_fit(pieces.drop("ids"), capacity),
        pieces.select("digest", "ids").distinct(),
        ["digest"],
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", *_PROVENANCE_COLUMNS, "ids"))
    )
    sequences = placed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
