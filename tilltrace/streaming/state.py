"""Helpers for emitting per-key state from Spark's state store alongside the rows of a micro-batch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, tagged by name so `part` can separate them. Columns with the same name must share a type."""
    tagged = (df.withColumn("part", F.lit(name)) for name, df in streams.items())
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def part(batch: DataFrame, *names: str) -> DataFrame:
    """Return the rows of a multiplexed batch that came from the named streams."""
    return batch.where(F.col("part").isin(*names))


def share_stream(stream: DataFrame) -> DataFrame:
    """Prepare `stream` to be read by several branches while being computed only once per batch.

    A stream cannot be cached, but Spark reuses identical shuffles. Observing all columns keeps the branches'
    filters and projections from being pushed below the shuffle, which would prevent that reuse.
    So would an input column that is also a query output, hence the re-aliasing with `toDF`.
    """
    observed = stream.repartition("seq").observe(
        "forked", *(F.count(name).alias(name) for name in stream.columns)
    )
    return observed.toDF(*stream.columns)


def get_previous_events(events: DataFrame, depth: int = 1) -> DataFrame:
    """For each user in a batch, return their last `depth` events and last `pinned` event from earlier batches.

    Events must have non-null `user_id`, `seq`, `ts`, `step` and `pinned`. They are pruned before the shuffle,
    so a hot key contributes only a few of every 10,000 rows. An event older than one already in the state
    would invalidate results derived from the event order, so it fails the query.
    """
    encoded = events.select(
        "seq",
        "user_id",
        F.unix_micros("ts").alias("ts"),
        F.col("step").cast("long"),
        F.col("pinned").cast("long"),
    )
    column_names = pd.Index(encoded.columns)

    def prune_events(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdf_iter:
            sorted_pdf = pdf.sort_values("seq")
            is_recent = sorted_pdf.groupby("user_id").cumcount(ascending=False) < depth
            yield sorted_pdf[
                is_recent
                | ~sorted_pdf.duplicated("user_id")
                | ~sorted_pdf.duplicated(["user_id", "pinned"], keep="last")
            ]

    def update_state(
        key: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (previous,) = state.getOption or ([],)
        retained = previous
        for pdf in pdf_iter:
            incoming = pdf.to_numpy().tolist()
            if previous and min(incoming)[0] <= previous[-1][0]:
                raise ValueError(
                    f"user {key[0]} is out of order: seq {min(incoming)[0]} came after {previous[-1][0]}"
                )
            merged = sorted(retained + incoming)
            last_pinned = [event for event in merged if event[-1]][-1:]
            retained = [
                event for event in last_pinned if event not in merged[-depth:]
            ] + merged[-depth:]
        state.update((retained,))
        if previous:
            yield pd.DataFrame(np.array(previous), columns=column_names)

    by_user = encoded.mapInPandas(prune_events, encoded.schema).groupBy("user_id")
    previous_events = by_user.applyInPandasWithState(
        update_state,
        encoded.schema,
        "events array<array<long>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return previous_events.withColumns(
        {
            "ts": F.timestamp_micros("ts"),
            "step": F.col("step").cast("int"),
            "pinned": F.col("pinned") == 1,
        }
    )
