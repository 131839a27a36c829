"""Output topic for keyed findings. Messages have the form `{"key": {"kind": ..., "id": ...}, "value": {...}}`."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.columns import as_column
from tilltrace.functions.times import EXACT_JSON_TIME
from tilltrace.sources.topics import Topics


def build_messages(
    df: DataFrame,
    kind: Column | str,
    key_id: Column | str,
    value: Column,
    route_by: str | None = None,
) -> DataFrame:
    """Build a keyed JSON message for each row. `kind` is a column expression or a literal.

    Messages with the same kind and ID stay ordered within the topic. If that would create a hot
    partition, use `route_by` to add another column to the partition key.
    """
    key_columns = [
        F.lit(kind).alias("kind"),
        as_column(key_id).cast("bigint").alias("id"),
    ]
    return df.select(
        F.concat_ws(":", *key_columns, *([route_by] if route_by else [])).alias("key"),
        F.to_json(
            F.struct(F.struct(*key_columns).alias("key"), value.alias("value")),
            EXACT_JSON_TIME,
        ).alias("value"),
    )


@dataclass(frozen=True)
class FindingsTopic:
    """Publishes and reads findings on the topic `name`, using the `topics` backend."""

    topics: Topics
    name: str

    def send(self, messages: Iterable[DataFrame], batch_id: int) -> None:
        """Union DataFrames from `build_messages` and publish them as one batch."""
        metadata_columns = {
            "topic": F.lit(self.name),
            "source_seq": F.lit(None).cast("bigint"),
        }
        self.topics.send(
            reduce(DataFrame.unionByName, messages).withColumns(metadata_columns),
            batch_id,
        )

    def read(self, value_schema: str) -> DataFrame:
        """Deserialize all published messages into `kind`, `id` and the fields of `value_schema`."""
        schema = f"key struct<kind string, id bigint>, value struct<{value_schema}>"
        decoded_df = self.topics.read(self.name).select(
            F.inline(F.array(F.from_json("value", schema, EXACT_JSON_TIME)))
        )
        return decoded_df.select("key.*", "value.*")
