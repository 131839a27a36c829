"""Canonical encoding of metric labels: non-empty labels, sorted by name and concatenated into one string.

Unlike a map, a string can be a join key and is cheap to hash, sort and shuffle. The delimiters are control
characters, so commas and equals signs in a value cannot cause two series to collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# _VALUE_PREFIX sorts before every other character, so sorting encoded entries sorts them by label name.
_NAME_PREFIX = "\x01"
_VALUE_PREFIX = "\x00"


def canonical_labels(labels: Column | str) -> Column:
    """Encode a map of labels as a canonical string."""

    def encode_entry(name: Column, value: Column) -> Column:
        return F.when(
            value != "",
            F.concat(F.lit(_NAME_PREFIX), name, F.lit(_VALUE_PREFIX), value),
        )

    return F.array_join(
        F.sort_array(F.map_values(F.transform_values(labels, encode_entry))), ""
    )


def scraped_label(name: str) -> Column:
    """Return a label's value from the raw `labels` map, or an empty string if it is missing."""
    return F.coalesce(F.col("labels")[name], F.lit(""))


def label(name: str) -> Column:
    """Return a label's value from the canonical `labels` string, or an empty string if it is missing."""
    suffix = F.substring_index("labels", f"{_NAME_PREFIX}{name}{_VALUE_PREFIX}", -1)
    return F.substring_index(suffix, _NAME_PREFIX, 1)


def _encode_label(name: str) -> Column:
    return F.concat(F.lit(f"{_NAME_PREFIX}{name}{_VALUE_PREFIX}"), label(name))


def select_labels(*names: str) -> Column:
    """Keep only the labels in `names`; return an empty string if no names are given."""
    return F.concat_ws(
        "",
        F.lit(""),
        *(F.when(label(name) != "", _encode_label(name)) for name in sorted(names)),
    )


def drop_labels(*names: str) -> Column:
    """Remove the labels in `names`."""
    remaining_labels = F.col("labels")
    for name in names:
        remaining_labels = F.replace(remaining_labels, _encode_label(name))
    return remaining_labels


def series_name() -> Column:
    """Format the labels as comma-separated `name=value` pairs."""
    entries = F.replace(F.substr("labels", F.lit(2)), F.lit(_NAME_PREFIX), F.lit(","))
    return F.replace(entries, F.lit(_VALUE_PREFIX), F.lit("=")).alias("series")
