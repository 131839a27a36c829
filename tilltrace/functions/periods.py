"""Time intervals covered by a batch, used as a data-skipping filter when scanning a table's history."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.times import EPOCH, as_utc, floor_time, to_micros

# Above this limit the closest intervals are merged, which may scan extra rows but never misses any.
MAX_INTERVALS = 24


@dataclass(frozen=True)
class IntervalSet:
    """Sorted, disjoint intervals, stored in `stretches` as inclusive (start, end) epoch microseconds."""

    stretches: tuple[tuple[int, int], ...]

    @classmethod
    def around(cls, df: DataFrame, ts_col: str, grain: timedelta) -> IntervalSet:
        """Build a set covering every time bucket of width `grain` that contains a `ts_col` value.

        The number of buckets collected is bounded by the time range, not the row count.
        """
        bucket_starts = df.agg(
            F.collect_set(F.unix_micros(floor_time(ts_col, grain)))
        ).first()[0]
        return cls.covering(
            (start, start + to_micros(grain) - 1) for start in bucket_starts
        )

    @classmethod
    def covering(cls, intervals: Iterable[tuple[int, int]]) -> IntervalSet:
        """Merge `intervals` into at most `MAX_INTERVALS` intervals that cover them all."""
        merged: list[tuple[int, int]] = []
        for start, end in sorted(intervals):
            if merged and start <= merged[-1][1] + 1:
                start, previous_end = merged.pop()
                end = max(end, previous_end)
            merged.append((start, end))
        widest_gaps = sorted(
            range(1, len(merged)),
            key=lambda index: merged[index - 1][1] - merged[index][0],
        )
        split_indices = sorted({0, *widest_gaps[: MAX_INTERVALS - 1], len(merged)})
        return cls(
            tuple(
                (merged[lo][0], merged[hi - 1][1]) for lo, hi in pairwise(split_indices)
            )
        )

    def including(self, start: datetime | None, end: datetime | None) -> IntervalSet:
        """Return a set that also covers `start` to `end`, or this set unchanged if either is None."""
        if start is None or end is None:
            return self
        return self.covering(
            [
                *self.stretches,
                (to_micros(as_utc(start) - EPOCH), to_micros(as_utc(end) - EPOCH)),
            ]
        )

    def widened(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> IntervalSet:
        """Return a set with each interval padded by `before` and `after`."""
        return self.covering(
            (start - to_micros(before), end + to_micros(after))
            for start, end in self.stretches
        )

    def hold(self, ts_col: str) -> Column:
        """Return a predicate that checks whether `ts_col` falls within any interval."""
        predicates = (
            F.col(ts_col).between(
                *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
            )
            for bounds in self.stretches
        )
        return reduce(or_, predicates, F.lit(False))
