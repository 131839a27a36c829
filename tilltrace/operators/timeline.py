"""Skew-aware ordered window functions that spread hot keys across tasks.

A window partitioned by user sorts all rows of a shared account in a single task. A `Timeline` splits such
skewed keys into contiguous slices and evaluates the window per slice. Values needed from other slices
come from a table with one pre-aggregated row per slice. Rows with skewed keys are separated once and
materialized between steps to avoid recomputation. Other keys are not split and use a regular window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tilltrace.functions.columns import as_column
from tilltrace.operators.slices import plan_skew_slices
from tilltrace.runtime.scratch import materialize

# Order by event time with arrival order as the tiebreaker, since a request's records often share a timestamp.
EVENT_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("seq",)

_SLICE = "_slice"
_GROUP = "_group"


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class WindowMeasure(ABC):
    """A window function over `value` that can be computed by combining per-slice results."""

    def __init__(self, value: Column | str) -> None:
        self.value = as_column(value)

    @abstractmethod
    def over_rows(self, name: str, window: WindowSpec) -> Column:
        """Evaluate the window function on column `name` within a single slice."""

    @abstractmethod
    def summary(self, name: str, sort_key: Column) -> Column:
        """Return the partial aggregate that summarises one slice."""

    def over_slices(self, name: str, window: WindowSpec) -> Column:
        """Compute the cross-slice result from a key's partial aggregates."""
        return self.over_rows(name, window)

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        """Combine the in-slice and cross-slice results, either of which can be null."""
        return F.coalesce(in_slice, cross_slice)


class Previous(WindowMeasure):
    """The last non-null value before the current row."""

    def over_rows(self, name: str, window: WindowSpec) -> Column:
        return F.last(name, ignorenulls=True).over(_preceding_frame(window))

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))


class Following(WindowMeasure):
    """The first non-null value after the current row."""

    def over_rows(self, name: str, window: WindowSpec) -> Column:
        # Use `lead`: `first` over all following rows gives the same result but takes quadratic time.
        return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), sort_key))


class MinBefore(WindowMeasure):
    """The minimum value before the current row."""

    def over_rows(self, name: str, window: WindowSpec) -> Column:
        return F.min(name).over(_preceding_frame(window))

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.min(name)

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        return F.least(in_slice, cross_slice)


class MaxBefore(WindowMeasure):
    """The maximum value before the current row."""

    def over_rows(self, name: str, window: WindowSpec) -> Column:
        return F.max(name).over(_preceding_frame(window))

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.max(name)

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        return F.greatest(in_slice, cross_slice)


class PartitionMax(MaxBefore):
    """The maximum value over all rows with the same key."""

    def over_rows(self, name: str, window: WindowSpec) -> Column:
        return F.max(name).over(_unbounded_frame(window))


class _Sum(WindowMeasure):
    """Base class for integer sums, treating true as 1 and null as 0."""

    def __init__(self, value: Column | str) -> None:
        super().__init__(value)
        self.value = F.coalesce(self.value.cast("bigint"), F.lit(0))

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.sum(name)


class RunningSum(_Sum):
    """The cumulative sum up to and including the current row."""

    def over_rows(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def over_slices(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(_preceding_frame(window))

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        return in_slice + F.coalesce(cross_slice, F.lit(0))


class PartitionSum(_Sum):
    """The sum over all rows with the same key."""

    def over_rows(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(_unbounded_frame(window))

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        return F.coalesce(cross_slice, in_slice)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within each key. Build one with `Timeline.of`.

    `frame` holds the rows with non-skewed keys, and `sliced` holds those with skewed keys, if any.

    >>> Timeline.of(records, ["user_id"]).add(previous_action=Previous("action")).rows
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = EVENT_ORDER,
        *,
        shaped_like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline of `df` partitioned by `keys`. Rows with different values must not tie on `order`.

        Skew detection scans the key and order columns up to twice. If `df` is expensive to compute,
        materialize it or pass a cheaper DataFrame with a similar key distribution as `shaped_like`.
        """
        slice_plan = plan_skew_slices(
            df if shaped_like is None else shaped_like, keys, order
        )
        if slice_plan is None:
            return cls(df, keys, order)
        is_skewed, slice_index = slice_plan
        return cls(
            df.filter(~is_skewed),
            keys,
            order,
            df.filter(is_skewed).withColumn(_SLICE, slice_index),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with every column added so far."""
        return (
            self.frame.unionByName(self.sliced.drop(_SLICE))
            if self.is_sliced
            else self.frame
        )

    @property
    def is_sliced(self) -> bool:
        """Whether any key was split into slices."""
        return self.sliced is not None

    def by_slice(self) -> GroupedData:
        """Group rows by key and slice, so each group is a contiguous range small enough for one task."""
        if not self.is_sliced:
            return self.frame.groupBy(*self.keys)
        return self.frame.unionByName(self.sliced, allowMissingColumns=True).groupBy(
            *self.keys, _SLICE
        )

    def add(self, *within: str, **measures: WindowMeasure) -> Timeline:
        """Add one column per measure, partitioning by the timeline's keys and the `within` columns."""
        partition_cols = [*self.keys, *within]
        values = {name: measure.value for name, measure in measures.items()}
        frame = self.frame.withColumns(values).withColumns(
            self._over_rows(partition_cols, measures)
        )
        if not self.is_sliced:
            return replace(self, frame=frame)

        # Wrap the keys in a struct to make the join null-safe.
        join_key = F.struct(*partition_cols) if partition_cols else F.lit(0)
        sliced_df = materialize(
            self.sliced.withColumns(values).withColumn(_GROUP, join_key)
        )
        in_slice = self._over_rows([_SLICE, _GROUP], measures)
        aliases = {name: f"_outside_{name}" for name in measures}
        cross_slice_df = self._slice_context(sliced_df, measures).withColumnsRenamed(
            aliases
        )
        results = {
            name: measures[name].combine(in_slice[name], F.col(aliases[name]))
            for name in measures
        }
        joined_df = sliced_df.join(cross_slice_df, [_SLICE, _GROUP]).withColumns(
            results
        )
        return replace(
            self, frame=frame, sliced=joined_df.drop(_GROUP, *aliases.values())
        )

    def _over_rows(
        self, partition_cols: Sequence[str], measures: Mapping[str, WindowMeasure]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return {
            name: measure.over_rows(name, window) for name, measure in measures.items()
        }

    def _slice_context(
        self, sliced_df: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """Return one row per slice and group with the cross-slice result of each measure."""
        sort_key = F.struct(*self.order)
        slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        return (
            sliced_df.groupBy(_SLICE, _GROUP)
            .agg(
                *(
                    measure.summary(name, sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
            .withColumns(
                {
                    name: measure.over_slices(name, slice_window)
                    for name, measure in measures.items()
                }
            )
        )


def concat_in_order(text: Column | str, order: Sequence[str], separator: str) -> Column:
    """Return an aggregate that concatenates a group's non-null strings in `order`, or is null if there are none.

    This collects the whole group in memory. Apply it to `Timeline.by_slice` first, then to the partial results.
    """
    text = as_column(text)
    entries = F.collect_list(
        F.when(text.isNotNull(), F.struct(*order, text.alias("text")))
    )
    return F.when(
        F.count(text) > 0, F.array_join(F.sort_array(entries)["text"], separator)
    )


def flag_funnel_stages(timeline: Timeline, stages: Mapping[str, Column]) -> DataFrame:
    """Add a flag per funnel stage, true if the row meets its condition and earlier rows completed all prior stages."""
    flags: dict[str, Column] = {}
    previous_flag = None
    for name, condition in stages.items():
        if previous_flag is not None:
            timeline = timeline.add(**{name: Previous(F.when(previous_flag, True))})
            condition = condition & F.col(name).isNotNull()
        previous_flag = flags[name] = condition
    return timeline.rows.withColumns(flags)
