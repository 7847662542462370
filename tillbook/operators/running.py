"""Cumulative aggregates over sorted groups of any size, or over a whole table.

A plain window processes each group in one task. Here a hot group, or the whole table if there are no
keys, is range-partitioned into slices of consecutive rows. Each slice is windowed independently and
then combined with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.operators.skew import detect_hot_keys, join_null_safe
from tillbook.runtime import materialize

_SLICE = "_slice"
_WHOLE_GROUP = -1


@dataclass(frozen=True)
class SortedGroups:
    """Rows ordered within each group. Chain methods to add columns, then read the result from ``rows``."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._rows.drop(_SLICE)

    def running_sum(self, **values: Column) -> Self:
        """Add the cumulative sum of each value within the group, including the current row."""
        return self._scan(
            values, F.sum, lambda offset, local_sum: zero_if_null(offset) + local_sum, 0
        )

    def running_max(self, **values: Column) -> Self:
        """Add the cumulative maximum of each value within the group, including the current row."""
        return self._scan(values, F.max, F.greatest, 0)

    def max_before(self, **values: Column) -> Self:
        """Add the maximum of each value over preceding rows. For the sort key, this is equivalent to ``lag``."""
        return self._scan(values, F.max, F.greatest, -1)

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.running_sum(**{name: F.lit(1)})

    def _scan(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> Self:
        is_sliced = _SLICE in self._rows.columns
        partition_cols = [*self._keys, _SLICE] if is_sliced else self._keys
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        local_aggs = {
            name: aggregate(value).over(running_window)
            for name, value in values.items()
        }
        if not is_sliced:
            return replace(self, _rows=self._rows.withColumns(local_aggs))

        prefix_window = (
            Window.partitionBy(*self._keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = {name: f"_before_{name}" for name in values}
        # At most one row per shuffle partition plus one per hot key, so safe to broadcast.
        prefix_aggs = (
            self._rows.filter(F.col(_SLICE) != _WHOLE_GROUP)
            .groupBy(*partition_cols)
            .agg(
                *(
                    aggregate(value).alias(prefix_cols[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    name: aggregate(name).over(prefix_window)
                    for name in prefix_cols.values()
                }
            )
        )
        joined = join_null_safe(
            self._rows.withColumns(local_aggs),
            F.broadcast(prefix_aggs),
            partition_cols,
            "left",
        )
        combined = {
            name: combine(F.col(prefix_cols[name]), F.col(name)) for name in values
        }
        return replace(
            self, _rows=joined.withColumns(combined).drop(*prefix_cols.values())
        )


def sort_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keyed_like: DataFrame | None = None,
) -> SortedGroups:
    """Sort the rows of each group. ``order_by`` must be unique within a group.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``keyed_like``.
    """
    is_hot = detect_hot_keys(keyed_like or df, keys)
    if is_hot is not None:
        non_hot_df = df.filter(~is_hot).withColumn(_SLICE, F.lit(_WHOLE_GROUP))
        df = non_hot_df.unionByName(_slice(df.filter(is_hot), [*keys, *order_by]))
    return SortedGroups(df, keys, order_by)


def sort_globally(df: DataFrame, order_by: Sequence[Column | str]) -> SortedGroups:
    """Sort a whole table as one group. ``order_by`` must be unique across all rows."""
    return SortedGroups(_slice(df, order_by), (), order_by)


def _slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range bounds are resampled each time a plan runs, so materialize to keep slice assignments stable.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(_SLICE, F.spark_partition_id())
    )
