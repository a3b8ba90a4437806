"""Row numbers, running totals and previous values in groups too large for one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.operators.ranking import first_per_key
from tallydesk.session import ROWS_PER_SLICE

_SLICE_COL = "_slice"
_CARRY_COL = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-resistant window functions over sorted groups. Nulls sort last; a `-` prefix (`-votes`) sorts descending.

    A plain window sends a whole state or poll to one task. This class splits each group into contiguous
    slices of bounded size, runs the window within each slice, and joins in the carry-over from earlier slices
    using a one-row-per-slice summary. Group columns must be non-null, and sort keys unique within a group.
    """

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    is_split: bool = True

    @classmethod
    def by_range(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        is_pinned: bool = False,
    ) -> Self:
        """Slice by range partitioning on sampled boundaries, which works for any sort order.

        The input is read several times, so it is checkpointed first. Set `is_pinned` to skip this if it
        already derives from a checkpoint.
        """
        df = df if is_pinned else checkpoint_to_storage(df)
        n_slices = math.ceil(df.count() / ROWS_PER_SLICE.of(df.sparkSession))
        if n_slices <= 1:
            return cls(
                df.withColumn(_SLICE_COL, F.lit(0)),
                group_cols,
                order_by,
                is_split=False,
            )
        partitioned = df.repartitionByRange(
            n_slices, *group_cols, *_build_sort_columns(order_by)
        )
        # Checkpoint again because recomputation could sample different range boundaries.
        return cls(
            checkpoint_to_storage(
                partitioned.withColumn(_SLICE_COL, F.spark_partition_id())
            ),
            group_cols,
            order_by,
        )

    @classmethod
    def by_sequence(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        sequence_col: str,
    ) -> Self:
        """Slice without sampling. The sort order must be ascending and include `sequence_col`, e.g. a line number."""
        return cls(
            df.withColumn(
                _SLICE_COL, sequence_slice_key(df.sparkSession, order_by, sequence_col)
            ),
            group_cols,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COL)

    def with_column(self, name: str, value: Column) -> Self:
        return replace(self, sliced=self.sliced.withColumn(name, value))

    def with_row_number(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.with_running_total(name, F.lit(1))

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the cumulative sum of `value` within each group, including the current row. `value` must be non-null."""
        running_total = F.sum(value).over(self._in_slice(last_row=Window.currentRow))
        if not self.is_split:
            return self.with_column(name, running_total)
        slice_totals = self.sliced.groupBy(*self._slice_key).agg(
            F.sum(value).alias(_CARRY_COL)
        )
        offsets = slice_totals.withColumn(
            _CARRY_COL, F.sum(_CARRY_COL).over(self._earlier_slices())
        )
        return self.with_column(name, running_total)._carry_in(
            offsets, name, F.col(name) + F.zeroifnull(_CARRY_COL)
        )

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the last non-null `value` preceding each row in its group."""
        previous_in_slice = F.last(value, ignorenulls=True).over(
            self._in_slice(last_row=-1)
        )
        if not self.is_split:
            return self.with_column(name, previous_in_slice)
        non_null_rows = self.sliced.withColumn(_CARRY_COL, value).filter(
            F.col(_CARRY_COL).isNotNull()
        )
        last_per_slice = first_per_key(
            non_null_rows,
            self._slice_key,
            _build_sort_columns(self.order, backwards=True),
        )
        slices = (
            self.sliced.select(*self._slice_key)
            .distinct()
            .join(last_per_slice, self._slice_key, "left")
        )
        last_before_slice = F.last(_CARRY_COL, ignorenulls=True).over(
            self._earlier_slices()
        )
        carry_values = slices.select(
            *self._slice_key, last_before_slice.alias(_CARRY_COL)
        )
        return self.with_column(name, previous_in_slice)._carry_in(
            carry_values, name, F.coalesce(name, _CARRY_COL)
        )

    def with_group_size(self, name: str) -> Self:
        """Add the number of rows in each row's group."""
        if not self.is_split:
            return self.with_column(
                name, F.count("*").over(Window.partitionBy(*self._slice_key))
            )
        slice_sizes = self.sliced.groupBy(*self._slice_key).agg(
            F.count("*").alias(_CARRY_COL)
        )
        group_sizes = slice_sizes.withColumn(
            _CARRY_COL, F.sum(_CARRY_COL).over(Window.partitionBy(*self.group))
        )
        return self._carry_in(group_sizes, name, F.col(_CARRY_COL))

    def per_slice(self, *columns: str) -> GroupedData:
        """Group by slice and the given columns. This needs no extra shuffle after a window."""
        return self.sliced.groupBy(*self._slice_key, *columns)

    @property
    def _slice_key(self) -> list[str]:
        return [*self.group, _SLICE_COL]

    def _in_slice(self, last_row: int) -> WindowSpec:
        window = Window.partitionBy(*self._slice_key).orderBy(
            *_build_sort_columns(self.order)
        )
        return window.rowsBetween(Window.unboundedPreceding, last_row)

    def _earlier_slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.group)
            .orderBy(_SLICE_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _carry_in(self, carry_values: DataFrame, name: str, value: Column) -> Self:
        joined = self.sliced.join(carry_values, self._slice_key)
        return replace(self, sliced=joined.withColumn(name, value).drop(_CARRY_COL))


def sequence_slice_key(
    spark: SparkSession, order_by: Sequence[str], sequence_col: str
) -> Column:
    """Build an order-preserving slice key that buckets `sequence_col` into fixed-size ranges."""
    prefix_fields = "".join(
        f"isnull({name}), {name}, " for name in order_by[: order_by.index(sequence_col)]
    )
    return F.expr(
        f"struct({prefix_fields}{sequence_col} div {ROWS_PER_SLICE.of(spark)} AS block)"
    )


def _build_sort_columns(
    order_by: Sequence[str], backwards: bool = False
) -> list[Column]:
    default_sort, inverted_sort = (
        (F.desc_nulls_first, F.asc_nulls_first)
        if backwards
        else (F.asc_nulls_last, F.desc_nulls_last)
    )
    return [
        inverted_sort(name[1:]) if name.startswith("-") else default_sort(name)
        for name in order_by
    ]


def as_of(
    query_times: DataFrame, query_time_col: str, events: DataFrame, event_time_col: str
) -> DataFrame:
    """As-of join each distinct query time to the latest event time at or before it, or null if there is none.

    Both inputs are unioned into one sorted timeline to avoid comparing every query time with every event.
    """
    timeline = (
        events.select(
            F.col(event_time_col).alias(query_time_col),
            F.lit(False).alias("_is_moment"),
        )
        .unionByName(
            query_times.select(query_time_col, F.lit(True).alias("_is_moment"))
        )
        .distinct()
    )
    ordered = OrderedGroups.by_range(timeline, [], [query_time_col, "_is_moment"])
    matched = ordered.with_previous(
        event_time_col, F.when(~F.col("_is_moment"), F.col(query_time_col))
    ).rows
    return matched.filter("_is_moment").select(query_time_col, event_time_col)
