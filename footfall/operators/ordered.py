"""Skew-tolerant ordered window operations.

A window partitioned by visitor sorts all of a visitor's rows in one task, and a shared cookie can
account for a third of the export. These operators split each group into ordered slices, process the
slices in parallel, and propagate only a small per-slice aggregate to the rest of the group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

_HELPER_COLUMNS = ("_slice", "_carried")


@dataclass(frozen=True)
class SlicedWindow:
    """The window `partitionBy(keys).orderBy(order)`, evaluated slice by slice.

    `order` is ascending and `slice_by` must be non-decreasing in it, e.g. the hour of a timestamp.
    Keys must not be null. The input is read twice, so it should be shuffled or materialized.
    """

    keys: Sequence[str]
    slice_by: Column
    order: Sequence[Column | str]

    def running_totals(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add the per-group cumulative sum of each non-null amount, including the current row."""
        sliced_df = self._sliced(df)
        slice_totals_df = sliced_df.groupBy(*self._slice_keys).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        prior_window = self._across_slices.rowsBetween(Window.unboundedPreceding, -1)
        prior_totals = struct(
            *(F.sum(name).over(prior_window).alias(name) for name in amounts)
        )
        carryover = when(row_number().over(self._across_slices) > 1, prior_totals)
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: coalesce(col("_carried")[name], lit(0))
            + F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        }
        return (
            self._with_carried(sliced_df, slice_totals_df, carryover)
            .withColumns(totals)
            .drop(*_HELPER_COLUMNS)
        )

    def next_value(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add `output_col` with the next non-null value of `column` in the group, if any."""
        sliced_df = self._sliced(df)
        sort_key = when(col(column).isNotNull(), struct(*self.order))
        first_values_df = sliced_df.groupBy(*self._slice_keys).agg(
            min_by(column, sort_key).alias(column)
        )
        lead = expr(f"lead(`{column}`) IGNORE NULLS")
        carryover = lead.over(self._across_slices)
        next_non_null = coalesce(lead.over(self._within_slice), "_carried")
        joined_df = self._with_carried(sliced_df, first_values_df, carryover)
        return joined_df.withColumn(output_col, next_non_null).drop(*_HELPER_COLUMNS)

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, "_slice"]

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice` as non-nullable, avoiding a null filter so both reads can share a shuffle."""
        return df.withColumn("_slice", coalesce(self.slice_by, lit(0)))

    def _with_carried(
        self, sliced_df: DataFrame, summaries_df: DataFrame, carryover: Column
    ) -> DataFrame:
        """Left join each slice's carryover value. Most groups have one slice and no carryover."""
        carryover_df = summaries_df.select(
            *self._slice_keys, carryover.alias("_carried")
        )
        return sliced_df.join(
            carryover_df.filter(col("_carried").isNotNull()), self._slice_keys, "left"
        )
