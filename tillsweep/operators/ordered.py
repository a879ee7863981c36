"""Skew-tolerant window functions for ordered groups that are too large for one task.

A plain window sends all rows of a key to one task, and one cloned card can account for a third of
the table. `OrderedGroups` samples the rows and splits each skewed group into slices of consecutive
rows. Windows run per slice; a small table with one summary per slice then supplies cross-slice
state, such as the last row of the previous slice. The results are exact regardless of where the
boundaries fall. The input is scanned at most three times: for the sample, for the skewed groups,
which are materialized, and for the remaining groups.
"""

import math
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from tillsweep.sources.scratch import materialize

# Below this size, slicing overhead outweighs the added parallelism. Overridable per session.
MIN_SLICE_SETTING = "spark.tillsweep.minSliceRows"
MIN_SLICE_ROWS = 4096

MAX_SLICES = 1 << 15
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 32
_SAMPLE_HEAD_ROWS = 2048
_SAMPLES_PER_TASK = 1 << 20
_COUNTED_PER_SLICE = 256
_KEY_COUNTERS = 512
_TIME_OPTION = "timestampNTZFormat"
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, decomposed so that it can be evaluated across slices."""

    # Evaluates the function within the row's own slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates one slice, given the rows' sort key.
    summary: Callable[[Column], Column]
    # Derives a slice's carry-over value from the slice summaries of its group.
    inherited: Callable[[Column, WindowSpec], Column]
    # Combines the within-slice value with the carry-over value.
    merge: Callable[[Column, Column], Column]


def row_position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return replace(
        running_sum(lit(1)),
        within=lambda window: row_number().over(window).cast("long"),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure that sums a non-null value up to and including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            _cumulative_window(window, Window.currentRow)
        ),
        summary=lambda _: F.sum(value),
        inherited=lambda sums, window: F.sum(sums).over(_cumulative_window(window, -1)),
        merge=_add_offset,
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure that sums a non-null value over the whole group."""
    end = Window.unboundedFollowing
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_window(window, end)),
        summary=lambda _: F.sum(value),
        inherited=lambda sums, window: F.sum(sums).over(_cumulative_window(window, end))
        - sums,
        merge=_add_offset,
    )


def lag_struct(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's columns as a struct; null for a group's first row."""
    return _adjacent_row_measure(F.struct(*columns), lag, max_by)


def lead_struct(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's columns as a struct; null for a group's last row."""
    return _adjacent_row_measure(F.struct(*columns), lead, min_by)


def last_non_null_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value among all preceding rows."""
    return WindowMeasure(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        inherited=lambda values, window: last(values, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        merge=coalesce,
    )


class NullsLast(str):
    """A column name that sorts with NULLS LAST."""


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped and sorted for window functions. Chained steps share one shuffle and sort."""

    _whole: DataFrame
    # Rows of the skewed groups, tagged with `_slice`; None if no group was split.
    _sliced: DataFrame | None
    _keys: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        spread_like: DataFrame | None = None,
    ) -> Self:
        """Group by `keys` (empty for a single group) and sort ascending by `order_by`.

        Rows that tie on `order_by` share a slice, so it should end in a unique tiebreaker. If `df`
        is expensive to compute, pass a cheaper DataFrame with a similar key distribution as
        `spread_like` to be sampled instead; `df` is then computed only once.
        """
        boundaries = _SliceBoundaries.choose(
            df if spread_like is None else spread_like, keys, order_by
        )
        if not boundaries:
            return cls(df, None, keys, order_by)
        if keys and spread_like is not None:
            df = materialize(df)
        sliced_df = materialize(boundaries.assign(df.where(boundaries.is_cut)))
        return cls(df.where(~boundaries.is_cut), sliced_df, keys, order_by)

    @property
    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._whole
        return self._whole.unionByName(self._sliced.drop("_slice"))

    def where(self, condition: Column) -> Self:
        return self._map(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        return self._map(lambda df: df.withColumns(columns))

    def measure(self, **measures: WindowMeasure) -> Self:
        """Add one column per measure."""

        def apply_measures(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
            window = _window_spec(partition_by, self._order)
            return df.withColumns(
                {name: m.within(window) for name, m in measures.items()}
            )

        result = replace(self, _whole=apply_measures(self._whole, self._keys))
        if self._sliced is None:
            return result
        slice_keys = [*self._keys, "_slice"]
        # Safe to broadcast: at most two rows per boundary, and the number of boundaries is capped.
        inherited_df = broadcast(self._inherited(measures))
        join_condition = [
            col(name).eqNullSafe(col(f"_of.{name}")) for name in slice_keys
        ]
        merged_cols = {
            name: m.merge(col(name), col(f"_inherited.{name}"))
            for name, m in measures.items()
        }
        sliced_df = apply_measures(self._sliced, slice_keys).join(
            inherited_df, join_condition, "left"
        )
        return replace(
            result, _sliced=sliced_df.withColumns(merged_cols).drop("_of", "_inherited")
        )

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        sliced_df = None if self._sliced is None else transform(self._sliced)
        return replace(self, _whole=transform(self._whole), _sliced=sliced_df)

    def _inherited(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute each slice's carry-over values from the other slices of its group."""
        sort_key = expr(_sort_key_sql(self._order))
        summaries_df = self._sliced.groupBy(*self._keys, "_slice").agg(
            *(m.summary(sort_key).alias(name) for name, m in measures.items())
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        inherited = (
            m.inherited(col(name), window).alias(name) for name, m in measures.items()
        )
        return summaries_df.select(
            F.struct(*self._keys, "_slice").alias("_of"),
            F.struct(*inherited).alias("_inherited"),
        )


@dataclass(frozen=True)
class _SamplingStats:
    """Metrics observed during sampling, without an extra Spark job."""

    sampled: int
    row_count: float | None
    heaviest: float | None
    # Serialized count-min sketch of the keys of 1 in `stride` rows. Its only counter row is last.
    key_sketch: bytes
    stride: float

    @staticmethod
    def metric(keys: Sequence[str], stride: float) -> Column:
        weight_aggs = (
            f"{name}(IF(_drawn, _weight, NULL))" for name in ("count", "sum", "max")
        )
        sampled_hash = f"IF(_counted, {_key_hash_sql(keys)}, NULL)"
        sketch = f"count_min_sketch({sampled_hash}, {2 / _KEY_COUNTERS}D, 0.5D, 0)"
        return expr(f"struct({', '.join(weight_aggs)}, {sketch}, {stride}D) AS census")

    def largest_group(self) -> float:
        """Estimate the size of the largest group. Hash collisions bias the estimate upward."""
        counters = struct.unpack(
            f">{_KEY_COUNTERS}q", self.key_sketch[-8 * _KEY_COUNTERS :]
        )
        return max(counters) * self.stride


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted (key, order) split points at which a new slice begins.

    They are embedded in the plan as a literal, so slicing is deterministic across task retries.
    """

    points: Column
    count: int
    # The row's own (key, order) struct, and whether its group contains a boundary.
    point: Column
    is_cut: Column

    @classmethod
    def choose(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self | None:
        """Choose boundaries so that each slice is a fraction of an average shuffle partition."""
        # Each task keeps its first rows and samples the rest at a decreasing rate, so no up-front
        # count is needed. Caching is enough: if part of the sample is lost, a resample is as valid.
        row_index = f"monotonically_increasing_id() % {1 << 33}"
        weight = f"greatest({row_index} / {_SAMPLE_HEAD_ROWS}, 1D) AS _weight"
        min_slice_rows = int(
            df.sparkSession.conf.get(MIN_SLICE_SETTING, str(MIN_SLICE_ROWS))
        )
        stride = max(min_slice_rows / _COUNTED_PER_SLICE, 1)
        observation = Observation()
        sample_flags = (
            "rand(0) * _weight < 1 AS _drawn",
            f"rand({1 << 33}) * {stride}D < 1 AS _counted",
        )
        sample_df = (
            df.selectExpr(
                *(f"`{name}`" for name in (*keys, *order_by)), weight, *sample_flags
            )
            .where("_drawn OR _counted")
            .observe(observation, _SamplingStats.metric(keys, stride))
            .where("_drawn")
            .cache()
        )
        try:
            sample_df.write.save(format="noop", mode="append")
            return cls._among(
                sample_df,
                _SamplingStats(*observation.get["census"]),
                min_slice_rows,
                keys,
                order_by,
            )
        finally:
            sample_df.unpersist()

    @classmethod
    def _among(
        cls,
        sample_df: DataFrame,
        stats: _SamplingStats,
        min_slice_rows: int,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> Self | None:
        """Select boundaries from a sample in which each row represents `_weight` input rows.

        The sample is scanned only if a group may need splitting.
        """
        if not stats.sampled:
            return None
        n_partitions = int(
            sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_slices = min(n_partitions * _SLICES_PER_PARTITION, MAX_SLICES)
        slice_rows = max(stats.row_count / n_slices, min_slice_rows, 2 * stats.heaviest)
        if stats.largest_group() < slice_rows:
            return None
        # Now that the input size is known, downsample to a fixed number of rows per slice.
        min_weight = slice_rows / _SAMPLES_PER_SLICE
        weight = f"greatest(_weight, {min_weight}D)"
        sort_key = _sort_key_sql([*keys, *order_by])
        key_hash = _key_hash_sql(keys)
        running_weight = f"sum({weight}) OVER ({_window_sql(keys, order_by)} ROWS UNBOUNDED PRECEDING)"
        is_boundary = f"{running_weight} % {slice_rows}D < {weight}"
        boundaries_df = (
            sample_df.coalesce(math.ceil(stats.sampled / _SAMPLES_PER_TASK))
            .where(f"rand({1 << 32}) * {min_weight}D < _weight")
            .selectExpr(
                f"IF({is_boundary}, struct({sort_key} point, {key_hash} hash), NULL) cut"
            )
        )
        ((count, points_json, hashes),) = boundaries_df.selectExpr(
            "size(collect_set(cut))",
            f"to_json(collect_set(cut).point, map({_TIME_OPTION!r}, {_TIME_FORMAT!r}))",
            "collect_set(cut.hash)",
        ).collect()
        if not count:
            return None
        points_schema = ArrayType(
            boundaries_df.schema["cut"].dataType["point"].dataType
        )
        points = from_json(
            lit(points_json), points_schema, {_TIME_OPTION: _TIME_FORMAT}
        )
        is_skewed = expr(f"{key_hash} IN ({', '.join(map(str, hashes))})")
        return cls(sort_array(points), count, expr(sort_key), is_skewed)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before the row.

        This is a binary search with one projection per step. Never filter on `_slice`: predicate
        pushdown would inline the steps into each other, doubling the expression size at each step.
        """
        slice_id = col("_slice")
        df = df.withColumns({"_slice": lit(0), "_point": self.point})
        for bit in reversed(range(self.count.bit_length())):
            step = 1 << bit
            is_at_or_after = col("_point") >= get(self.points, slice_id + (step - 1))
            df = df.withColumn(
                "_slice", slice_id + when(is_at_or_after, step).otherwise(0)
            )
        return df.drop("_point")


def _window_spec(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    sort_cols = (
        asc_nulls_last(name) if isinstance(name, NullsLast) else name
        for name in order_by
    )
    return Window.partitionBy(*keys).orderBy(*sort_cols)


def _window_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    sort_cols = (
        f"`{name}`" + " NULLS LAST" * isinstance(name, NullsLast) for name in order_by
    )
    return f"PARTITION BY {_column_list_sql(keys) or 0} ORDER BY {', '.join(sort_cols)}"


def _sort_key_sql(order_by: Sequence[str]) -> str:
    """Build the SQL for a struct whose ordering matches the row sort order."""
    fields = []
    for name in order_by:
        if isinstance(name, NullsLast):
            fields.append(f"`{name}` IS NULL AS `{name}_is_null`")
        fields.append(f"`{name}`")
    return f"struct({', '.join(fields)})"


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({_column_list_sql(keys) or 0})"


def _column_list_sql(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _cumulative_window(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _add_offset(within: Column, inherited: Column) -> Column:
    return within + coalesce(inherited, lit(0))


def _adjacent_row_measure(
    row: Column, offset_fn: Callable, edge_agg_fn: Callable
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: offset_fn(row).over(window),
        summary=lambda sort_key: edge_agg_fn(row, sort_key),
        inherited=lambda edge_rows, window: offset_fn(edge_rows).over(window),
        merge=coalesce,
    )
