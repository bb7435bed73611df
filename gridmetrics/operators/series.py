"""Skew-safe ordered window calculations per key.

``Window.partitionBy(key)`` sends all rows of a key to one task, and a bulk-supply meter can account
for a large share of a table. :class:`OrderedSeries` splits skewed keys into consecutive slices, runs
the window per slice, and corrects the results across slice boundaries using one summary row per
slice. Slices follow the full sort order, so rows that share a timestamp are split as well. Other
keys are not split; if no key is skewed, the optimizer reduces the plan to a plain window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridmetrics.functions.numeric import as_column, merge_moments, moments
from gridmetrics.operators.skew import CUTS_COLUMN, estimate_count, find_skewed_keys
from gridmetrics.session import repartition_by_row_count

_SLICE_COLUMN = "_slice"


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def _with_pooled_moments(
    df: DataFrame, name: str, partials: Column, frame: WindowSpec
) -> DataFrame:
    """Add the pooled moments of ``partials`` over a frame that starts at its partition's first row.

    Means are shifted by the first non-null mean. Shifting by a value from the data avoids catastrophic cancellation.
    """
    count = F.sum(partials["count"]).over(frame)
    offset = partials["mean"] - F.col("_origin")
    offset_sum = F.sum(partials["count"] * offset).over(frame)
    sum_squares = F.sum(partials["squares"] + partials["count"] * offset * offset).over(
        frame
    )
    mean_offset = F.try_divide(offset_sum, count)
    pooled = moments(
        _zero_if_null(count),
        F.col("_origin") + mean_offset,
        _zero_if_null(sum_squares - offset_sum * mean_offset),
    )
    origin = F.first(partials["mean"], ignorenulls=True).over(
        _frame_through_current_row(frame)
    )
    return df.withColumn("_origin", origin).withColumn(name, pooled).drop("_origin")


class OrderedSeries:
    """Window operations over a DataFrame partitioned by ``keys`` and sorted by ``order_by``.

    Key and sort columns must not be null, and the sort order must be unique within a key. ``df``
    is read more than once, so materialize it first if it is expensive or non-deterministic.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._rows = df
        self._keys = list(keys)
        self._order = list(order_by)
        self._large = find_skewed_keys(df, keys, order_by)
        self._each_slice = Window.partitionBy(*keys, _SLICE_COLUMN)
        self._in_slice = self._each_slice.orderBy(*order_by)
        self._across_slices = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``previous_<column>``: the lag of each column, null in a key's first row."""
        return self._with_neighbour(columns, ahead=False).drop(_SLICE_COLUMN)

    def with_next(self, *columns: str) -> DataFrame:
        """Add ``next_<column>``: the lead of each column, null in a key's last row."""
        return self._with_neighbour(columns, ahead=True).drop(_SLICE_COLUMN)

    def with_sums(
        self,
        *,
        before: Mapping[str, Column] | None = None,
        so_far: Mapping[str, Column] | None = None,
        onward: Mapping[str, Column] | None = None,
        overall: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add named window sums per key. Empty sums are 0.

        ``before`` covers the preceding rows, ``so_far`` the preceding and current rows, ``onward``
        the current and following rows, and ``overall`` all rows of the key.
        """
        reverse_window = self._each_slice.orderBy(*map(F.desc, self._order))
        preceding_slices = _frame_before_current_row(self._across_slices)
        following_slices = _frame_before_current_row(
            Window.partitionBy(*self._keys).orderBy(F.desc(_SLICE_COLUMN))
        )
        # For each kind of sum: its frame within the slice, and the other slices whose totals are added.
        sum_specs = [
            (before, _frame_before_current_row(self._in_slice), [preceding_slices]),
            (so_far, _frame_through_current_row(self._in_slice), [preceding_slices]),
            (onward, _frame_through_current_row(reverse_window), [following_slices]),
            (overall, self._each_slice, [preceding_slices, following_slices]),
        ]
        agg_exprs, local_sums, carry_columns = [], {}, {}
        for sums, frame, slice_frames in sum_specs:
            for name, value in (sums or {}).items():
                agg_exprs.append(F.sum(value).alias(name))
                local_sums[name] = F.sum(value).over(frame)
                carry_columns[f"_{name}"] = sum(
                    _zero_if_null(F.sum(name).over(slice_frame))
                    for slice_frame in slice_frames
                )

        slice_totals = (
            self._sliced(large_keys_only=True)
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(*agg_exprs)
        )
        return (
            self._join_carried(
                self._sliced().withColumns(local_sums), slice_totals, carry_columns
            )
            .withColumns(
                {
                    name: _zero_if_null(name) + _zero_if_null(f"_{name}")
                    for name in local_sums
                }
            )
            .drop(_SLICE_COLUMN, *carry_columns)
        )

    def with_moments(self, *, before: Column, onward: Column) -> DataFrame:
        """Pool nullable moments per key into ``before`` (preceding rows) and ``onward`` (current and following)."""
        names = ("before", "onward")
        reverse_frame = _frame_through_current_row(
            self._each_slice.orderBy(*map(F.desc, self._order))
        )
        following_slices = _frame_before_current_row(
            Window.partitionBy(*self._keys).orderBy(F.desc(_SLICE_COLUMN))
        )

        def pool_moments(df: DataFrame, *frames: WindowSpec) -> DataFrame:
            for name, frame in zip(names, frames, strict=True):
                df = _with_pooled_moments(df, name, F.col(name), frame)
            return df

        def merge_carried_moments(name: str) -> Column:
            local, carried = F.col(name), F.col(f"_{name}")
            return F.when(
                carried["count"] > 0, merge_moments(local, carried)
            ).otherwise(local)

        partials = {"before": before, "onward": onward}
        # The running moments with the highest count cover the whole slice.
        slice_moments = (
            pool_moments(
                self._sliced(large_keys_only=True).withColumns(partials),
                _frame_through_current_row(self._in_slice),
                reverse_frame,
            )
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(*(F.max(name).alias(name) for name in names))
        )
        cross_slice_moments = pool_moments(
            slice_moments,
            _frame_before_current_row(self._across_slices),
            following_slices,
        )
        local_moments = pool_moments(
            self._sliced().withColumns(partials),
            _frame_before_current_row(self._in_slice),
            reverse_frame,
        )
        carry_columns = {f"_{name}": F.col(name) for name in names}
        joined = self._join_carried(local_moments, cross_slice_moments, carry_columns)
        return joined.withColumns(
            {name: merge_carried_moments(name) for name in names}
        ).drop(_SLICE_COLUMN, *carry_columns)

    def with_balance(
        self, delta_column: str, opening_balances: DataFrame | None = None
    ) -> DataFrame:
        """Add ``balance``, a running total of ``delta_column`` that is floored at 0 after every row.

        ``opening_balances`` has the key columns and ``opening``, with at most one row per key; missing
        keys start at 0. The ``opening`` column is also included in every output row.

        The floor needs no recursion: the balance is the cumulative sum minus its running minimum, or
        the cumulative sum plus the opening balance if that minimum is not below ``-opening``.
        """

        def add_running_sum_and_min(df: DataFrame) -> DataFrame:
            frame = _frame_through_current_row(self._in_slice)
            return df.withColumn("_sum", F.sum(delta_column).over(frame)).withColumn(
                "_low", F.min("_sum").over(frame)
            )

        if opening_balances is None:
            opening_balances = self._rows.select(
                *self._keys, F.col(delta_column).alias("opening")
            ).limit(0)

        preceding_slices = _frame_before_current_row(self._across_slices)
        slice_summaries = (
            add_running_sum_and_min(self._sliced(large_keys_only=True))
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(F.sum(delta_column).alias("_sum"), F.min("_sum").alias("_low"))
            .withColumn("_start", _zero_if_null(F.sum("_sum").over(preceding_slices)))
        )
        carry_columns = {
            "_start": F.col("_start"),
            "_earlier_low": F.min(F.col("_start") + F.col("_low")).over(
                preceding_slices
            ),
        }

        # Union the opening balance in as an extra first row of each slice to avoid joining it to every row.
        slice_ids = F.explode(
            F.sequence(F.lit(0), _zero_if_null(F.array_size(CUTS_COLUMN)))
        ).alias(_SLICE_COLUMN)
        opening_rows = self._with_cuts(opening_balances, "left").select(
            *self._keys, "opening", slice_ids
        )
        running_totals = (
            add_running_sum_and_min(
                self._sliced().unionByName(opening_rows, allowMissingColumns=True)
            )
            .withColumn(
                "opening",
                _zero_if_null(
                    F.first("opening").over(_frame_through_current_row(self._in_slice))
                ),
            )
            .filter(F.col(self._order[0]).isNotNull())
        )
        slice_offset = _zero_if_null("_start")
        running_min = F.least(
            -F.col("opening"), F.col("_earlier_low"), slice_offset + F.col("_low")
        )
        return self._join_carried(
            running_totals, slice_summaries, carry_columns
        ).select(
            *self._rows.columns,
            "opening",
            (slice_offset + F.col("_sum") - running_min).alias("balance"),
        )

    def runs(
        self,
        *,
        compare: Sequence[str],
        breaks: Column,
        least: Mapping[str, Column | str],
        greatest: Mapping[str, Column | str],
        keep: Column,
        sums: Sequence[str] = (),
    ) -> DataFrame:
        """Group consecutive rows into runs (gaps and islands) and aggregate each run.

        ``breaks`` is true for a row that starts a new run and may use ``previous_<column>`` for the
        ``compare`` columns. A null result, as in a key's first row, also starts a run.

        Return one row per run that satisfies ``keep``, with the keys, ``run_id`` (the last sort column
        of the run's first row), the count ``rows``, the ``least`` and ``greatest`` values and the ``sums``.
        """
        run_start_id = F.when(F.coalesce(breaks, F.lit(True)), F.col(self._order[-1]))
        agg_exprs = [
            *(F.sum(name).alias(name) for name in ("rows", *sums)),
            *(F.min(name).alias(name) for name in least),
            *(F.max(name).alias(name) for name in greatest),
        ]
        # A null run_id continues a run from an earlier slice; a slice's last run may extend into the next.
        partial_runs = (
            self._with_neighbour(
                compare,
                ahead=False,
                count=estimate_count(self._rows, self._keys, self._order),
            )
            .withColumn("_first_id", run_start_id)
            .select(
                *self._keys,
                _SLICE_COLUMN,
                F.last("_first_id", ignorenulls=True)
                .over(_frame_through_current_row(self._in_slice))
                .alias("run_id"),
                F.lead(_SLICE_COLUMN).over(self._in_slice).isNull().alias("_last"),
                (
                    F.isnotnull("_first_id")
                    & F.lead("_first_id").over(self._in_slice).isNotNull()
                ).alias("_alone"),
                F.lit(1).cast("long").alias("rows"),
                *sums,
                *(
                    as_column(value).alias(name)
                    for name, value in {**least, **greatest}.items()
                ),
            )
            # A single-row run equals its own aggregate, so filter it before grouping to save memory.
            .filter(~F.col("_alone") | keep)
            .groupBy(*self._keys, _SLICE_COLUMN, "run_id")
            .agg(
                *agg_exprs, F.when(~F.max("_last"), F.col("run_id")).alias("_whole_run")
            )
            .filter(F.col("_whole_run").isNull() | keep)
        )
        # Complete runs get their own window partitions, so a key's shared partition has at most two rows per slice.
        merge_window = Window.partitionBy(*self._keys, "_whole_run").orderBy(
            _SLICE_COLUMN, F.asc_nulls_first("run_id")
        )
        return (
            partial_runs.withColumn(
                "run_id",
                F.last("run_id", ignorenulls=True).over(
                    _frame_through_current_row(merge_window)
                ),
            )
            .groupBy(*self._keys, "_whole_run", "run_id")
            .agg(*agg_exprs)
            .filter(keep)
            .drop("_whole_run")
        )

    def _with_cuts(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(self._large.cuts), self._keys, how)

    def _sliced(
        self, *, large_keys_only: bool = False, cut_starts_slice: bool = False
    ) -> DataFrame:
        """Assign each row its slice index: the number of preceding cut points, found by binary search."""
        if large_keys_only:
            df = self._with_cuts(self._rows.filter(self._large.candidates), "inner")
        else:
            df = self._with_cuts(self._rows, "left")
        df = df.withColumn(_SLICE_COLUMN, F.lit(0))
        sort_key = F.struct(*self._order)
        for bit in reversed(range(self._large.most_cuts.bit_length())):
            candidate_index = F.col(_SLICE_COLUMN) + (1 << bit)
            cut_point = F.try_element_at(CUTS_COLUMN, candidate_index)["position"]
            is_past_cut = (
                cut_point <= sort_key if cut_starts_slice else cut_point < sort_key
            )
            df = df.withColumn(
                _SLICE_COLUMN,
                F.when(is_past_cut, candidate_index).otherwise(F.col(_SLICE_COLUMN)),
            )
        return df.select(*self._rows.columns, _SLICE_COLUMN)

    def _with_neighbour(
        self, columns: Sequence[str], *, ahead: bool, count: int | None = None
    ) -> DataFrame:
        """Add the lead of each column if ``ahead`` is true, otherwise the lag.

        Cut points are actual rows, so copying each into the adjacent slice gives correct results at
        slice boundaries. ``count`` is an optional row count estimate that sets the number of partitions.
        """
        prefix, offset_fn = ("next", F.lead) if ahead else ("previous", F.lag)
        adjacent_slice = F.col("cuts_before") + (0 if ahead else 1)
        boundary_rows = self._large.cuts.select(
            F.posexplode(CUTS_COLUMN).alias("cuts_before", "cut")
        ).select(
            "cut.row.*", adjacent_slice.alias(_SLICE_COLUMN), F.lit(True).alias("_lent")
        )
        df = (
            self._sliced(cut_starts_slice=ahead)
            .withColumn("_lent", F.lit(False))
            .unionByName(boundary_rows)
        )
        if count is not None:
            df = repartition_by_row_count(df, count, [*self._keys, _SLICE_COLUMN])
        return (
            df.withColumns(
                {
                    f"{prefix}_{name}": offset_fn(name).over(self._in_slice)
                    for name in columns
                }
            )
            .filter(~F.col("_lent"))
            .drop("_lent")
        )

    def _join_carried(
        self,
        df: DataFrame,
        slice_summaries: DataFrame,
        carry_columns: Mapping[str, Column],
    ) -> DataFrame:
        """Broadcast join the values that each slice carries over from the other slices.

        ``slice_summaries`` has at most two rows per cut point.
        """
        carried = slice_summaries.select(
            *self._keys,
            _SLICE_COLUMN,
            *(value.alias(name) for name, value in carry_columns.items()),
        )
        return df.join(F.broadcast(carried), [*self._keys, _SLICE_COLUMN], "left")
