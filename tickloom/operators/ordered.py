"""Skew-tolerant running aggregates over ordered groups.

A window function sends each group to one task, which fails when one series has a third of all rows.
:class:`OrderedRows` splits such hot groups into consecutive chunks at sampled boundaries, evaluates
the window per chunk, and merges in the other chunks' partial aggregates from a table with one row
per chunk. The rows are still shuffled once, and without hot groups the plan is a plain window.
Larger inputs increase the number of tasks rather than their size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.operators.skew import (
    GLOBAL_GROUP_KEY,
    as_one_group,
    broadcast_per_chunk,
    get_chunk_size,
    sample_chunks,
    repartition_by_keys,
)

# A row's chunk index, increasing in its group's sort order, and whether that group was split.
CHUNK = "_chunk"
IS_HOT = "_is_hot"


@dataclass(frozen=True)
class Fold:
    """An aggregate of ``value`` whose partial results over adjacent row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    follows_order: bool = False


def sum_fold(value: Column) -> Fold:
    """Return a fold for the sum of the non-null values."""
    return Fold(value, F.sum, lambda left, right: coalesce(left + right, left, right))


def min_fold(value: Column) -> Fold:
    """Return a fold for the minimum non-null value."""
    return Fold(value, F.min, least)


def max_fold(value: Column) -> Fold:
    """Return a fold for the maximum non-null value."""
    return Fold(value, F.max, greatest)


def nearest_fold(value: Column) -> Fold:
    """Return a fold for the non-null value nearest to the current row."""
    return Fold(value, lambda column: last(column, ignorenulls=True), coalesce, True)


@dataclass(frozen=True)
class _ChunkBoundaries:
    """Each hot group's chunk upper bounds, stored in ``_cuts`` as ascending sampled sort keys.

    There is one boundary per hot chunk, so ``MAX_CHUNKS`` bounds the table and it can be broadcast.
    """

    table: DataFrame
    most_per_group: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        chunk_size: int,
        fraction: float = 1,
    ) -> _ChunkBoundaries | None:
        sample, samples_per_chunk = sample_chunks(
            df.select(*keys, *order), chunk_size, fraction
        )
        sort_keys = sort_array(collect_list(struct(*order)))
        boundaries = (
            sample.groupBy(*keys)
            .agg(sort_keys.alias("_cuts"))
            .where(size("_cuts") >= 2 * samples_per_chunk)
            .withColumn(
                "_cuts",
                F.filter("_cuts", lambda _, i: (i + 1) % samples_per_chunk == 0),
            )
        )
        # Collect the sampled boundaries so that later passes and task retries use the same chunks.
        collected = boundaries.toArrow()
        if collected.num_rows == 0:
            return None
        table = df.sparkSession.createDataFrame(collected, boundaries.schema)
        return cls(table, pc.max(pc.list_value_length(collected["_cuts"])).as_py())

    @classmethod
    def find_with_size(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> tuple[int, _ChunkBoundaries | None]:
        """Estimate the row count and find the chunk boundaries in a single pass over the input."""
        min_chunk_size = get_chunk_size(df.sparkSession, 0)
        sample, samples_per_chunk = sample_chunks(
            df.select(*keys, *order), min_chunk_size
        )
        fraction = samples_per_chunk / min_chunk_size
        counts = sample.persist().groupBy(*keys).count()
        try:
            total, max_count = (
                n or 0 for n in counts.agg(F.sum("count"), F.max("count")).first()
            )
            row_count = round(total / fraction)
            chunk_size = get_chunk_size(df.sparkSession, row_count)
            is_hot = max_count / fraction >= 2 * chunk_size
            return row_count, (
                cls.find(sample, keys, order, chunk_size, fraction) if is_hot else None
            )
        finally:
            sample.unpersist()

    def before_chunks(self) -> DataFrame:
        """Return each hot chunk's exclusive lower bound as ``_cut``, omitting a group's first."""
        bounds = self.table.select("*", posexplode("_cuts").alias(CHUNK, "_cut")).drop(
            "_cuts"
        )
        return broadcast(bounds.withColumn(CHUNK, col(CHUNK) + 1))


def _with_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: _ChunkBoundaries | None,
) -> DataFrame:
    if boundaries is None:
        return df.withColumns({IS_HOT: lit(False), CHUNK: lit(0)})
    search_df = df.join(broadcast(boundaries.table), list(keys), "left").withColumns(
        {"_position": struct(*order), "_passed": lit(0)}
    )
    # Binary search for the number of boundaries before the row, one bit per step. Using bitwise OR
    # instead of addition avoids two overflow checks per step.
    chunk_index = col("_passed")
    for bit in reversed(range(boundaries.most_per_group.bit_length())):
        is_past_boundary = get("_cuts", chunk_index.bitwiseOR(2**bit - 1)) < col(
            "_position"
        )
        step = when(is_past_boundary, 2**bit).otherwise(0)
        search_df = search_df.withColumn("_passed", chunk_index.bitwiseOR(step))
    # The explode blocks predicate pushdown, which would double the predicate at each search step.
    chunk = explode(array(chunk_index)).alias(CHUNK)
    return search_df.select(*df.columns, col("_cuts").isNotNull().alias(IS_HOT), chunk)


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    Folds return null when they have no input values. With hot groups, each call scans ``rows`` one
    extra time, so materialize expensive inputs first.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    chunk_size: int
    cuts: _ChunkBoundaries | None
    row_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        max_group_size: int | None = None,
    ) -> OrderedRows:
        """Detect and split hot groups. Pass ``row_count`` to skip sampling for small inputs.

        Also pass ``max_group_size``, an upper bound, to skip it for any input without hot groups.
        """
        if not keys:
            df, keys = as_one_group(df), [GLOBAL_GROUP_KEY]
        if row_count is None:
            row_count, boundaries = _ChunkBoundaries.find_with_size(df, keys, order)
            chunk_size = get_chunk_size(df.sparkSession, row_count)
        else:
            chunk_size = get_chunk_size(df.sparkSession, row_count)
            may_be_hot = (max_group_size or row_count) >= 2 * chunk_size
            boundaries = (
                _ChunkBoundaries.find(df, keys, order, chunk_size)
                if may_be_hot
                else None
            )
        df = _with_chunks(df, keys, order, boundaries)
        return cls(df, tuple(keys), tuple(order), chunk_size, boundaries, row_count)

    @classmethod
    def with_previous(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], **columns: str
    ) -> OrderedRows:
        """Like :meth:`of`, but also add columns from the previous row under new names.

        The columns must be narrow and non-null. Each chunk ends at a sampled row, which supplies
        the lagged values for the next chunk, so unlike a fold this needs no extra pass.
        """
        extra_columns = [name for name in columns.values() if name not in order]
        ordered = cls.of(df, keys, [*order, *extra_columns])
        window = ordered._chunk_window()
        lagged = {new: lag(old).over(window) for new, old in columns.items()}
        df = ordered._by_chunk().withColumns(lagged)
        if ordered.cuts is not None:
            filled = {new: coalesce(new, f"_cut.{old}") for new, old in columns.items()}
            joined = df.join(
                ordered.cuts.before_chunks(), [*ordered.keys, CHUNK], "left"
            )
            df = joined.withColumns(filled).select(*df.columns)
        return replace(ordered, rows=df)

    def reordered(self, order: Sequence[str]) -> OrderedRows:
        """Return the same groups with a different sort order."""
        boundaries = self.cuts and _ChunkBoundaries.find(
            self.hot_rows, self.keys, order, self.chunk_size
        )
        df = _with_chunks(self.rows.drop(CHUNK, IS_HOT), self.keys, order, boundaries)
        return replace(self, rows=df, order=tuple(order), cuts=boundaries)

    @property
    def has_hot_groups(self) -> bool:
        return self.cuts is not None

    @property
    def hot_rows(self) -> DataFrame:
        return self.rows.where(col(IS_HOT))

    def frame(self) -> DataFrame:
        """Return the rows with all added columns, dropping the internal ones."""
        return self.rows.drop(CHUNK, IS_HOT, GLOBAL_GROUP_KEY)

    def with_columns(self, **columns: Column) -> OrderedRows:
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column) -> OrderedRows:
        return replace(self, rows=self.rows.where(condition))

    def before(self, with_ties: bool = False, **folds: Fold) -> OrderedRows:
        """Add folds over the group's preceding rows.

        ``with_ties`` also includes the current row and its ties on the first order column.
        That column must then be non-null in hot groups, and no fold may be order-dependent.
        """
        if with_ties:
            return self._through_ties(folds)
        return self._running(folds, backward=False, last_row=-1)

    def through(self, **folds: Fold) -> OrderedRows:
        """Add folds over the group's rows up to and including the current one."""
        return self._running(folds, backward=False, last_row=Window.currentRow)

    def after(self, **folds: Fold) -> OrderedRows:
        """Add folds over the group's following rows."""
        return self._running(folds, backward=True, last_row=-1)

    def overall(self, **folds: Fold) -> OrderedRows:
        """Add sum, min or max folds over the whole group."""
        unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
        df = self._within_chunks(
            folds, self._chunk_window().rowsBetween(*unbounded_frame)
        )
        if self.has_hot_groups:
            group_aggs = [
                fold.aggregate(fold.value).alias(name) for name, fold in folds.items()
            ]
            totals = self.hot_rows.groupBy(*self.keys).agg(*group_aggs)
            prefer_total = dict.fromkeys(
                folds, lambda partial, total: coalesce(total, partial)
            )
            df = _merge_chunk_aggregates(df, totals, self.keys, prefer_total)
        return replace(self, rows=df)

    def with_median(self, name: str) -> OrderedRows:
        """Add the group's exact median of the first order column, ignoring nulls."""
        value = col(self.order[0])
        non_hot = self.rows.where(~col(IS_HOT)).withColumn(IS_HOT, lit(False))
        non_null_count = sum_fold(value.isNotNull().cast("int"))
        middle_value = when(_is_median_rank(col("_rank"), col("_size")), value)
        df = (
            replace(self, rows=non_hot, cuts=None)
            .through(_rank=non_null_count)
            .overall(_size=non_null_count)
            .overall(_lower=min_fold(middle_value), _upper=max_fold(middle_value))
            .rows.select(
                *non_hot.columns, ((col("_lower") + col("_upper")) / 2).alias(name)
            )
        )
        if self.has_hot_groups:
            medians = broadcast_per_chunk(self._hot_medians(name))
            hot = self.hot_rows.join(medians, list(self.keys), "left")
            df = df.unionByName(hot.withColumn(IS_HOT, lit(True)))
        return replace(self, rows=df)

    def aggregated(
        self, by: str, partial_aggs: Sequence[Column], merge_aggs: Sequence[Column]
    ) -> DataFrame:
        """Compute ``partial_aggs`` per group and ``by``, a column with low cardinality per group.

        ``merge_aggs`` combine the partials from a hot group's chunks. For large inputs, a group's
        results share one partition, so later per-group operations need no shuffle.
        """
        df = self._by_chunk().groupBy(*self._chunk_keys, by).agg(*partial_aggs)
        if self.has_hot_groups:
            df = (
                repartition_by_keys(df, self.keys, self.row_count)
                .groupBy(*self.keys, by)
                .agg(*merge_aggs)
            )
        return df

    def _hot_medians(self, name: str) -> DataFrame:
        """Compute the medians of hot groups, sorting only the chunks that contain a middle rank."""
        value = col(self.order[0])
        chunk_keys = [*self.keys, CHUNK]
        non_null = self.hot_rows.where(value.isNotNull())
        count = col("_count")
        offset = col("_passed")
        group_size = col("_size")
        group_window = Window.partitionBy(*self.keys)
        median_chunks = (
            non_null.groupBy(*chunk_keys)
            .agg(F.count("*").alias("_count"))
            .withColumn(
                "_passed", F.sum(count).over(group_window.orderBy(CHUNK)) - count
            )
            .withColumn("_size", F.sum(count).over(group_window))
            .where(group_size.between(2 * offset, 2 * (offset + count)))
        )
        return (
            replace(
                self, rows=non_null.join(broadcast_per_chunk(median_chunks), chunk_keys)
            )
            ._by_chunk()
            .withColumn("_rank", offset + row_number().over(self._chunk_window()))
            .where(_is_median_rank(col("_rank"), group_size))
            .groupBy(*self.keys)
            .agg(((F.min(value) + F.max(value)) / 2).alias(name))
        )

    @property
    def _chunk_keys(self) -> tuple[str, ...]:
        # Including IS_HOT lets Spark push a hot-row filter through the window down to the scan.
        return (*self.keys, IS_HOT, CHUNK) if self.has_hot_groups else self.keys

    def _by_chunk(self) -> DataFrame:
        # Spark skips this shuffle if an earlier fold already produced the same partitioning.
        return repartition_by_keys(self.rows, self._chunk_keys, self.row_count)

    def _chunk_window(self, direction: Callable[[str], Column] = asc) -> WindowSpec:
        return Window.partitionBy(*self._chunk_keys).orderBy(
            *map(direction, self.order)
        )

    def _within_chunks(
        self, folds: Mapping[str, Fold], window: WindowSpec
    ) -> DataFrame:
        return self._by_chunk().withColumns(
            {
                name: fold.aggregate(fold.value).over(window)
                for name, fold in folds.items()
            }
        )

    def _running(
        self, folds: Mapping[str, Fold], backward: bool, last_row: int
    ) -> OrderedRows:
        direction = desc if backward else asc
        window = self._chunk_window(direction)
        df = self._within_chunks(
            folds, window.rowsBetween(Window.unboundedPreceding, last_row)
        )
        if not self.has_hot_groups:
            return replace(self, rows=df)

        def aggregate_chunk(fold: Fold) -> Column:
            if not fold.follows_order:
                return fold.aggregate(fold.value)
            sort_key = when(fold.value.isNotNull(), struct(*self.order))
            return (min_by if backward else max_by)(fold.value, sort_key)

        chunk_keys = (*self.keys, CHUNK)
        partials = self.hot_rows.groupBy(*chunk_keys).agg(
            *(aggregate_chunk(fold).alias(name) for name, fold in folds.items())
        )
        prefix_window = Window.partitionBy(*self.keys).orderBy(direction(CHUNK))
        prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
        prefixes = partials.withColumns(
            {
                name: fold.aggregate(col(name)).over(prefix_window)
                for name, fold in folds.items()
            }
        )
        combiners = {name: fold.combine for name, fold in folds.items()}
        return replace(
            self, rows=_merge_chunk_aggregates(df, prefixes, chunk_keys, combiners)
        )

    def _through_ties(self, folds: Mapping[str, Fold]) -> OrderedRows:
        if any(fold.follows_order for fold in folds.values()):
            raise ValueError("a fold that follows the order can't take in ties")
        order_col = self.order[0]
        chunk_keys = [*self.keys, CHUNK]
        window = Window.partitionBy(*self._chunk_keys).orderBy(order_col)
        window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        df = self._within_chunks(folds, window)
        if not self.has_hot_groups:
            return replace(self, rows=df)

        # Ties may span a chunk boundary. All tied rows get the running value at the last of them,
        # which covers the chunks before that row's chunk plus the ties at the start of its chunk.
        boundary_value = col("_cut")[order_col]
        prefix_window = Window.partitionBy(*self.keys).orderBy(CHUNK)
        prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
        partial_aggs, prefix_aggs, tie_aggs = [], {}, []
        for name, fold in folds.items():
            tied = fold.aggregate(when(col(order_col) == boundary_value, fold.value))
            partial_aggs += [
                fold.aggregate(fold.value).alias(name),
                tied.alias(f"_tied{name}"),
            ]
            data_type = df.schema[name].dataType
            prefix_aggs[name] = (
                fold.aggregate(col(name)).over(prefix_window).cast(data_type)
            )
            combined = fold.combine(col(f"_tied{name}"), col(name))
            tie_aggs.append(max_by(combined, CHUNK).alias(name))
        hot = self.hot_rows.join(self.cuts.before_chunks(), chunk_keys, "left")
        partials = hot.groupBy(*chunk_keys, boundary_value.alias(order_col)).agg(
            *partial_aggs
        )
        prefixes = broadcast_per_chunk(partials.withColumns(prefix_aggs))
        ties = prefixes.groupBy(*self.keys, order_col).agg(*tie_aggs)
        df = _merge_chunk_aggregates(
            df,
            prefixes,
            chunk_keys,
            {name: fold.combine for name, fold in folds.items()},
        )
        prefer_ties = dict.fromkeys(
            folds, lambda value, tie_value: coalesce(tie_value, value)
        )
        return replace(
            self,
            rows=_merge_chunk_aggregates(
                df, ties, [*self.keys, order_col], prefer_ties
            ),
        )


def _is_median_rank(rank: Column, group_size: Column) -> Column:
    """Check whether a 1-based rank is the middle rank or one of the middle two."""
    return (2 * rank - group_size).between(0, 2)


def _merge_chunk_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    combiners: Mapping[str, Callable[[Column, Column], Column]],
) -> DataFrame:
    """Merge columns of ``df`` with same-named columns in ``aggregates`` (one row per hot chunk)."""
    types = {name: df.schema[name].dataType.simpleString() for name in combiners}
    values = struct(*(col(name).cast(types[name]).alias(name) for name in combiners))
    aggregates = broadcast_per_chunk(aggregates.select(*keys, values.alias("_carried")))
    combined = {
        name: combine(col(name), col("_carried")[name]).cast(types[name])
        for name, combine in combiners.items()
    }
    return (
        df.join(aggregates, list(keys), "left")
        .withColumns(combined)
        .select(*df.columns)
    )
