"""Symbols whose daily returns move together.

A symbol's returns, centred and scaled to length 1, are a point on a sphere, and the correlation of
two symbols is the cosine of the angle between their points. Close points mostly lie on the same
sides of random planes. So sorting the points by those sides and cutting the order into blocks of
bounded size puts most neighbours together, and one matrix product compares a block. The work of
such a *projection* is linear in the symbols, and only results leave a task, never compared pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    exists,
    explode,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tickloom.functions.arrays import component_labels
from tickloom.functions.decimals import log_return
from tickloom.operators.bars import get_daily_closes
from tickloom.operators.graph import connected_components
from tickloom.operators.ordered import OrderedRows, sum_fold
from tickloom.operators.skew import lookup_join
from tickloom.operators.ticks import filter_positive_prices
from tickloom.session import materialize

BLOCK_SYMBOLS = 128

_NUM_HYPERPLANES = 48
_LINKING_PROJECTIONS = 3
_MIN_DEDICATED_BLOCK_SIZE = 4
_BLOCKS_PER_PAGE = 1024
_ANGLE_TOLERANCE = 1e-6

_POINTS_TYPE = "array<struct<symbol:string,vector:array<double>>>"
_PEER_SCHEMA = "symbol string, peer string, correlation double"
_EDGE_SCHEMA = "left string, right string"

Batches = Iterator[pa.RecordBatch]

# Turns two lists of symbols and the matrix of their correlations into result rows.
CorrelationReducer = Callable[[pa.Array, pa.Array, np.ndarray], pa.RecordBatch]


def _compute_daily_returns(ticks: DataFrame) -> DataFrame:
    """Per symbol, its ``dates`` with a close and the log ``returns`` on the day before, or 0."""
    by_date = Window.partitionBy("symbol").orderBy("price_date")
    is_next_day = datediff("price_date", lag("price_date").over(by_date)) == 1
    change = log_return(lag("closing_price").over(by_date), col("closing_price"))
    return (
        get_daily_closes(filter_positive_prices(ticks))
        .withColumn("change", when(is_next_day, change).otherwise(0.0))
        .groupBy("symbol")
        .agg(
            collect_list(struct(unix_date("price_date").alias("day"), "change")).alias(
                "by"
            )
        )
        .select(
            "symbol", col("by.day").alias("dates"), col("by.change").alias("returns")
        )
    )


def _to_unit_vectors(batch: pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    vectors = np.zeros((batch.num_rows, len(calendar)))
    rows = np.repeat(np.arange(batch.num_rows), batch["dates"].value_lengths())
    columns = np.searchsorted(calendar, batch["dates"].flatten())
    vectors[rows, columns] = batch["returns"].flatten()
    vectors -= vectors.mean(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_return_vectors(returns: DataFrame) -> DataFrame:
    """The unit ``vector`` of each symbol whose price moves."""
    calendar = (
        returns.select(explode("dates")).distinct().toArrow()[0].sort().to_numpy()
    )

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = list(_to_unit_vectors(batch, calendar))
        return pa.record_batch({"symbol": batch["symbol"], "vector": vectors})

    # The calendar's first date has no day before it, so a constant vector is all zeros.
    moving = returns.where(exists("returns", lambda change: change != 0))
    schema = "symbol string, vector array<double>"
    return materialize(moving.mapInArrow(lambda batches: map(place, batches), schema))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))


def _split_into_blocks(
    points: DataFrame, projections: range, keys: Sequence[str] = ()
) -> DataFrame:
    """For each projection and value of ``keys``, the points cut evenly into blocks: ``members``."""

    @arrow_udf("array<long>")
    def sides(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors)
        shape = matrix.shape[1], _NUM_HYPERPLANES
        planes = (
            np.random.default_rng(seed).normal(size=shape) for seed in projections
        )
        codes = [
            (matrix @ own > 0) @ (1 << np.arange(_NUM_HYPERPLANES)) for own in planes
        ]
        return pa.array(list(np.transpose(codes)))

    groups = ["projection", *keys]
    one = sum_fold(lit(1))
    coded = points.select("*", posexplode(sides("vector")).alias("projection", "code"))
    ranked = (
        OrderedRows.of(coded, groups, ["code", "symbol"])
        .through(rank=one)
        .overall(size=one)
    )
    size = col("size")
    block = floor((col("rank") - 1) * ceil(size / BLOCK_SYMBOLS) / size).alias("block")
    members = sort_array(collect_list(struct("symbol", "vector"))).alias("members")
    return ranked.frame().groupBy(*groups, block).agg(members).select(*keys, "members")


def _compare_blocks(
    meetings: DataFrame,
    digest: CorrelationReducer,
    schema: str,
    meter: Accumulator | None,
) -> DataFrame:
    """Digest the correlations of each row's first and last list of points, be they the same."""

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            for first, last in zip(batch.columns[0], batch.columns[-1]):
                (rows, ours), (columns, theirs) = (
                    first.values.flatten(),
                    last.values.flatten(),
                )
                if meter is not None:
                    meter.add(len(rows) * len(columns))
                yield digest(
                    rows,
                    columns,
                    np.clip(_to_matrix(ours) @ _to_matrix(theirs).T, -1.0, 1.0),
                )

    return meetings.mapInArrow(compare, schema)


def _make_top_k_reducer(count: int) -> CorrelationReducer:
    def digest(
        symbols: pa.Array, peers: pa.Array, products: np.ndarray
    ) -> pa.RecordBatch:
        # One more than asked for, since a symbol also meets itself.
        wanted = min(count + 1, len(peers))
        columns = np.argpartition(products, -wanted)[:, -wanted:].ravel()
        rows = np.repeat(np.arange(len(symbols)), wanted)
        values = [symbols.take(rows), peers.take(columns), products[rows, columns]]
        return pa.record_batch(values, ["symbol", "peer", "correlation"])

    return digest


def _rank_top_k(found: DataFrame, count: int) -> DataFrame:
    others = found.where(col("symbol") != col("peer"))
    once = others.groupBy("symbol", "peer").agg(
        F.max("correlation").alias("correlation")
    )
    place = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    )
    ranked = once.select("symbol", place.alias("place"), "peer", "correlation")
    return ranked.where(col("place") <= count)


def _compute_exact_sample_top_k(points: DataFrame, count: int, size: int) -> DataFrame:
    """The ``best`` correlation at each place for ``size`` symbols, from a complete search."""
    chosen = points.orderBy(xxhash64("symbol")).limit(size).toArrow()
    digest = _make_top_k_reducer(count)

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols, vectors = (column.combine_chunks() for column in chosen.columns)
        return digest(
            symbols,
            batch["symbol"],
            _to_matrix(vectors) @ _to_matrix(batch["vector"]).T,
        )

    placed = _rank_top_k(
        points.mapInArrow(lambda batches: map(search, batches), _PEER_SCHEMA), count
    )
    return materialize(
        placed.select("symbol", "place", col("correlation").alias("best"))
    )


def find_correlated_peers(
    ticks: DataFrame,
    count: int = 5,
    tolerance: float = 0.05,
    good_share: float = 0.96,
    audited_symbols: int = 128,
    meter: Accumulator | None = None,
) -> DataFrame:
    """For each symbol whose price moves, about the ``count`` others that move most like it.

    Correlations are true values. The projections are doubled until, for a sample of
    ``audited_symbols``, ``good_share`` of them are within ``tolerance`` of what a complete search
    finds for that ``place``. Clustered symbols need few projections, and pure noise needs many.
    ``meter`` counts the correlations that the projections compute.
    """
    if not 0 < count < BLOCK_SYMBOLS // 2:
        raise ValueError(f"count must lie between 0 and {BLOCK_SYMBOLS // 2}")
    points = _build_return_vectors(materialize(_compute_daily_returns(ticks)))
    audit = _compute_exact_sample_top_k(points, count, audited_symbols)
    is_good = col("correlation") >= col("best") - tolerance - 1e-9
    projections, peers = range(2), None
    while True:
        found = _compare_blocks(
            _split_into_blocks(points, projections),
            _make_top_k_reducer(count),
            _PEER_SCHEMA,
            meter,
        )
        found = found if peers is None else found.unionByName(peers.drop("place"))
        peers = materialize(_rank_top_k(found, count))
        (share,) = (
            peers.join(audit, ["symbol", "place"]).agg(avg(is_good.cast("int"))).first()
        )
        if share is None or share >= min(good_share, 1):
            return peers
        projections = range(projections.stop, 2 * projections.stop)


def _make_spanning_edge_reducer(threshold: float) -> CorrelationReducer:
    def digest(
        rows: pa.Array, columns: pa.Array, products: np.ndarray
    ) -> pa.RecordBatch:
        symbols = pa.concat_arrays([rows, columns])
        row, column = np.nonzero(products >= threshold)
        labels = component_labels(len(symbols), row, column + len(rows))
        linked = np.flatnonzero(labels != np.arange(len(symbols)))
        ends = [symbols.take(linked), symbols.take(labels[linked])]
        return pa.record_batch(ends, ["left", "right"])

    return digest


def _find_candidate_block_pairs(
    points: DataFrame, linked: DataFrame, threshold: float
) -> DataFrame:
    """Rows of ``visitors`` and the ``members`` of a block to which they may yet be linked.

    Each group found so far gets blocks of its own, which never meet each other; the smallest groups
    share blocks. By the triangle inequality, a point need not visit a block if its angle to the
    block's centre exceeds the block's radius by more than the threshold allows.
    """

    @arrow_udf("centre array<double>, radius double")
    def ball_of(blocks: pa.Array) -> pa.Array:
        def ball(vectors: np.ndarray) -> dict:
            centre = vectors.sum(axis=0) + 1e-6 * vectors[0]
            centre /= np.linalg.norm(centre)
            return {"centre": centre, "radius": _to_angles(vectors @ centre).max()}

        return pa.array(
            [ball(_to_matrix(block.values.field("vector"))) for block in blocks]
        )

    def send(batches: Batches) -> Batches:
        for batch in batches:
            for home, group, members, page in zip(*batch.columns):
                hosts, groups, centres, radii = page.values.flatten()
                hosts = hosts.to_numpy()
                groups = groups.to_numpy()
                group = group.as_py()
                is_open = (hosts >= home.as_py()) & ((groups != group) | (group < 0))
                angles = _to_angles(
                    _to_matrix(members.values.field("vector")) @ _to_matrix(centres).T
                )
                is_near = (
                    angles - radii.to_numpy()
                    <= _to_angles(threshold) + _ANGLE_TOLERANCE
                )
                for host in np.flatnonzero(is_open & is_near.any(axis=0)):
                    party = members.values.filter(is_near[:, host])
                    visitors = pa.ListArray.from_arrays([0, len(party)], party)
                    yield pa.record_batch(
                        {"block": hosts[host : host + 1], "visitors": visitors}
                    )

    large = (
        linked.groupBy("component")
        .count()
        .where(col("count") >= _MIN_DEDICATED_BLOCK_SIZE)
    )
    numbers = materialize(
        large.select("component", monotonically_increasing_id().alias("group"))
    )
    grouped = lookup_join(linked, numbers, ["component"]).withColumnRenamed(
        "node", "symbol"
    )
    labelled = points.join(grouped, "symbol", "left").fillna({"group": -1})
    blocks = _split_into_blocks(labelled, range(1), ["group"]).withColumn(
        "ball", ball_of("members")
    )
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))

    page_count = blocks.count() // _BLOCKS_PER_PAGE + 1
    pages = blocks.groupBy(pmod(F.hash("block"), lit(page_count)).alias("page")).agg(
        collect_list(struct("block", "group", "ball.centre", "ball.radius")).alias(
            "balls"
        )
    )
    paged = blocks.withColumn("page", explode(sequence(lit(0), lit(page_count - 1))))
    offers = paged.join(pages, "page").select("block", "group", "members", "balls")
    visits = offers.mapInArrow(send, f"block long, visitors {_POINTS_TYPE}")
    return visits.join(blocks, "block").select("visitors", "members")


def find_comovement_groups(
    ticks: DataFrame, threshold: float = 0.7, meter: Accumulator | None = None
) -> DataFrame:
    """Group the symbols that chains of correlations of at least ``threshold`` connect.

    A group is named after its least symbol; a symbol without links is a group of one. A few
    projections find most links. Every pair that is then neither connected nor provably too far
    apart is compared as well, so the result is exact; for symbols without any structure that is
    all pairs. ``meter`` counts the correlations computed.
    """
    returns = materialize(_compute_daily_returns(ticks))
    digest = _make_spanning_edge_reducer(threshold)
    points = _build_return_vectors(returns)
    likely = _split_into_blocks(points, range(_LINKING_PROJECTIONS))
    known = connected_components(_compare_blocks(likely, digest, _EDGE_SCHEMA, meter))
    others = _compare_blocks(
        _find_candidate_block_pairs(points, known, threshold),
        digest,
        _EDGE_SCHEMA,
        meter,
    )
    members = connected_components(others.union(known))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_symbol"), F.count("*").alias("group_size")
    )
    linked = lookup_join(members, groups, ["component"]).withColumnRenamed(
        "node", "symbol"
    )
    return returns.join(linked, "symbol", "left").select(
        "symbol",
        coalesce("group_symbol", "symbol").alias("group_symbol"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
