"""Create a store and expose it to Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tickloom.operators.bars import price_trends
from tickloom.operators.constraints import require_complete_and_unique
from tickloom.operators.ticks import last_ticks_of_day
from tickloom.schemas import PRICE_TICKS, STORE_TABLES
from tickloom.session import run_concurrently
from tickloom.sources.extracts import write_extract
from tickloom.sources.store import Store

# The store's views, each a function of the tick table.
VIEWS = {"latest_price": last_ticks_of_day, "price_trends": price_trends}


def create_store(
    store: Store, initial_data: Mapping[str, DataFrame] | None = None
) -> None:
    """Create the six tables if they don't exist, and load ``initial_data`` into the new ones.

    All rows are validated before any are written. Previously written tables are left unchanged.
    """
    initial_data = initial_data or {}
    tables = [store.open(spec) for spec in STORE_TABLES]
    loads = [
        (t, initial_data[t.spec.name])
        for t in tables
        if t.spec.name in initial_data and t.is_new()
    ]
    run_concurrently(
        store.spark,
        (partial(require_complete_and_unique, df, t.spec) for t, df in loads),
    )
    run_concurrently(store.spark, (partial(table.load, df) for table, df in loads))


def register_views(store: Store) -> None:
    """Register the current snapshot of the store's tables and its two views as temporary views."""
    for spec in STORE_TABLES:
        store.read(spec).select(*spec.columns).createOrReplaceTempView(spec.name)
    for name, df in store.side_tables().items():
        df.createOrReplaceTempView(name)
    for name, build_view in VIEWS.items():
        build_view(store.spark.table(PRICE_TICKS.name)).createOrReplaceTempView(name)


def list_tables_and_views(store: Store) -> DataFrame:
    """Return the name, kind and row count of each table and view."""
    register_views(store)
    kinds = {spec.name: "table" for spec in STORE_TABLES} | dict.fromkeys(VIEWS, "view")
    counts = (
        store.spark.table(name).select(
            lit(name).alias("object_name"),
            lit(kind).alias("object_kind"),
            count("*").alias("row_count"),
        )
        for name, kind in kinds.items()
    )
    return reduce(DataFrame.union, counts)


def extract_sql(store: Store, query: str, name: str) -> DataFrame:
    """Overwrite the headerless extract ``name`` with the result of a query over the store.

    The extract preserves the query's row order. Returns the query's DataFrame.
    """
    register_views(store)
    # Only queries parse inside parentheses, so wrapping the SQL rejects DDL and DML statements.
    result = store.spark.sql(f"(\n{query.strip().rstrip(';')}\n)")
    write_extract(result, store.extract_path(name))
    return result
