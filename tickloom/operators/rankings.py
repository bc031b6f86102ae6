"""Daily rankings across symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, row_number, when

from tickloom.operators.bars import daily_bars
from tickloom.operators.ordered import OrderedRows, max_fold, nearest_fold, sum_fold
from tickloom.operators.ticks import price_date, tick_order
from tickloom.session import materialize


def rank_top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each date's top gainers and losers by open-to-close change, breaking ties by symbol."""
    percent = col("price_change_percent")
    movers = daily_bars(ticks).where(percent != 0)
    movers = movers.withColumn("direction", when(percent > 0, "gain").otherwise("loss"))
    # Spark applies the limit in every task before the shuffle, so window partitions stay small.
    window = Window.partitionBy("price_date", "direction").orderBy(
        F.abs(percent).desc(), "symbol"
    )
    return movers.select(
        "price_date",
        "direction",
        row_number().over(window).alias("place"),
        "symbol",
        percent,
    ).where(col("place") <= top_n)


def compute_market_cap_shares(ticks: DataFrame) -> DataFrame:
    """Return each symbol's last reported market cap per date, with its market share and rank."""
    cap = col("market_cap")
    daily_caps = (
        ticks.where(cap > 0)
        .groupBy(price_date(), "symbol")
        .agg(max_by(cap, tick_order()).alias("market_cap"))
    )
    is_new_rank = ~cap.eqNullSafe(col("next_larger"))
    ranked = (
        OrderedRows.of(
            materialize(daily_caps).withColumn("falling", -cap),
            ["price_date"],
            ["falling", "symbol"],
        )
        .before(ahead=sum_fold(lit(1)), next_larger=nearest_fold(cap))
        .through(larger=max_fold(when(is_new_rank, coalesce("ahead", lit(0)))))
        .overall(whole_market=sum_fold(cap.cast("decimal(20,0)")))
        .frame()
    )
    return ranked.select(
        "price_date",
        "symbol",
        cap,
        (cap.cast("double") * 100 / col("whole_market").cast("double")).alias(
            "share_percent"
        ),
        (col("larger") + 1).cast("int").alias("cap_rank"),
    )
