"""Parse saved pages and staging lines into typed quotes, with a reject reason for invalid input.

Parsing is a plain projection, so it needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from tickloom.functions.clock import floor_time
from tickloom.functions.parsing import (
    parse_amount,
    parse_change,
    parse_price,
    parse_time,
    price_error_reason,
)

# Patterns for extracting fields from a page. The first match is used, and no match spans lines.
QUOTED_PRICE_PATTERN = r'"price":"([^"\n]*)"'
DOLLAR_AMOUNT_PATTERN = r"\$([0-9,]*\.[0-9]*)"
PERCENT_CHANGE_PATTERN = r'"percent_change_24h":([^,}\]\n]*)'
MARKET_CAP_PATTERN = r'"market_cap":([^,}\]\n]*)'
VOLUME_PATTERN = r'"volume_24h":([^,}\]\n]*)'

# Run log message for each page or line reject reason.
REJECT_MESSAGES = {
    "no_price": "the page shows no price",
    "malformed": "the price is not an unsigned decimal number",
    "overflow": "the price is too large to store",
    "blank": "the line is blank",
    "field_count": "the line does not have two to five fields",
    "bad_time": "the line does not start with a real time",
    "bad_price": "the price is not an unsigned decimal number",
}


def _null_if_empty(name: str) -> Column:
    return when(col(name) != "", col(name))


def extract_raw_fields(pages: DataFrame) -> DataFrame:
    """Extract raw string fields from each page's ``html``, with a ``reject_reason`` if invalid.

    The dollar amount is a fallback only when the quoted price is missing or empty. An invalid
    quoted price rejects the page, since the first dollar amount often comes from an ad.
    """
    patterns = {
        "_quoted": QUOTED_PRICE_PATTERN,
        "change_text": PERCENT_CHANGE_PATTERN,
        "market_cap_text": MARKET_CAP_PATTERN,
        "volume_text": VOLUME_PATTERN,
    }
    extracted = pages.withColumns(
        {name: regexp_extract("html", pattern, 1) for name, pattern in patterns.items()}
    ).withColumns({name: _null_if_empty(name) for name in patterns})
    dollar_amount = replace(regexp_extract("html", DOLLAR_AMOUNT_PATTERN, 1), lit(","))
    extracted = extracted.withColumn("price_text", coalesce("_quoted", dollar_amount))
    extracted = extracted.withColumn("price_text", _null_if_empty("price_text"))
    price = col("price_text")
    source = when(col("_quoted").isNotNull(), "quoted").when(
        price.isNotNull(), "dollar"
    )
    reason = when(price.isNull(), "no_price").otherwise(price_error_reason(price))
    return extracted.withColumns(
        {"price_source": source, "reject_reason": reason}
    ).drop("_quoted")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add typed quotes to :func:`extract_raw_fields`, using the fetch time, never the page's."""
    return extract_raw_fields(pages).withColumns(
        {
            "tick_time": floor_time("fetched_at"),
            "price_usd": parse_price(col("price_text")),
            "change_24h": parse_change(col("change_text")),
            "market_cap": parse_amount(col("market_cap_text")),
            "volume_24h": parse_amount(col("volume_text")),
        }
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into typed quote columns, with a ``reject_reason`` if invalid.

    Only the time and price fields are required; an invalid optional field becomes null.
    """
    fields = col("_fields")
    time, price, change, market_cap, volume = (get(fields, index) for index in range(5))
    line = col("raw_line")
    line = when(line.endswith("\r"), regexp_replace(line, r"\r\z", "")).otherwise(line)
    quotes = lines.withColumn("_fields", split(line, ",")).withColumns(
        {
            "tick_time": parse_time(time),
            "price_usd": parse_price(price),
            "change_24h": parse_change(change),
            "market_cap": parse_amount(market_cap),
            "volume_24h": parse_amount(volume),
        }
    )
    reason = (
        when(fields.isNull() | ((size(fields) == 1) & (trim(time) == "")), "blank")
        .when(~size(fields).between(2, 5), "field_count")
        .when(col("tick_time").isNull(), "bad_time")
        .when(
            col("price_usd").isNull(), price_error_reason(price, malformed="bad_price")
        )
    )
    return quotes.withColumn("reject_reason", reason).drop("_fields")


def compute_run_outcomes(inputs: DataFrame) -> DataFrame:
    """Summarize each run: 'SUCCESS' if all inputs were accepted, 'FAILED' if none, else 'PARTIAL'.

    Each input has its run's ``source_id``, its own ``file_id`` and ``input_id``, a ``time`` and a
    ``reject_reason``. The earliest rejection supplies ``first_rejected_id`` and ``error_message``,
    and ``input_digest`` is an order-independent hash of the run's inputs.
    """
    is_accepted = col("reject_reason").isNull()
    rejection = when(~is_accepted, struct("time", "input_id", "reject_reason"))
    runs = inputs.groupBy("source_id").agg(
        floor_time(F.min("time")).alias("collection_time"),
        bit_xor(xxhash64("file_id", "input_id")).alias("input_digest"),
        count_if(is_accepted).alias("records_processed"),
        F.min(rejection).alias("rejection"),
    )
    status = (
        when(col("rejection").isNull(), "SUCCESS")
        .when(col("records_processed") == 0, "FAILED")
        .otherwise("PARTIAL")
    )
    messages = map_from_arrays(
        lit(list(REJECT_MESSAGES)), lit(list(REJECT_MESSAGES.values()))
    )
    return runs.withColumns(
        {
            "status": status,
            "first_rejected_id": col("rejection.input_id"),
            "error_message": messages[col("rejection.reject_reason")],
        }
    ).drop("rejection")
