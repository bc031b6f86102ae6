"""Generate a small dataset of edge cases that still satisfies the table constraints.

All data is synthetic, including the deliberately corrupted pages and lines.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.data import make_tick

SYMBOLS = (
    "",
    "NULL",
    "a",
    "A",
    "a ",
    "007",
    "..",
    "*",
    "tab\there",
    "two\r\nlines",
    "back\\tslash\\",
    'sl/ash=%41~,"',
    "__HIVE_DEFAULT_PARTITION__",
    "\N{BYTE ORDER MARK}x",
    "\N{HALFWIDTH WHITE CIRCLE}",
    "\N{GRINNING FACE}" * 45,
)

MAX_PRICE = Decimal("999999999999.99999999")
MIN_PRICE = Decimal("0.00000001")
MAX_LONG = 2**63 - 1

_FIRST_DAY = datetime(2024, 1, 25)

# Cutoffs, closing times, midnights and a daylight-saving gap. Ticks are clustered around each.
_BOUNDARY_TIMES = (
    datetime(2023, 12, 21, 12),
    datetime(2024, 2, 8, 2),
    datetime(2024, 2, 13, 12),
    datetime(2024, 3, 1),
    datetime(2024, 3, 7, 12),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 4, 30),
    datetime(2024, 3, 11),
    datetime(2024, 3, 11, 12),
    datetime(2024, 3, 12, 23, 55),
    datetime(2024, 3, 14),
)
_BOUNDARY_OFFSETS_SECONDS = (-11, -10, -1, -0.000001, 0, 0, 0.5, 1, 10, 10.000001, 20)

PRICE_TEXTS = (
    *("12.5", "0", "90.", "000123.450", "0.000000005", "0.123456784999", "7"),
    *("999999999999.999999994", "999999999999.999999995", "1234567890123"),
    *(
        "",
        " 5",
        "5 ",
        "-5",
        "+5",
        ".5",
        "1e3",
        "n/a",
        "1.2.3",
        "\N{FULLWIDTH DIGIT ONE}",
    ),
)
NUMBER_TEXTS = (
    *("1.5", "-2.63455", "+5.", ".5", "-1e3", " 7 ", "2.5E+2", "-0.5", "0.00004"),
    *("999999.99994", "999999.99995", str(MAX_LONG), f"{MAX_LONG}.5", "1e30"),
    *("", "null", "NaN", "Infinity", "5%", "5d", "0x10", "\t7", '"3"', "1 2"),
)


def _random_boundary_time(rng):
    return rng.choice(_BOUNDARY_TIMES) + timedelta(
        seconds=rng.choice(_BOUNDARY_OFFSETS_SECONDS)
    )


def _random_time(rng):
    if rng.random() < 0.4:
        return _random_boundary_time(rng)
    return _FIRST_DAY + timedelta(
        hours=rng.randrange(50 * 24), seconds=rng.choice((0, 3, 1799))
    )


def _maybe_null(rng, value, null_probability=0.25):
    return None if rng.random() < null_probability else value


def _random_symbol(rng):
    return "HOT" if rng.random() < 0.4 else rng.choice(SYMBOLS)


def _random_price(rng):
    if rng.random() < 0.06:
        return rng.choice(
            (Decimal(0), Decimal("-3.5"), Decimal("0.01"), Decimal("2000000.5"))
        )
    return Decimal(
        rng.choice(("95", "98", "100", "100", "100.00000001", "101", "102", "105"))
    )


def _generate_ticks(rng):
    points = [
        (_random_symbol(rng), _random_time(rng), _random_price(rng))
        for _ in range(1500)
    ]
    points += [("HOT", datetime(2024, 3, 13, 9), Decimal(100))] * 80
    points += [
        ("HOT", datetime(2024, 3, 13, 10, n), _random_price(rng) + n) for n in range(60)
    ]
    points += [
        ("FROZEN", _FIRST_DAY + timedelta(hours=5 * n), 7 + n // 90) for n in range(240)
    ]
    points += [("RISING", _FIRST_DAY + timedelta(days=n), 1 + n) for n in range(45)]
    points += [
        ("SINGLE", _BOUNDARY_TIMES[6], 3),
        ("ZERO", _BOUNDARY_TIMES[6], 0),
        ("ZERO", _BOUNDARY_TIMES[7], 0),
    ]
    points += [
        ("OLD", datetime(1969, 12, 31, 23, 59, 59, 500000), 2),
        ("OLD", _BOUNDARY_TIMES[0], 1),
    ]
    extremes = (MIN_PRICE, MAX_PRICE, 3 * MIN_PRICE, 2 * MIN_PRICE, 123456789.5)
    points += [
        ("WILD", _BOUNDARY_TIMES[9] + timedelta(hours=9 * n), p)
        for n, p in enumerate(extremes)
    ]
    points += [
        (
            "HUGE",
            _BOUNDARY_TIMES[9] + timedelta(minutes=40 * n),
            MAX_PRICE - n % 7 * MIN_PRICE,
        )
        for n in range(80)
    ]
    ids = rng.sample(range(-50, 5000), len(points))
    delays = (-90000, 0, 1, 1, 2, 300, 90000)
    return [
        make_tick(
            tick_id,
            time,
            price,
            symbol,
            change_24h=_maybe_null(
                rng, Decimal(rng.choice(("-0.0001", "0", "12.5"))), 0.7
            ),
            market_cap=_maybe_null(
                rng, rng.choice((-1, 0, 500, 500, 900, MAX_LONG)), 0.5
            ),
            volume_24h=_maybe_null(rng, rng.choice((-4, 0, 10, 25, 25, MAX_LONG)), 0.5),
            created_at=_maybe_null(rng, time + timedelta(seconds=rng.choice(delays))),
        )
        for tick_id, (symbol, time, price) in zip(ids, points)
    ]


def _generate_summaries(rng):
    symbol_dates = sorted(
        {(_random_symbol(rng), _random_time(rng).date()) for _ in range(300)}
    )
    symbol_dates += [
        ("GONE", _BOUNDARY_TIMES[10].date()),
        ("GONE", datetime(2024, 3, 13).date()),
    ]
    rows = [
        (
            3 * n - 20,
            *symbol_date,
            *(_random_price(rng) for _ in range(5)),
            *(_maybe_null(rng, value) for value in (9, Decimal(0), Decimal("-1.25"))),
            _maybe_null(rng, _random_time(rng)),
        )
        for n, symbol_date in enumerate(symbol_dates)
    ]
    return [*rows, (2000, "SINGLE", _BOUNDARY_TIMES[6].date(), *[Decimal(3)] * 5)]


def _generate_alerts(rng):
    return [
        (
            n,
            rng.choice(
                (
                    _random_symbol(rng),
                    _random_symbol(rng),
                    "UNKNOWN",
                    "WILD",
                    "HUGE",
                    "RISING",
                )
            ),
            rng.choice(("ABOVE", "BELOW", "ABOVE", "BELOW", "above", "")),
            rng.choice(
                (
                    _random_price(rng),
                    _random_price(rng),
                    Decimal(40),
                    Decimal(150),
                    MAX_PRICE,
                )
            ),
            rng.choice((True, True, True, False, None)),
            _maybe_null(rng, _random_time(rng)),
            _maybe_null(rng, _random_time(rng), 0.9),
        )
        for n in range(400)
    ]


def _generate_logs(rng):
    return [
        (
            n,
            rng.choice((-1, 1, 1, 1, 2, n)),
            _random_time(rng),
            rng.choice(
                (
                    "SUCCESS",
                    "SUCCESS",
                    "PARTIAL",
                    "FAILED",
                    "FAILED",
                    "FAILED",
                    "failed",
                )
            ),
            rng.choice((None, None, "", "timed out", "line one\nline two")),
            _maybe_null(rng, rng.choice((0, 5, 2**31 - 1))),
            _maybe_null(rng, Decimal(rng.randrange(5000)) / 1000),
            _maybe_null(rng, _random_time(rng)),
        )
        for n in range(900)
    ]


def _generate_exchanges():
    active_flags = (True, True, True, True, False, None)
    return [
        (
            n,
            f"Desk {n}",
            None if n % 2 else "https://desk.example",
            "/a",
            is_active,
            None,
            _BOUNDARY_TIMES[n],
        )
        for n, is_active in enumerate(active_flags)
    ]


def _generate_feed(rng):
    quotes = [
        (
            n,
            _maybe_null(rng, rng.choice((0, 0, 0, 1, 2, 3, 4, 5, 77)), 0.05),
            _random_symbol(rng),
            _maybe_null(rng, _random_time(rng), 0.05),
            _maybe_null(rng, _random_price(rng), 0.05),
            _maybe_null(rng, rng.choice((-4, 0, 10, 25, MAX_LONG))),
            _maybe_null(rng, _random_time(rng)),
        )
        for n in range(900)
    ]
    return quotes + rng.sample(quotes, 100) + quotes[:1] * 60


def _random_page(rng):
    def random_price_text():
        return rng.choice(PRICE_TEXTS[: rng.choice((7, None))])

    fragments = [
        f'{{"price":"{random_price_text()}"}}',
        f'"price":"{random_price_text()}\n"',
        f'"Price":"1.5" "price":{random_price_text()}',
        f"<b>${rng.choice(('1,234,567.89', '90.', ',.', '.5', '90', random_price_text()))}</b>",
        *(
            f'"{key}":{rng.choice(NUMBER_TEXTS)}{rng.choice(",}]")}'
            for key in ("percent_change_24h", "market_cap", "volume_24h") * 2
        ),
        '"volume_24h":5\r\n',
        "\N{BYTE ORDER MARK}caf\N{LATIN SMALL LETTER E WITH ACUTE}\r\n\n",
    ]
    return "".join(rng.sample(fragments, rng.randrange(len(fragments))))


def _generate_pages(rng):
    return [
        (
            n,
            rng.randrange(150),
            _random_symbol(rng),
            None,
            _random_boundary_time(rng),
            _maybe_null(rng, _random_page(rng), 0.1),
        )
        for n in rng.sample(range(2000), 500)
    ]


def _random_line(rng):
    invalid_times = (
        *(
            "2023-02-29 10:00:00",
            "2024-03-01 24:00:00",
            "2024-03-01 10:00:60",
            "2024-3-1 1:00:00",
        ),
        *(
            "2024-03-01T10:00:00",
            "\N{BYTE ORDER MARK}2024-03-01 10:00:00",
            "0000-01-01 00:00:00",
        ),
    )
    time = (
        rng.choice(invalid_times)
        if rng.random() < 0.15
        else f"{rng.choice(_BOUNDARY_TIMES):%F %T}"
    )
    fields = [time, rng.choice(PRICE_TEXTS[: rng.choice((7, None))])]
    fields += rng.choices(NUMBER_TEXTS, k=4)
    line = ",".join(fields[: rng.choice((1, 2, 3, 5, 5, 5, 6))])
    if rng.random() < 0.08:
        line = rng.choice(("", "  ", "\t", ",", "NULL", "time,price"))
    return _maybe_null(rng, line + rng.choice(("", "", "", "\r", "\r\r")), 0.03)


def _generate_lines(rng):
    return [
        (
            n // 7,
            n % 7 * 2 + 1,
            _random_symbol(rng),
            _random_time(rng),
            _random_line(rng),
        )
        for n in range(600)
    ]


def _generate_rule_imports(rng):
    rules = [
        (
            rng.randrange(380, 700),
            _maybe_null(rng, _random_symbol(rng), 0.05),
            _maybe_null(
                rng,
                rng.choice(("ABOVE", "BELOW", "ABOVE", "BELOW", "below", " ABOVE")),
                0.05,
            ),
            _maybe_null(rng, rng.choice(PRICE_TEXTS[: rng.choice((7, None))]), 0.05),
        )
        for _ in range(200)
    ]
    return rules + rules[:40] + [(999, "HOT", "ABOVE", str(n)) for n in range(50)]


def _generate_listing_updates(rng):
    names = ("Desk 0", "Desk 0", "Desk 1", "desk 1", "Desk 1 ", "", "x" * 101, None)
    names += ("\N{GRINNING FACE}" * 100,)
    urls = (None, "", "https://desk.example", "u" * 255, "u" * 256)
    updates = [
        (
            n,
            rng.choice(names),
            *rng.choices(urls, k=2),
            _maybe_null(rng, True),
            rng.choice(_BOUNDARY_TIMES),
        )
        for n in range(200)
    ]
    updates.append((500, "Desk 3", None, "/a", True, _BOUNDARY_TIMES[-1]))
    return updates + updates[-30:]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    return {
        "price_ticks": _generate_ticks(rng),
        "daily_summaries": _generate_summaries(rng),
        "price_alerts": _generate_alerts(rng),
        "collection_logs": _generate_logs(rng),
        "exchanges": _generate_exchanges(),
        "exchange_prices": _generate_feed(rng),
        "page_snapshots": _generate_pages(rng),
        "quote_lines": _generate_lines(rng),
        "alert_imports": _generate_rule_imports(rng),
        "exchange_updates": _generate_listing_updates(rng),
    }
