"""Compare reports with the extracts that an earlier installation recorded for a single series.

RECORDED_EXTRACTS_DIR points to a directory of these extracts: TSV files without a symbol column.
One must contain the week's prices by Unix timestamp, since all the others are derived from it.
"""

from __future__ import annotations

import os
import re
from datetime import datetime
from pathlib import Path

import pytest

from tests.support.compare import read_text_lines
from tests.support.data import make_tick, create_ticks_df
from tickloom.functions.clock import COLLECTOR_ZONE
from tickloom.plans.reports import REPORTS, export_reports
from tickloom.sources.store import Store

RECORDED_REPORTS = (2, 4, 5, 6, 7, 8, 9, 10)


def values(fields):
    """Parse fields as floats, stripping the hyphens from dates but keeping leading minus signs."""
    return [float(field[0] + field[1:].replace("-", "")) for field in fields]


@pytest.mark.skipif(
    "RECORDED_EXTRACTS_DIR" not in os.environ, reason="set RECORDED_EXTRACTS_DIR"
)
def test_each_report_matches_a_recorded_extract(spark, tmp_path):
    file_contents = (
        path.read_text() for path in Path(os.environ["RECORDED_EXTRACTS_DIR"]).iterdir()
    )
    extracts = [text for text in file_contents if re.fullmatch(r"[-.0-9\s]+", text)]
    (week_extract,) = (
        text for text in extracts if re.fullmatch(r"([0-9]{10}\t[0-9.]+\s+)+", text)
    )
    ticks = [
        make_tick(
            n,
            datetime.fromtimestamp(int(time), COLLECTOR_ZONE).replace(tzinfo=None),
            price,
        )
        for n, (time, price) in enumerate(map(str.split, week_extract.splitlines()))
    ]
    store = Store(spark, str(tmp_path), {"price_ticks": create_ticks_df(spark, ticks)})
    export_reports(store, RECORDED_REPORTS, now=ticks[-1]["tick_time"])
    for report_number in RECORDED_REPORTS:
        lines = read_text_lines(store.extract_path(REPORTS[report_number].name))
        actual = values(field for line in lines for field in line.split("\t")[1:])
        approx_actual = pytest.approx(actual, rel=1e-12, abs=1e-11)
        assert any(values(text.split()) == approx_actual for text in extracts), REPORTS[
            report_number
        ].name
