"""Tests for writing, listing and reading page files in Spark tasks. All pages are synthetic."""

from __future__ import annotations

import gzip

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import at, frame
from tickloom.sources.pages import read_pages, save_pages

SYMBOLS = ["A", "", "a/b_é" * 30]
PAGES = [(n, 0, SYMBOLS[n % 3], None, at(seconds=n), "é\r\n" * n) for n in range(120)]


def assert_pages_round_trip(spark, pages, folder):
    snapshots_df = frame(spark, "page_snapshots", pages)
    save_pages(snapshots_df, folder)
    columns = ("snapshot_id", "symbol", "fetched_at", "html")
    assert_same_rows(
        collect_rows(read_pages(spark, folder), *columns),
        collect_rows(snapshots_df, *columns),
    )


def test_save_pages_writes_one_file_per_page_in_shared_directories(spark, tmp_path):
    assert_pages_round_trip(spark, PAGES, str(tmp_path / "pages"))
    files = [path for path in (tmp_path / "pages").rglob("*") if path.is_file()]
    assert sorted(path.read_bytes().decode() for path in files) == [
        f"{p[-1]}\n" for p in PAGES
    ]
    assert (
        len({path.parent for path in files}) < 3 + spark.sparkContext.defaultParallelism
    )


def test_distributed_listing_matches_text_reader_pages_and_file_ids(spark, tmp_path):
    names = [
        "p",
        "a/b/[1] 100%+é\xa0#?.html",
        "_k=1/p",
        "_skip",
        ".skip",
        "_a/p",
        "p._COPYING_",
    ]
    for name in names:
        page_path = tmp_path / "symbol=A" / name
        page_path.parent.mkdir(parents=True, exist_ok=True)
        page_path.write_bytes(b"\xef\xbb\xbf$1.5 \xff\r\n")
    (tmp_path / "symbol=A" / "unwritten").touch()
    distributed_df = read_pages(spark, str(tmp_path))
    text_reader_df = read_pages(spark, [str(tmp_path)])
    assert not any("symbol=A" in path for path in distributed_df.inputFiles())
    actual, expected = (
        collect_rows(df.selectExpr("* EXCEPT (html)", "hex(html)"))
        for df in (distributed_df, text_reader_df)
    )
    assert len(actual) == 3
    assert_same_rows(actual, expected)


def test_compressed_page_is_read_as_text(spark, tmp_path):
    (tmp_path / "page.html.gz").write_bytes(gzip.compress(b"$1.5\n"))
    assert collect_rows(read_pages(spark, str(tmp_path), "A"), "html") == [("$1.5",)]


def test_pages_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    mount_conf_key = "fs.viewfs.mounttable.pages.link./shared"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_conf_key, tmp_path.as_uri())
    assert_pages_round_trip(spark, PAGES[:3], "viewfs://pages/shared/pages")
