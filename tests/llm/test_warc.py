import base64
import gzip
import hashlib
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskloom.llm.capture_index import index_captures, loser_tree_merge, url_key
from riskloom.llm.queries import CRAWL_TIME, archived_pages
from riskloom.llm.warc import (
    CorruptArchiveError,
    read_manifest,
    read_records,
    write_archives,
)
from tests.llm.corpus import generate_text, load_sample_table
from tests.support import (
    assert_rows_equal,
    collect_column,
    data_dir,
    collect_rows,
    table,
)

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_records(
    pages: dict[int, str | None], min_revisit_bytes: int = 0
) -> list[tuple]:
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(pages.items())
    }
    max_id_by_payload = {
        body: n for n, body in payloads.items() if len(body) >= min_revisit_bytes
    }
    records = []
    for page_id, body in payloads.items():
        original_id = max_id_by_payload.get(body, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        records.append((page_id, len(body), digest, *type_and_ref))
    return records


@given(st.lists(st.lists(st.text("abc", max_size=3))))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    merged = loser_tree_merge([iter(sorted(run)) for run in runs])
    assert list(merged) == sorted(line for run in runs for line in run)


def test_surt_key_canonicalizes_urls():
    assert (
        url_key("https://me@WWW.Example.org:443/A?y=1&x=2#top")
        == "org,example)/a?x=2&y=1"
    )
    assert url_key("http://m.example.org:8080") == "org,example,m:8080)/"
    assert url_key("no scheme\n") == "no%20scheme%0a)/"


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, min_revisit_bytes):
    # Synthetic pages whose content mimics WARC headers and record delimiters.
    rows = [
        (1, "http://a/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (2, None, None),
    ]
    rows += [(3, "", ""), (4, "http://é/ 😀", "é😀\0"), (5, "http://b/", "é😀\0")]
    rows += [(6, "http://c/", generate_text(1, 300_000)), (7, "http://d/", "z")]
    bad_id_rows = [rows[3], (7, "http://d/", "a"), (None, "http://e/", "z")]
    pages = table(spark, rows + bad_id_rows, PAGES_SCHEMA).withColumns(
        {"digest": lit(1), "payload": lit(2)}
    )
    folder = str(tmp_path / "with space")
    captures = index_captures(
        write_archives(pages, folder, CRAWL_TIME, min_revisit_bytes)
    )
    html_by_id = {page_id: text for page_id, _, text in rows}
    assert_rows_equal(
        captures.select(RECORD_COLUMNS), expected_records(html_by_id, min_revisit_bytes)
    )
    for capture in captures.filter("record_type = 'response'").collect():
        record = next(read_records(capture.archive, capture.offset))
        assert record.payload == (html_by_id[capture.page_id] or "").encode()


def test_captures_are_globally_sorted_and_hot_url_spans_range_partitions(
    spark, tmp_path
):
    rows = [
        (n, f"http://{'hot' if n % 2 else n % 97}.example/", f"page {n % 700}", time)
        for n in range(4000)
        for time in [CRAWL_TIME + timedelta(hours=n * 7919 % 1000) if n else None]
    ]
    pages = table(spark, rows, f"{PAGES_SCHEMA}, seen timestamp").repartition(3)
    manifest = write_archives(pages, str(tmp_path), "seen", archive_bytes=300_000)
    captures = index_captures(manifest, range_lines=600).orderBy("range", "position")
    capture_counts, expected = Counter(), []
    timestamps = [
        f"{time:%Y%m%d%H%M%S}" if time else "19700101000000" for *_, time in rows
    ]
    for key, timestamp in sorted(zip((url_key(row[1]) for row in rows), timestamps)):
        capture_counts[key] += 1
        expected.append((key, timestamp, capture_counts[key]))
    assert manifest.count() > 3
    assert collect_rows(captures["url_key", "timestamp", "capture_no"]) == expected
    assert (
        len(set(collect_column(captures.filter("url_key = 'example,hot)/'"), "range")))
        > 2
    )
    assert_rows_equal(
        captures.select(RECORD_COLUMNS),
        expected_records({row[0]: row[2] for row in rows}),
    )


def test_archives_are_standard_gzip_corruption_raises_and_orphan_files_are_ignored(
    spark, tmp_path
):
    write_archives(
        table(spark, [(1, "http://a/", "hello")], PAGES_SCHEMA),
        str(tmp_path),
        CRAWL_TIME,
    )
    (archive,) = Path(tmp_path).rglob("*.warc.gz")
    content = gzip.decompress(archive.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith(b"Content-Length: 5\r\n\r\nhello\r\n\r\n")

    # Simulate corrupt orphan files that a failed task might leave behind.
    orphan_path = archive.with_name("stray.warc.gz")
    for corrupt_bytes in (
        archive.read_bytes()[:-9],
        gzip.compress(content.replace(b"hello", b"jello")),
    ):
        orphan_path.write_bytes(corrupt_bytes)
        with pytest.raises(CorruptArchiveError):
            list(read_records(str(orphan_path)))
    assert index_captures(read_manifest(spark, str(tmp_path))).count() == 1


def test_empty_input_returns_no_captures(spark, tmp_path):
    manifest = write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path), CRAWL_TIME)
    assert index_captures(manifest).count() == 0


def test_sample_report_matches_source_pages(spark):
    expected = expected_records(load_sample_table("pages", "page_id", "html"))
    assert_rows_equal(
        archived_pages(spark, data_dir("sf0.001")).select(RECORD_COLUMNS), expected
    )
