import gzip
import io
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthmark.llm.capture_index import build_capture_index, merge_runs, url_key
from hearthmark.llm.warc import read_archives, write_archives
from hearthmark.llm.warc_records import iter_captures, build_page_record
from hearthmark.runtime import create_small_df
from tests.llm.brute_force import base32_sha1
from tests.llm.support import generate_text, with_clashing_columns

# All pages are synthetic; one payload mimics a WARC record to test record boundary parsing.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\x00"
PAGES = [
    (-1, "http://example.com/a", "<p>same</p>"),
    (2, "http://example.com/b\r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, None),
    (4, "", ""),
    (5, "https://example.org/é", FAKE_WARC_RECORD),
    (5, "https://example.org/é", FAKE_WARC_RECORD),
    (6, "http://example.org/long", generate_text(1, 200_000)),
]


def create_pages_df(spark, rows, extra_schema: str = ""):
    return create_small_df(
        spark, rows, f"page_id bigint, url string, html string{extra_schema}"
    )


@pytest.mark.parametrize(
    "least, revisits", [(0, {2: -1, 4: 3}), (11, {2: -1}), (12, {})]
)
def test_archive_round_trip_deduplicates_payloads(spark, tmp_path, least, revisits):
    pages_df = with_clashing_columns(
        create_pages_df(spark, [*PAGES, (None, "http://x", "no id")])
    )
    path = str(tmp_path / "a 100% crawl")
    write_archives(pages_df, path, min_revisit_bytes=least)
    actual_rows = sorted(
        read_archives(spark, path).collect(), key=lambda row: row.page_id
    )
    for row, (page_id, _, html) in zip(actual_rows, PAGES, strict=True):
        payload = (html or "").encode()
        assert (row.page_id, row.payload_bytes) == (page_id, len(payload))
        assert row.payload_digest == base32_sha1(payload)
        assert (
            row.refers_to == revisits.get(page_id)
            and row.date == "1970-01-01T00:00:00Z"
        )
        expected = ("revisit", None) if page_id in revisits else ("response", payload)
        assert (row.record_type, row.payload) == expected
    assert [row.url for row in actual_rows[1:5]] == [
        "http://example.com/b%0D%0AWARC-Type:%20forged",
        "about:blank",
        "about:blank",
        "https://example.org/%C3%A9",
    ]


def test_capture_index_is_sorted_across_runs_and_ranges(spark, tmp_path):
    def make_page(page_id: int) -> tuple:
        url = (
            f"http://www.site{page_id % 7}.example/"
            if page_id % 2
            else "https://hot.example"
        )
        fetched_at = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(
            hours=page_id * 37 % 50
        )
        return (
            page_id,
            url,
            f"version {page_id % 9}",
            fetched_at if page_id % 10 else None,
        )

    crawl_df = create_pages_df(spark, map(make_page, range(150)), ", fetched timestamp")
    manifest_df = write_archives(
        crawl_df, str(tmp_path), time_col="fetched", archive_bytes=3000
    )
    assert manifest_df.count() > 8
    index = sorted(
        build_capture_index(spark, str(tmp_path), run_rows=6, range_rows=20).collect()
    )
    keys = [(row.url_key, row.timestamp, row.archive, row.offset) for row in index]
    assert [row.position for row in index] == list(range(150)) and keys == sorted(keys)
    assert sorted(row.page_id for row in index) == list(range(150))
    assert {row.timestamp for row in index if row.page_id == 1} == {"20240302130000"}
    capture_counts = Counter()
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_number == capture_counts[row.url_key]
        gzip_member = (tmp_path / row.archive).read_bytes()[row.offset :][: row.length]
        assert f"\r\nPage-ID: {row.page_id}\r\n".encode() in gzip.decompress(
            gzip_member
        )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(create_pages_df(spark, []), str(tmp_path)).count() == 0
    assert build_capture_index(spark, str(tmp_path)).count() == 0


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://WWW.Example.com:443/A/?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://user@blog.example.com.:8080", "com,example,blog:8080)/"),
        ("http://example.com?", "com,example)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_rejects_truncated_archives():
    record = build_page_record(
        1, "http://example.com", "2024-01-01T00:00:00Z", b"text", None
    )
    for truncated in (record[:-5], gzip.compress(gzip.decompress(record)[:-5])):
        with pytest.raises(ValueError, match=f"byte {len(record)}"):
            list(iter_captures(io.BytesIO(record + truncated)))
