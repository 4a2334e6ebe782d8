"""Exact round-trip tests for WARC archives and their index. All pages and URLs are synthetic."""

import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from enrichlake.llm import queries
from enrichlake.llm.capture_index import domain_ranges, url_key, url_ranges
from enrichlake.llm.gzip_members import read_members, write_members
from enrichlake.llm.warc import WebArchive
from enrichlake.llm.warc_records import (
    CorruptRecordError,
    Page,
    format_record,
    parse_record,
)
from tests.llm.support import LONG_TEXT, NO_COALESCE_CONF, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, assert_rows, configured, create_df, run_sql

NOON = datetime(2024, 7, 14, 12, tzinfo=UTC)
PAGES = [
    (1, "https://www.example.org/a", "<p>same</p>"),
    (1, "https://www.example.org/a", "<p>same</p>"),
    (2, "http://example.org/a#top", "<p>same</p>"),
    (None, "https://blog.example.org:8080/", "<p>same</p>"),
    (3, None, None),
    (4, "", ""),
    (5, "https://example.org/é 🙂\r\nWARC-Type: x", "WARC/1.1\r\n\r\n\x00🙂\r\n\r\n"),
    (6, "https://examples.org/long", LONG_TEXT),
    (None, "not a url", "<p>alone</p>"),
    *((n, "https://busy.example.com/", f"<p>{n}</p>") for n in range(100, 160)),
    *((n, f"https://example.net/{n}", f"<p>{n}</p>") for n in range(200, 240)),
]


def create_pages_df(spark, rows=PAGES):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), b32encode(sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write an archive with many files, blocks and partitions to a path that needs escaping."""
    web_archive = WebArchive(spark, str(tmp_path_factory.mktemp("archive") / "crawl 1"))
    with configured(spark, NO_COALESCE_CONF | LARGE_DATA_CONF):
        web_archive.write(
            create_pages_df(spark), NOON, block_lines=4, max_file_bytes=5000
        )
    return web_archive


def test_writes_one_record_per_row_with_duplicate_payloads_as_revisits(spark, archive):
    refers_to = [None, None, 1, 1, None, 3] + [None] * (len(PAGES) - 6)
    records_df = archive.read_records(archive.find(url_ranges(create_pages_df(spark))))
    assert_rows(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        [
            (
                page_id,
                *payload_length_and_digest(html),
                "revisit" if original_id else "response",
                original_id,
            )
            for (page_id, _, html), original_id in zip(PAGES, refers_to)
        ],
    )


def test_html_round_trips_including_revisits(spark, archive):
    restored_df = archive.read_pages(archive.find(url_ranges(create_pages_df(spark))))
    assert_rows(
        restored_df.drop("url"), [(page_id, html or "") for page_id, _, html in PAGES]
    )


def test_url_lookup_returns_exactly_the_matching_captures(spark, archive):
    urls = [
        "HTTP://Busy.example.com:80",
        "http://example.net/207",
        "//a.aa/",
        "//z.zz/",
    ]
    captures_df = archive.find(
        url_ranges(create_df(spark, "url string", zip(urls * 2)))
    )
    assert_rows(
        captures_df.groupBy("url").count(),
        [(PAGES[9][1], 60), ("https://example.net/207", 1)],
    )


def test_domain_lookup_includes_subdomains_and_excludes_similar_domains(spark, archive):
    captures_df = archive.find(
        domain_ranges(create_df(spark, "domain string", [("example.org",)]))
    )
    assert_rows(
        archive.read_records(captures_df).select("page_id"), zip([1, 1, 2, None, 5])
    )


def test_files_are_standard_gzip_and_block_index_is_sparse(archive):
    def decompress_files(pattern: str) -> list[bytes]:
        return [
            gzip.decompress(path.read_bytes())
            for path in Path(archive.folder).glob(pattern)
        ]

    warc_contents = decompress_files("warc/*.warc.gz")
    shards = sorted(decompress_files("index/*.cdx.gz"))
    assert len(warc_contents) > 2 and all(
        content.startswith(b"WARC/1.1\r\n") for content in warc_contents
    )
    lines = b"".join(shards).split(b"\n")[:-1]
    assert len(shards) > 1 and len(lines) == len(PAGES) and lines == sorted(lines)
    assert b"".join(decompress_files("index/*.idx.gz")).count(b"\n") <= len(
        PAGES
    ) / 4 + len(shards)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out):
    web_archive = WebArchive(spark, out)
    web_archive.write(create_pages_df(spark, PAGES[1:6]), NOON, min_revisit_bytes=1)
    records_df = web_archive.read_records(
        web_archive.find(url_ranges(create_pages_df(spark)))
    )
    expected = [(1, None), (2, 1), (None, 1), (3, None), (4, None)]
    assert_rows(records_df.select("page_id", "refers_to"), expected)


def test_write_raises_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        archive.write(create_pages_df(spark), NOON)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW.Example.org:443/A?z=1&b=2#top": "org,example)/A?b=2&z=1",
        "//a.b.example.org:8080": "org,example,b,a:8080)/",
        "example.org/x y": "org,example)/x%20y",
        None: "about):blank",
    }
    urls_df = create_df(spark, "url string", zip(expected_keys))
    assert_rows(urls_df.select("url", url_key(F.col("url"))), expected_keys.items())


@pytest.mark.parametrize(
    "damage", [(b"hello", b"jello"), (b"hello", b"hell"), (b"C/", b"X/")]
)
def test_parse_raises_on_corrupt_record(damage):
    record, _ = format_record(
        Page(1, "http://example.org"), b"hello", "2024-07-14T12:00:00Z", None
    )
    with pytest.raises(CorruptRecordError):
        parse_record(record.replace(*damage))


def test_failed_task_leaves_no_visible_file_and_can_be_retried(tmp_path):
    def yield_then_fail():
        yield (b"first",)
        raise OSError("lost on purpose")

    with pytest.raises(OSError, match="on purpose"):
        list(write_members(tmp_path.as_uri(), ".gz", yield_then_fail()))
    assert not list(tmp_path.glob("*.gz"))
    locations = list(
        write_members(tmp_path.as_uri(), ".gz", [(b"first",), (b"second",)])
    )
    assert list(read_members(tmp_path.as_uri(), locations[::-1])) == [
        (b"second",),
        (b"first",),
    ]


def test_empty_input_writes_empty_archive(spark, out):
    empty_archive = WebArchive(spark, out)
    empty_archive.write(create_pages_df(spark, []), NOON)
    assert (
        empty_archive.read_records(
            empty_archive.find(url_ranges(create_pages_df(spark)))
        ).collect()
        == []
    )


def test_sample_pages_round_trip(spark, sample_dir):
    _, rows = run_sql(
        sample_dir,
        "SELECT page_id, html, nullif(min(page_id) OVER (PARTITION BY html), page_id) FROM pages",
    )
    assert_rows(
        queries.archive_round_trip(spark, sample_dir),
        [
            (
                page_id,
                *payload_length_and_digest(html),
                "response" if original_id is None else "revisit",
                original_id,
            )
            for page_id, html, original_id in rows
        ],
    )
