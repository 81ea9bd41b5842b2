import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyworks.llm import queries
from tallyworks.llm.capture_index import loser_tree_merge, url_key, write_capture_index
from tallyworks.llm.warc import (
    format_record,
    iter_gzip_members,
    parse_record,
    read_archives,
    read_crawl,
    write_archives,
)
from tests.llm.samples import documents, random_text
from tests.support import collect_sorted, inject_task_failures

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWL_TIME = datetime(2024, 3, 10, 2, 30)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
@settings(deadline=None, database=None)
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://user@WWW.Example.org:443/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://m.example.org.:8080", "org,example,m:8080)/"),
        ("http://[::1]:80?a", "[::1])/?a"),
        ("urn:page:7", "urn:page:7"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip_despite_task_failures(spark, tmp_path):
    # Synthetic pages, including a payload that mimics a WARC record and a URL that injects a header.
    fake_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = random_text(1, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/ü x\r\nWARC-Type: x", fake_record),
        (4, "u", long_text),
    ]
    rows += [rows[3], (5, "u", long_text), (5, "u", long_text), (None, "u", "left out")]
    manifest = write_archives(
        inject_task_failures(documents(spark, *rows, columns=PAGES_SCHEMA)),
        str(tmp_path),
        CRAWL_TIME,
        0,
        500,
    )
    records = read_archives(spark, str(tmp_path))
    escaped_url = "http://a.example/%C3%BC%20x%0D%0AWARC-Type:%20x"
    assert collect_sorted(
        records,
        "page_id",
        "url",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ) == [
        (1, "urn:page:1", None, 0, digest(b""), b""),
        (2, "urn:page:2", 1, 0, digest(b""), None),
        (3, escaped_url, None, 37, digest(fake_record.encode()), fake_record.encode()),
        *[
            (
                4,
                "u",
                None,
                len(long_text),
                digest(long_text.encode()),
                long_text.encode(),
            )
        ]
        * 2,
        *[(5, "u", 4, len(long_text), digest(long_text.encode()), None)] * 2,
    ]
    assert sum(count for (count,) in collect_sorted(manifest, "n_records")) == 7

    headers = {}
    for page_id, name, offset, length in collect_sorted(
        records, "page_id", "file", "offset", "length"
    ):
        record = gzip.decompress(
            (tmp_path / name).read_bytes()[offset : offset + length]
        ).decode()
        headers[page_id] = dict(
            line.split(": ", 1) for line in record.split("\r\n\r\n")[0].splitlines()[1:]
        )
    assert headers[5]["WARC-Refers-To"] == headers[4]["WARC-Record-ID"]
    assert headers[3]["WARC-Date"] == "2024-03-10T02:30:00Z"


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    rows = [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    write_archives(
        documents(spark, *rows, columns=PAGES_SCHEMA),
        str(tmp_path),
        CRAWL_TIME,
        min_revisit_bytes=3,
    )
    assert [
        original_id
        for _, original_id in collect_sorted(
            read_archives(spark, str(tmp_path)), "page_id", "refers_to"
        )
    ] == [
        *[None] * 3,
        2,
    ]


def test_corrupt_or_truncated_record_raises():
    record = format_record(1, "u", "2024-01-01T00:00:00Z", b"payload", None)
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"\npayload", b"\nchanged"))
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_gzip_members(pa.BufferReader(gzip.compress(record)[:-3])))


def test_captures_stay_ordered_when_hot_url_spans_many_partitions(
    many_partitions, tmp_path
):
    rng, spark = random.Random(0), many_partitions
    urls = ["http://hot.example/", "https://WWW.hot.example"] * 10 + [
        f"http://{n}.example/" for n in range(30)
    ]
    rows = [
        (
            n,
            rng.choice(urls),
            f"v{n % 3 and n}",
            CRAWL_TIME + timedelta(rng.randrange(9)),
        )
        for n in range(600)
    ]
    pages_df = documents(
        spark,
        *rows,
        (600, urls[0], "", None),
        columns=f"{PAGES_SCHEMA}, fetched timestamp_ntz",
    )
    write_archives(pages_df, str(tmp_path), col("fetched"), archive_bytes=20_000)
    index = write_capture_index(
        read_archives(spark, str(tmp_path), payloads=False), str(tmp_path), 50
    )

    captures = [
        (url_key(url), f"{fetched_at.isoformat()}Z", page_id)
        for page_id, url, _, fetched_at in rows
    ]
    capture_counts, expected = Counter(), []
    for position, capture in enumerate(
        sorted([*captures, ("example,hot)/", "1970-01-01T00:00:00Z", 600)])
    ):
        capture_counts[capture[0]] += 1
        expected.append((position, capture_counts[capture[0]], *capture))
    assert (
        collect_sorted(
            index, "position", "capture_no", "url_key", "captured_at", "page_id"
        )
        == expected
    )
    assert (
        max(Counter(pq.read_table(tmp_path / "index")["part"].to_pylist()).values())
        < 100
    )


def test_empty_input_returns_empty_index(spark, tmp_path):
    documents(spark, columns=PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.warc_capture_index(spark, str(tmp_path)).isEmpty()


def test_job_indexes_every_sample_page(spark, sample_dir):
    first_id_by_html, expected = {}, []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = page["html"].encode()
        original_id = first_id_by_html.setdefault(page["html"], page["page_id"])
        type_and_ref = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        expected.append((page["page_id"], len(payload), digest(payload), *type_and_ref))
    assert [
        row[:5] for row in collect_sorted(queries.warc_capture_index(spark, sample_dir))
    ] == expected


def make_third_party_record(
    kind: str, block: bytes, date: str = "2020-01-01T00:00:00Z", **extra_fields: str
) -> bytes:
    """Build a synthetic WARC record in the format written by third-party crawlers."""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": date,
        "Content-Length": len(block),
    }
    fields |= {
        "WARC-Target-URI": "<http://a.example/>",
        "Content-Type": "application/http; msgtype=response",
    }
    fields |= {name.replace("_", "-"): value for name, value in extra_fields.items()}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.0\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def test_reads_third_party_captures(spark, tmp_path):
    chunked_body = b"2\r\nhi\r\n0\r\n\r\n"
    digest_header = {"WARC_Payload_Digest": f"sha1:{digest(b'hi')}"}
    hex_digest = f"sha256:{hashlib.sha256(b'hi').hexdigest()}"
    records = [
        make_third_party_record("warcinfo", b"software: none"),
        make_third_party_record("request", b"GET / HTTP/1.1\r\n\r\n"),
        make_third_party_record(
            "response",
            b"HTTP/1.0 200 OK\nServer: \xe9\n\nhi",
            WARC_Payload_Digest=hex_digest,
        ),
        make_third_party_record(
            "response",
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked_body,
            **digest_header,
        ),
        make_third_party_record(
            "revisit", b"", "2020-01-01T00:00:00.25Z", **digest_header
        ),
        make_third_party_record(
            "revisit", b"HTTP/1.1 304 Not Modified\r\nContent-Length: many\r\n\r\n"
        ),
        make_third_party_record("resource", b"a\n\nb", Content_Type="text/plain"),
    ]
    (tmp_path / "day 1").mkdir()
    (tmp_path / "notes.txt").write_text("not an archive")
    assert read_crawl(spark, str(tmp_path)).isEmpty()
    (tmp_path / "day 1" / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    captures = read_crawl(spark, str(tmp_path)).orderBy("offset").collect()
    assert {row[:3] for row in captures} == {
        (None, "http://a.example/", "2020-01-01T00:00:00Z")
    }
    assert [
        (row.record_type, row.payload_bytes, row.payload_digest, row.payload)
        for row in captures
    ] == [
        ("response", 2, digest(b"hi"), b"hi"),
        ("response", len(chunked_body), digest(chunked_body), chunked_body),
        ("revisit", None, digest(b"hi"), None),
        ("revisit", None, None, None),
        ("resource", 4, digest(b"a\n\nb"), b"a\n\nb"),
    ]


@pytest.mark.parametrize(
    "member",
    [
        make_third_party_record("warcinfo", b"x") * 2,
        make_third_party_record("response", b"0123456")[:-6],
    ],
)
def test_gzip_member_must_contain_one_complete_record(member):
    with pytest.raises(ValueError, match="exactly one gzip member"):
        parse_record(member)


def test_capture_history_spans_archives_from_multiple_crawlers(spark, tmp_path):
    crawl_dir = tmp_path / "crawls"
    timestamps = [f"2024-03-{9 + n % 3:02d}T02:30:00Z" for n in range(150)]
    write_archives(
        documents(
            spark, (2**62 + 1, "https://www.a.example", "hi"), columns=PAGES_SCHEMA
        ),
        f"{crawl_dir}/own",
        CRAWL_TIME,
    )
    for name in ("a.warc.gz", "b.warc.gz"):
        (crawl_dir / name).write_bytes(
            b"".join(
                gzip.compress(make_third_party_record("revisit", b"", timestamp))
                for timestamp in timestamps
            )
        )
    index = queries.crawl_index(spark, str(crawl_dir)).orderBy("position").collect()
    assert [(row.position, row.capture_no) for row in index] == [
        (n, n + 1) for n in range(301)
    ]
    assert index.pop(100).page_id == 2**62 + 1
    assert index == sorted(
        index, key=lambda row: (row.captured_at, row.file, row.offset)
    )
