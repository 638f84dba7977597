"""Tests for WARC parsing and revisit resolution. All records are synthetic, and some are deliberately malformed."""

import bz2
import gzip
import random
import zlib

import pytest
from pyspark.sql.functions import col, crc32, length

from starfit.llm.warc.records import parse_records, read_records
from starfit.llm.warc.revisits import resolve_revisits
from starfit.llm.warc.urls import canonicalise_url
from starfit.sources.tables import create_small_table
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows, settings


def make_warc_record(
    record_id, url, seconds, status, headers=(), payload=b"", fields=(), kind=None
):
    http_header = "\r\n".join([f"HTTP/1.1 {status} Whatever", *headers, "", ""])
    block = http_header.encode("latin-1") + payload if status else b""
    warc_header_lines = [
        "WARC/1.1",
        f"WARC-Type: {kind or ('revisit' if status in (304, None) else 'response')}",
        f"WARC-Record-ID: {record_id}",
        *([f"WARC-Target-URI: {url}"] if url else []),
        "WARC-Date: "
        + (
            "never"
            if seconds is None
            else f"2024-05-01T10:{seconds // 60:02}:{seconds % 60:02}Z"
        ),
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_header_lines, "", ""]).encode() + block


def parse_and_resolve_revisits(spark, records):
    return resolve_revisits(
        with_clashing_columns(
            parse_records(create_small_table(spark, zip(records), "record binary"))
        )
    )


def test_canonicalises_url_variants(spark):
    cases = [
        (
            "HTTPS://user@WWW.Example.COM:443/a/./b/../%7ex%2f?z=1&utm_source=x&a=2#top",
            "example.com/a/~x%2F?a=2&z=1",
        ),
        ("http://example.com", "example.com/"),
        ("http://example.com.:80?&gclid=1", "example.com/"),
        ("http://example.com:443/A//b/", "example.com:443/A//b/"),
        ("http://m.example.com/../../a/..", "m.example.com/"),
        ("http://example.com/a/b/..?q=%zz%", "example.com/a/?q=%zz%"),
        ("dns:Example.com", "dns:Example.com"),
        ("", ""),
        (None, None),
    ]
    df = create_small_table(spark, cases, "url string, expected string")
    assert_rows(df.select("url", canonicalise_url(col("url"))), cases)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_splits_files_into_records_by_content_length(spark, tmp_path, pack):
    payloads = [
        b"",
        b"\xff\xfe\r\n\r\n" + make_warc_record("inner", "http://x", 0, 200),
        bytes(range(256)) * 9000,
    ]
    records = [
        make_warc_record(
            n, "<http://é.example/>", n, 200, ["X: caf\xe9", " au lait"], p
        )
        for n, p in enumerate(payloads)
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(pack(record + b"\r\n\r\n") for record in records)
    )
    actual_df = parse_records(read_records(spark, str(tmp_path)))
    actual_df = actual_df.selectExpr("url", "headers[0].value", "payload")
    assert_rows(
        actual_df,
        [("http://é.example/", "café au lait", payload) for payload in payloads],
    )


def test_reads_files_of_any_size_and_name_from_hadoop_filesystem(spark, tmp_path):
    nested_record = b"\r\n\r\n" + make_warc_record("inner", "http://x", 0, 200)
    records = [
        make_warc_record(
            n,
            "http://x",
            n,
            200,
            payload=random.Random(n).randbytes(2**20) + nested_record,
        )
        for n in range(70)
    ]
    (tmp_path / "empty.warc").write_bytes(b"")
    records.append(
        make_warc_record("compressible", "http://x", 0, 200, payload=b"again " * 9000)
    )
    (tmp_path / "other codec.warc.bz2").write_bytes(bz2.compress(records[-1]))
    (tmp_path / "small").write_bytes(records[0])
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1:3]))
    )
    (tmp_path / "not packed.warc.gz").write_bytes(records[3] + b"\r\n")
    (tmp_path / "100% of a crawl+.warc").write_bytes(b"\r\n\r\n".join(records[4:-1]))
    mount_conf = {"fs.viewfs.mounttable.archive.link./crawl": tmp_path.as_uri()}
    with settings(spark, {**mount_conf, "spark.sql.files.maxPartitionBytes": "1m"}):
        actual_df = read_records(spark, "viewfs://archive/crawl")
        assert actual_df.sparkSession is spark
        assert_rows(
            actual_df.select(length("record"), crc32("record")),
            [(len(r), zlib.crc32(r)) for r in records],
        )


def test_honours_content_length_for_long_values_and_oversized_records(spark, tmp_path):
    payload = b"." * 3000 + b"\r\n\r\n" + make_warc_record("inner", "http://x", 0, 200)
    zero_padded, regular, overflowing = (
        make_warc_record(record_id, "http://x", 0, 200, payload=payload)
        for record_id in "abc"
    )
    zero_padded = zero_padded.replace(b"Content-Length: ", b"Content-Length: 000000", 1)
    overflowing = overflowing.replace(
        b"Content-Length: ", b"Content-Length: " + b"9" * 30, 1
    )
    (tmp_path / "crawl.warc").write_bytes(
        b"\r\n\r\n".join([zero_padded, regular, overflowing])
    )
    actual_df = parse_records(read_records(spark, str(tmp_path))).select(
        "record_id", "status", "is_truncated", "payload"
    )
    assert_rows(
        actual_df, [(record_id, 200, record_id == "c", payload) for record_id in "abc"]
    )
    actual_df = parse_records(read_records(spark, str(tmp_path), max_record_bytes=1000))
    assert_rows(
        actual_df.select("record_id", "status", "is_truncated"),
        [(record_id, 200, True) for record_id in "abc"],
    )


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert_rows(resolve_revisits(parse_records(read_records(spark, str(tmp_path)))), [])


def test_truncated_file_keeps_earlier_records(spark, tmp_path):
    intact, to_truncate = (
        gzip.compress(make_warc_record(record_id, "http://x", 0, 200))
        for record_id in ("whole", "broken")
    )
    (tmp_path / "crawl.warc.gz").write_bytes(intact + to_truncate[:40])
    actual_df = parse_records(read_records(spark, str(tmp_path)))
    assert_rows(
        actual_df.select("record_id", "is_truncated"), [("whole", False), (None, True)]
    )


def test_revisit_resolution_checks_validators_and_handles_edge_cases(spark):
    url = "http://example.com/"
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    profile_prefix = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
    other_records = [
        *[make_warc_record("full", url, 10, 200, ['ETag: "1"', last_modified], b"page")]
        * 3,
        make_warc_record("a tie", url, 10, 200, ['ETag: "1"'], b"loses by its id"),
        make_warc_record("error", url, 11, 500, ['ETag: "1"'], b"oops"),
        make_warc_record(
            "truncated", url, 12, 200, ['ETag: "1"'], b"pa", ["WARC-Truncated: length"]
        ),
        make_warc_record("cut short", url, 13, 200, ['ETag: "1"'], b"page")[:-1],
        make_warc_record("undated", url, None, 200),
        make_warc_record("nowhere", None, 1, 200),
        make_warc_record("weak", url + "weak", 10, 200, ['ETag: W/"1"'], b"weak page"),
        make_warc_record(
            "same digest",
            url,
            20,
            200,
            fields=[profile_prefix + "identical-payload-digest"],
            kind="revisit",
        ),
        *[
            None,
            b"",
            b"\xff\r\n\r\n",
            b"WARC/1.1\r\nContent-Length: -5\r\n\r\nHTTP/1.1 200",
        ],
    ]
    cases = [
        (
            make_warc_record("", "https://WWW.example.com#x", 20, 304, ['etag:"1"']),
            "confirmed",
            b"page",
        ),
        (
            make_warc_record("", url, 20, 304, ['ETag: W/"1"'], kind="response"),
            "confirmed",
            b"page",
        ),
        (make_warc_record("", url, 20, 304, [last_modified]), "confirmed", b"page"),
        *[(make_warc_record("", url, 20, 304), "assumed", b"page")] * 2,
        (
            make_warc_record(
                "", url, 20, None, fields=[profile_prefix + "server-not-modified"]
            ),
            "assumed",
            b"page",
        ),
        (
            make_warc_record("", url, 20, 304, ['ETag: "2"', last_modified]),
            "validator_mismatch",
            None,
        ),
        (
            make_warc_record("", url, 20, 304, [last_modified.replace("01", "08")]),
            "validator_mismatch",
            None,
        ),
        (
            make_warc_record("", url + "weak", 20, 304, ['ETag: W/"1"']),
            "confirmed",
            b"weak page",
        ),
        (
            make_warc_record("", url + "weak", 20, 304, ['ETag: "1"']),
            "validator_mismatch",
            None,
        ),
        *[
            (make_warc_record("", *url_and_time, 304), "no_original", None)
            for url_and_time in [(url, 10), (url, None), (None, 20), ("x", 20)]
        ],
    ]
    revisit_records = [
        case[0].replace(b"Record-ID: ", b"Record-ID: %d" % n)
        for n, case in enumerate(cases)
    ]
    actual_df = parse_and_resolve_revisits(
        spark, other_records + revisit_records
    ).select("record_id", "outcome", "payload")
    assert_rows(actual_df, [(str(n), *case[1:]) for n, case in enumerate(cases)])
    assert_rows(parse_and_resolve_revisits(spark, []), [])


def test_resolves_large_payload_without_truncation(spark):
    payload = random.Random(0).randbytes(6 * 2**20)
    actual_df = parse_and_resolve_revisits(
        spark,
        [
            make_warc_record("a", "http://x", 1, 200, payload=payload),
            make_warc_record("b", "http://x", 2, 304),
        ],
    )
    assert_rows(
        actual_df.select(length("payload"), crc32("payload")),
        [(len(payload), zlib.crc32(payload))],
    )


def test_merges_only_allowed_headers(spark):
    original_headers = [
        "Content-Length: 4",
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: old",
        "Vary: *",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "set-cookie: c",
        "Set-Cookie: d",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
    ]
    (row,) = parse_and_resolve_revisits(
        spark,
        [
            make_warc_record("a", "http://x", 1, 200, original_headers),
            make_warc_record("b", "http://x", 2, 304, revisit_headers),
        ],
    ).collect()
    expected = [
        *original_headers[:2],
        *original_headers[4:],
        *revisit_headers[1:3],
        revisit_headers[-1],
    ]
    assert [f"{name}: {value}" for name, value in row.headers] == [
        line.lower() for line in expected
    ]


def test_skewed_url_is_salted_and_matches_brute_force(spark, plan_log):
    rng = random.Random(0)
    urls = ["http://hot"] * 8 + [f"http://{n}" for n in range(8)]
    responses = [(rng.randrange(300), f"full {n}", rng.choice(urls)) for n in range(40)]
    revisits = [
        (rng.randrange(900), f"again {n}", rng.choice(urls)) for n in range(9000)
    ]
    records = [
        make_warc_record(record_id, url, seconds, 200, payload=record_id.encode())
        for seconds, record_id, url in responses
    ]
    records += [
        make_warc_record(record_id, url, seconds, 304)
        for seconds, record_id, url in revisits
    ]
    expected = []
    for seconds, record_id, url in revisits:
        _, original_id, _ = max(
            (
                response
                for response in responses
                if response[2] == url and response[0] < seconds
            ),
            default=[None] * 3,
        )
        expected.append((record_id, original_id, original_id and original_id.encode()))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_rows(
            parse_and_resolve_revisits(spark, records).select(
                "record_id", "original_id", "payload"
            ),
            expected,
        )
    assert [plan for plan in plan_log.plans() if "_salt" in plan]
