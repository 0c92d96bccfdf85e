"""Tests for WARC revisit resolution. All records are synthetic, and some are intentionally malformed."""

import gzip
import random
from unittest import mock

from pyspark.sql.functions import col

from playtally.llm import revisits
from playtally.llm.revisits import resolve_revisits
from playtally.llm.urls import canonical_url
from playtally.llm.warc import read_records
from tests.llm.support import index_by_key, table, with_conflicting_columns
from tests.support import session_settings

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)
TAG = 'ETag: "a"'
CHANGED = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def record(warc_type, record_id, url, day, block, fields):
    date = f"2024-01-{day:02}T00:00:00Z" if isinstance(day, int) else day
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {url}",
    ]
    header_lines += [f"WARC-Date: {date}", *fields, f"Content-Length: {len(block)}"]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def response(record_id, path, day, headers=(TAG,), body=None, status=200, fields=()):
    http_header = "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode()
    block = http_header + (record_id.encode() if body is None else body)
    return record(
        "response", record_id, f"http://site.example/{path}", day, block, fields
    )


def revisit(record_id, path, day, headers=(TAG,), fields=(NOT_MODIFIED,)):
    http_header = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return record(
        "revisit",
        record_id,
        f"HTTP://Site.example:80/{path}?utm_source=x#top",
        day,
        http_header,
        fields,
    )


def resolve(spark, records):
    return index_by_key(
        resolve_revisits(
            with_conflicting_columns(
                table(spark, "record binary", [(r,) for r in records])
            )
        ),
        "record_id",
    )


def test_canonicalizes_urls(spark):
    expected = {
        " HTTP://User:pw@Site.Example.:80": "http://site.example/",
        "https://site.example:443/A/./b/../c//d/..?b=2&utm_medium=m&a=%7e&&gclid#x": (
            "https://site.example/A/c//?a=~&b=2"
        ),
        "http://site.example:443/%41%2f%c3%a9%/../x%2Ey?": "http://site.example:443/x.y",
        "http://www.site.example./../%2f%zz/": "http://www.site.example/%2F%zz/",
        "http://[::1]:8080/?utmost=1": "http://[::1]:8080/?utmost=1",
        "dns:site.example": None,
        "": None,
        None: None,
    }
    urls_df = table(spark, "url string", [(url,) for url in expected])
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_resolves_to_latest_preceding_full_response(spark):
    ineligible_responses = [
        response("error", "p", 4, status=500),
        response("truncated", "p", 5, fields=["WARC-Truncated: length"]),
        response("cut off", "p", 6)[:-8],
        response("same instant", "p", 9),
        response("other page", "P", 8),
    ]
    full_responses = [
        response("old", "p", 2),
        response("tie a", "p", 3),
        response("tie b", "p", "2024-01-03T01:00:00+01:00"),
    ]
    revisit_records = [
        revisit("found", "p", 9),
        revisit("early", "p", 1),
        revisit("undated", "p", "yesterday"),
    ]
    ignored_records = [
        None,
        b"",
        b"\xff junk",
        revisit("by digest", "p", 9, fields=["WARC-Profile: other"]),
    ]
    rows = resolve(
        spark,
        (ineligible_responses + full_responses + revisit_records + ignored_records) * 2,
    )
    assert {
        record_id: (row.outcome, row.original_id, row.payload)
        for record_id, row in rows.items()
    } == {
        "found": ("resolved", "tie b", b"tie b"),
        "early": ("no_earlier_response", None, None),
        "undated": ("malformed", None, None),
    }


def test_cache_validators_determine_outcome(spark):
    weak_etag = 'etag: W/"a"'
    later_modified = "Last-Modified: Tue, 02 Jan 2024 00:00:00 GMT"
    cases = [
        ([TAG], [weak_etag], "resolved", "etag"),
        ([weak_etag], [weak_etag], "resolved", "etag"),
        ([weak_etag], [TAG], "validator_mismatch", "etag"),
        ([TAG, CHANGED], ['ETag: "b"', CHANGED], "validator_mismatch", "etag"),
        ([TAG, CHANGED], [CHANGED], "resolved", "last_modified"),
        ([CHANGED], [later_modified], "validator_mismatch", "last_modified"),
        ([], [], "resolved", "none"),
        ([TAG], [], "unverifiable", None),
    ]
    records = [revisit("named", 7, 2, [], [NOT_MODIFIED, "WARC-Refers-To: <full7>"])]
    for i, (original_headers, revisit_headers, *_) in enumerate(cases):
        records += [
            response(f"full{i}", i, 1, original_headers),
            revisit(str(i), i, 2, revisit_headers),
        ]
    rows = resolve(spark, records)
    assert [
        (rows[str(n)].outcome, rows[str(n)].validator) for n in range(len(cases))
    ] == [case[2:] for case in cases]
    assert (rows["named"].outcome, rows["named"].validator) == ("resolved", "refers_to")
    assert all(
        (row.payload is None) == (row.headers is None) == (row.outcome != "resolved")
        for row in rows.values()
    )


def test_updates_only_allowed_headers(spark):
    original_headers = [
        TAG,
        "Content-Length: 4",
        "Content-Encoding: br",
        "Link: <a>",
        "Link: <b>",
        "X-Hop: old",
    ]
    original_headers += ["Server: one\r\n  two"]
    revisit_headers = [
        TAG,
        "content-length: 0",
        "Content-Encoding: gzip",
        "LINK: <c>",
        "Connection: close, X-Hop",
    ]
    revisit_headers += ["X-Hop: new", "Age: 3"]
    headers = resolve(
        spark,
        [
            response("full", "p", 1, original_headers),
            revisit("again", "p", 2, revisit_headers),
        ],
    )["again"].headers
    assert [f"{name}: {value}" for name, value in headers] == [
        *("content-length: 4", "content-encoding: br", "x-hop: old", "server: one two"),
        *('etag: "a"', "link: <c>", "age: 3"),
    ]


def test_skewed_url_is_split_across_partitions_and_matches_brute_force(spark):
    rng = random.Random(0)
    fetches = [
        (f"{n:04}", rng.choice("hhhhhhab"), rng.randint(1, 28)) for n in range(3012)
    ]
    response_fetches = fetches[:12]
    revisit_fetches = fetches[12:]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings), mock.patch.object(
        revisits, "stored", wraps=revisits.stored
    ) as spy:
        rows = resolve(
            spark,
            [response(*fetch) for fetch in response_fetches]
            + [revisit(*fetch) for fetch in revisit_fetches],
        )
        partitioned_df = spy.call_args_list[1].args[0]
        assert (
            max(size for _, size in partitioned_df.groupBy("range").count().collect())
            < 1200
        )
    for record_id, path, day in revisit_fetches:
        candidates = [
            (resp_day, resp_id)
            for resp_id, resp_path, resp_day in response_fetches
            if resp_path == path and resp_day < day
        ]
        _, original_id = max(candidates, default=(0, None))
        assert (rows[record_id].original_id, rows[record_id].payload) == (
            original_id,
            original_id and original_id.encode(),
        )


def test_splits_records_by_content_length_regardless_of_payload(spark, tmp_path):
    bodies = {
        "nested": b"\r\n\r\n" + revisit("inner", "p", 9),
        "large": bytes(range(256)) * 20_000,
        "empty": b"",
    }
    gzip_members = [
        gzip.compress(response(f"full {name}", name, 1, body=body))
        for name, body in bodies.items()
    ]
    (tmp_path / "full.warc.gz").write_bytes(
        b"".join(gzip_members) + gzip_members[1][:50]
    )
    (tmp_path / "again.warc").write_bytes(
        b"".join(revisit(name, name, 2) for name in bodies)
    )
    rows = index_by_key(
        resolve_revisits(read_records(spark, str(tmp_path))), "record_id"
    )
    assert {name: row.payload for name, row in rows.items()} == bodies


def test_handles_empty_input(spark):
    assert resolve(spark, []) == {}
