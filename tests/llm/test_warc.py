import gzip
import random

from termflock.llm import warc
from termflock.llm.kernels.warc_records import (
    format_record,
    format_segments,
    parse_records,
)
from termflock.plans.layout import create_df_from_rows
from tests.comparing import assert_same_rows
from tests.llm.brute_force import digest
from tests.llm.corpus import prose, with_colliding_columns


def test_round_trip_with_segments_split_across_files(spark, tmp_path, either_plan):
    long_text = prose(random.Random(0), 3000, "fr")
    # Synthetic payload that mimics WARC headers and HTTP chunk framing.
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\x00🙂"
    pages = [
        (1, long_text),
        (3, long_text),
        (None, long_text),
        (4, None),
        (5, ""),
        (-6, warc_like_text),
    ]
    pages += [(7, "x"), (8, long_text + "!")] * 2
    rows = [
        (page_id, html and "http://é.example/a b\r\nX: y", html)
        for page_id, html in pages
    ]
    pages_df = with_colliding_columns(
        create_df_from_rows(spark, rows, "page_id long, url string, html string")
    )
    layout = warc.ArchiveLayout(segment_bytes=701, chunk_bytes=97, archive_bytes=7010)
    warc.write_archives(pages_df, f"{tmp_path}/crawl", layout)

    files = list((tmp_path / "crawl").glob("part-*.warc.gz"))
    decompressed = [gzip.decompress(file.read_bytes()) for file in files]
    assert len(files) > 5 and all(
        data.endswith(b"\r\n\r\n") for data in decompressed if data
    )
    assert (
        max(len(block) for data in decompressed for _, block in parse_records(data))
        == 701
    )
    result_df = warc.read_archives(spark, f"{tmp_path}/crawl")
    urls = {row.url for row in result_df.collect()}
    assert urls == {"about:blank", "http://é.example/a%20b%0D%0AX:%20y"}
    revisits = {1: 3, None: 3, 4: 5}
    assert_same_rows(
        result_df.select(
            "page_id", "record_type", "refers_to", *warc.PAYLOAD_COLUMNS, "status"
        ).collect(),
        [
            (
                page_id,
                "revisit" if page_id in revisits else "response",
                revisits.get(page_id),
            )
            + (payload := (html or "").encode(), len(payload), digest(payload), "ok")
            for page_id, html in pages
        ],
    )


def test_corrupt_records_are_flagged_without_affecting_valid_records(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\n\r\n"
    message = (
        http_header
        + b"5;note=x\r\nhello\r\nA\r\n, archive!\r\n0\r\nExpires: never\r\n\r\n"
    )

    def make_fields(record_id, **overrides):
        required = {
            "WARC-Date": "2024-01-01T00:00:00Z",
            "WARC-Target-URI": "http://example.org/",
        }
        return (
            {"WARC-Type": "response", "WARC-Record-ID": record_id}
            | required
            | overrides
        )

    def make_segments(record_id):
        return list(format_segments(make_fields(record_id), message, 20))

    # Every case except the first is deliberately corrupted.
    records = make_segments("shuffled")[::-1] + make_segments("shuffled")[1:3]
    records += make_segments("no end")[:-1] + make_segments("no start")[1:]
    records += make_segments("gap")[:2] + make_segments("gap")[3:]
    records += [
        segment.replace(b"l-Length: ", b"l-Length: 1")
        for segment in make_segments("too short")
    ]
    records += [
        format_record(make_fields("framing"), message.replace(b"A\r\n", b"9\r\n")),
        format_record(
            make_fields("altered", **{"WARC-Payload-Digest": "sha1:" + "A" * 32}),
            message,
        ),
        b"stray\r\nbytes\r\n",
        format_record(
            make_fields("orphan", **{"WARC-Type": "revisit", "WARC-Refers-To": "gap"}),
            http_header,
        ),
        format_record(
            make_fields("ignored", **{"WARC-Type": "request"}),
            b"GET / HTTP/1.1\r\n\r\n",
        ),
    ]
    truncated_record = format_record(make_fields("cut"), message)[:-20]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + truncated_record)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    result_df = warc.read_archives(spark, str(tmp_path)).select(
        "record_id", "status", "payload"
    )
    error_statuses = dict.fromkeys(["no end", "no start", "gap"], "missing_segment") | {
        "too short": "wrong_length",
        "framing": "bad_framing",
        "altered": "wrong_digest",
        "orphan": "missing_original",
        "cut": "unreadable",
        None: "unreadable",
    }
    expected = [
        (record_id, status, None) for record_id, status in error_statuses.items()
    ]
    expected += [("shuffled", "ok", b"hello, archive!")]
    assert_same_rows(result_df.collect(), expected)


def test_heavily_duplicated_record_is_reassembled_once(spark, tmp_path, monkeypatch):
    reassembled_dfs = []
    original_reassemble = warc._reassemble

    def reassemble_spy(segments):
        reassembled_dfs.append(original_reassemble(segments))
        return reassembled_dfs[-1]

    monkeypatch.setattr(warc, "_reassemble", reassemble_spy)
    pages_df = spark.range(900).selectExpr("least(id, 2) AS page_id", "'u' AS url")
    pages_df = pages_df.selectExpr("*", "repeat(string(page_id), 250) AS html")
    layout = warc.ArchiveLayout(segment_bytes=100, archive_bytes=50_000)
    warc.write_archives(pages_df, f"{tmp_path}/crawl", layout)
    grouped = warc.read_archives(spark, f"{tmp_path}/crawl").groupBy(
        "page_id", "payload", "status"
    )
    expected = [
        (0, b"0" * 250, "ok", 1),
        (1, b"1" * 250, "ok", 1),
        (2, b"2" * 250, "ok", 898),
    ]
    assert_same_rows(grouped.count().collect(), expected)
    assert [len(row.blocks) for row in reassembled_dfs[0].collect()] == [4, 4, 4]


def test_revisit_without_refers_to_is_resolved_by_digest(spark, tmp_path):
    def make_record(record_type, page_id, payload):
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{page_id}>",
            "WARC-Page-ID": page_id,
        }
        fields["WARC-Payload-Digest"] = f"sha1:{digest(payload)}"
        return format_record(
            fields, b"HTTP/1.1 200 OK\r\n\r\n" + payload * (record_type == "response")
        )

    pages = [("response", 1, b"a"), ("response", 2, b"a")]
    pages += [("revisit", 3, b"a"), ("revisit", 4, b"b")]
    (tmp_path / "a.warc").write_bytes(b"".join(make_record(*page) for page in pages))
    result_df = warc.read_archives(spark, str(tmp_path))
    expected = [(1, None, b"a", "ok"), (2, None, b"a", "ok"), (3, 2, b"a", "ok")]
    expected += [(4, None, None, "missing_original")]
    assert_same_rows(
        result_df.select("page_id", "refers_to", "payload", "status").collect(),
        expected,
    )
