"""Write pages as WARC archives and read them back, reassembling segmented records.

All I/O uses Spark's own writer and reader, so any file system that Spark supports will work, and a
failed task leaves no partial archive behind.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    octet_length,
    size,
    struct,
    substring_index,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from termflock.llm.frames import attach, text_key
from termflock.llm.kernels import warc_records
from termflock.llm.kernels.arrays import SLICE_BYTES, split_text_batches
from termflock.plans.checkpoints import scratch_table_with
from termflock.sources.files import find_files, rename_file

HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "origin_id": pa.string(),
        "segment_number": pa.int64(),
        "total_length": pa.int64(),
        "block": pa.binary(),
        "n_segments": pa.int64(),
        "n_copies": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "status": pa.string(),
    }
)
PAYLOAD_COLUMNS = ["payload", "payload_bytes", "payload_digest"]
PAGE_COLUMNS = ["archive", "record_id", "record_type", "page_id", "url", "n_segments"]
REVISIT_WITHOUT_REFERENCE_SQL = (
    "(record_type <=> 'revisit' AND refers_to_record IS NULL)"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for writing archives.

    A block longer than ``segment_bytes`` is split into continuation records, and a file holds no
    more segments than fit in ``archive_bytes``, so reader memory is bounded for any page size.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated.
    """

    segment_bytes: int = 16 * 2**10
    chunk_bytes: int = 4 * 2**10
    archive_bytes: int = 128 * 2**20
    min_revisit_bytes: int = 0

    def __post_init__(self):
        if (
            not 0 < self.segment_bytes <= min(self.archive_bytes, 2**23)
            or self.chunk_bytes < 1
        ):
            raise ValueError(
                "sizes must be positive, and a segment must fit in 8 MiB and a file"
            )


def write_archives(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write a record per row (``page_id``, ``url``, ``html``) to a new directory of ``.warc.gz``.

    Among rows with identical payloads, the row with the largest id becomes a response record and
    the rest become revisit records. Rows tied for the largest id are all responses, and null ids
    sort lowest. A null ``html`` becomes an empty payload, and a null ``url`` becomes
    ``about:blank``. Other columns are ignored. Empty input produces a directory with no records.
    """
    rows = pages.selectExpr("bigint(page_id)", "url", "coalesce(html, '') AS text")
    originals = (
        rows.where(octet_length("text") >= layout.min_revisit_bytes)
        .select(text_key().alias("text_key"), struct("page_id", "url").alias("page"))
        .groupBy("text_key")
        .agg(F.max("page").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    gzip_members = attach(
        rows, originals.drop("n_pages"), text_key=text_key()
    ).mapInArrow(partial(_format_pages, layout, date), "member binary")
    # Each record is a gzip member, which ends in a zero byte if the record is under 16 MiB. That
    # byte is stripped and then restored as the line separator, so the files contain only members.
    max_records_per_file = layout.archive_bytes // layout.segment_bytes
    writer = gzip_members.selectExpr("string(member)").write.option(
        "maxRecordsPerFile", max_records_per_file
    )
    writer.text(path, compression="none", lineSep="\0")
    for file in find_files(pages.sparkSession, f"{path}/part-*.txt"):
        rename_file(pages.sparkSession, file, file.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files at ``path`` into a row per response or revisit, with a decoded ``payload``.

    Segments may span files and appear in any order; only segments are shuffled. A revisit gets the
    payload of its original response, and that response's page id as ``refers_to``. A revisit with
    no record reference resolves to the response with the same digest and the largest page id. Each
    task holds one file in memory at a time.

    Invalid records are not dropped: a ``status`` other than ``ok`` says why a row has no payload.
    It is ``unreadable``, ``missing_segment``, ``wrong_length``, ``bad_framing``, ``wrong_digest``
    or ``missing_original``. Duplicate records produce duplicate rows; segments are deduplicated.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    records, metrics = scratch_table_with(
        files.select("path", "content").mapInArrow(
            _parse_archives, from_arrow_schema(RECORD_SCHEMA)
        ),
        n_unnamed=f"count_if({REVISIT_WITHOUT_REFERENCE_SQL})",
    )
    reassembled = _reassemble_segments(records.where("origin_id IS NOT NULL"))
    all_records = records.where("origin_id IS NULL").unionByName(reassembled)
    return _resolve_revisits(
        _resolve_references_by_digest(all_records)
        if metrics["n_unnamed"]
        else all_records
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble and decode segmented records. Duplicates are decoded once and share the result."""
    reassembled, metrics = scratch_table_with(
        _reassemble(segments).mapInArrow(
            _decode_reassembled, from_arrow_schema(RECORD_SCHEMA)
        ),
        n_repeated="count_if(n_copies > 1)",
    )
    if not metrics["n_repeated"]:
        return reassembled
    duplicated = reassembled.where("n_copies > 1").select(
        "origin_id", "n_segments", *PAYLOAD_COLUMNS, "status"
    )
    first_segments = segments.where("segment_number = 1")
    copies = attach(first_segments, duplicated, "inner", origin_id=col("origin_id"))
    return reassembled.where("n_copies <= 1").unionByName(copies)


def _reassemble(segments: DataFrame) -> DataFrame:
    """Return one row per ``origin_id`` with its ordered blocks and a validation ``status``."""
    header = when(col("segment_number") == 1, struct(*PAGE_COLUMNS, "stated_digest"))
    grouped = segments.groupBy("origin_id").agg(
        expr("array_sort(collect_set(struct(segment_number, block))) AS parts"),
        F.max("total_length").alias("stated_length"),
        F.min(header).alias("head"),
        count(header).alias("n_copies"),
    )
    status_sql = """CASE
        WHEN parts.segment_number != sequence(1L, size(parts)) OR stated_length IS NULL
            THEN 'missing_segment'
        WHEN aggregate(parts, 0L, (total, part) -> total + length(part.block)) != stated_length
            THEN 'wrong_length'
        ELSE 'ok' END AS status"""
    validated = grouped.selectExpr(
        "origin_id", "head.*", "n_copies", "parts.block AS blocks", status_sql
    )
    return validated.withColumns(
        {"record_id": col("origin_id"), "n_segments": size("blocks")}
    )


def _resolve_references_by_digest(records: DataFrame) -> DataFrame:
    original_record_id = F.max(struct("page_id", "record_id"))["record_id"].alias(
        "refers_to_record"
    )
    originals = (
        records.where("payload_digest IS NOT NULL")
        .groupBy("payload_digest")
        .agg(original_record_id)
    )
    digest = substring_index(upper("stated_digest"), ":", -1)
    resolved = attach(
        records.where(REVISIT_WITHOUT_REFERENCE_SQL), originals, payload_digest=digest
    )
    return records.where(f"NOT {REVISIT_WITHOUT_REFERENCE_SQL}").unionByName(resolved)


def _resolve_revisits(records: DataFrame) -> DataFrame:
    is_revisit = expr("record_type <=> 'revisit' AND status = 'ok'")
    revisits = records.where(is_revisit)
    responses = records.where(~is_revisit)
    referenced_ids = revisits.selectExpr("refers_to_record AS record_id").distinct()
    valid_responses = responses.where("status = 'ok'")
    originals = attach(
        valid_responses, referenced_ids, "left_semi", record_id=col("record_id")
    )
    originals = originals.select(
        "record_id", col("page_id").alias("refers_to"), *PAYLOAD_COLUMNS
    )
    resolved = attach(
        revisits,
        originals.dropDuplicates(["record_id"]),
        record_id=col("refers_to_record"),
    )
    status_sql = "if(payload_bytes IS NULL, 'missing_original', 'ok') AS status"
    return responses.selectExpr(
        *PAGE_COLUMNS, "bigint(NULL) AS refers_to", *PAYLOAD_COLUMNS, "status"
    ).union(
        resolved.selectExpr(*PAGE_COLUMNS, "refers_to", *PAYLOAD_COLUMNS, status_sql)
    )


def _format_pages(
    layout: ArchiveLayout, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in split_text_batches(batches):
        records = (
            record
            for page in pages.to_pylist()
            for record in _format_page(layout, date, page)
        )
        gzip_members = [_gzip(record)[:-1] for record in records]
        yield pa.record_batch({"member": pa.array(gzip_members, pa.binary())})


def _gzip(record: bytes) -> bytes:
    if len(record) >= 2**24:
        raise ValueError("the header of a record is too long")
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=warc_records.GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def _format_page(layout: ArchiveLayout, date: str, page: dict) -> Iterator[bytes]:
    payload = page["text"].encode()
    original = page["original"] or page
    digest = warc_records.payload_digest(payload)

    def build_record_id(row: dict) -> str:
        return warc_records.record_id(f"{row['page_id']} {digest} {row['url']}")

    url = UNSAFE_IN_URI.sub(lambda match: quote(match[0]), page["url"] or "about:blank")
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original["page_id"] == page["page_id"]:
        block = HTTP_RESPONSE_HEADER + warc_records.encode_chunked(
            payload, layout.chunk_bytes
        )
        yield from warc_records.format_segments(fields, block, layout.segment_bytes)
    else:
        fields["WARC-Type"] = "revisit"
        fields |= {
            "WARC-Refers-To": build_record_id(original),
            "WARC-Profile": REVISIT_PROFILE,
        }
        yield warc_records.format_record(fields, HTTP_RESPONSE_HEADER)


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batch_records(
        _build_record_row(path.as_py(), fields, block)
        for files in batches
        for path, content in zip(files["path"], files["content"])
        for fields, block in warc_records.parse_records(content.as_py())
        if block is None
        or fields.get("warc-type") in ("response", "revisit", "continuation")
    )


def _build_record_row(
    archive: str, fields: dict[str, str], block: bytes | None
) -> dict:
    record = {
        "archive": archive,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": warc_records.parse_int64(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
        "n_segments": 1,
        "status": "unreadable" if block is None else "ok",
    }
    if block is None or record["record_type"] == "revisit":
        return record
    if "warc-segment-number" not in fields:
        return _decode_payload(record, block)
    return record | {
        "origin_id": fields.get("warc-segment-origin-id") or record["record_id"] or "",
        "segment_number": warc_records.parse_int64(fields["warc-segment-number"]) or 0,
        "total_length": warc_records.parse_int64(
            fields.get("warc-segment-total-length")
        ),
        "block": block,
    }


def _decode_reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batch_records(
        (
            _decode_payload(record, b"".join(record["blocks"]))
            if record["status"] == "ok"
            else record
        )
        for batch in batches
        for record in batch.to_pylist()
    )


def _decode_payload(record: dict, block: bytes) -> dict:
    payload = warc_records.extract_http_payload(block)
    if payload is None:
        return record | {"status": "bad_framing"}
    digest = warc_records.payload_digest(payload)
    sha1_match = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", (record["stated_digest"] or "").upper()
    )
    if sha1_match and sha1_match[1] != digest:
        return record | {"status": "wrong_digest"}
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _batch_records(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += len(record.get("payload") or record.get("block") or b"") + 1024
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
