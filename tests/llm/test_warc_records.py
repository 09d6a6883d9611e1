"""Tests for WARC parsing, using synthetic records and deliberately corrupted gzip data."""

import gzip
import random

import pytest

from termflock.llm.kernels.warc_records import format_record, parse_records

BLOCKS = [random.Random(size).randbytes(size) for size in (0, 10, 300, 200_000)] + [
    b"x" * 10**6
]
GZIP_MEMBERS = [gzip.compress(format_record({}, block), mtime=0) for block in BLOCKS]


def parse_blocks(*chunks):
    return [block for _, block in parse_records(b"".join(chunks))]


def test_parsing_is_independent_of_gzip_member_boundaries():
    decompressed = b"".join(map(gzip.decompress, GZIP_MEMBERS))
    assert parse_blocks(*GZIP_MEMBERS) == BLOCKS
    assert parse_blocks(gzip.compress(decompressed)) == BLOCKS
    padded_members = [
        gzip.compress(chunk) + b"\0\0\0"
        for chunk in (decompressed[:5], b"", decompressed[5:])
    ]
    assert parse_blocks(*padded_members) == BLOCKS


@pytest.mark.parametrize("place", [0, 2, 10, 100, -8, -1])
def test_corrupt_gzip_member_does_not_affect_other_records(place):
    corrupted = bytearray(GZIP_MEMBERS[2])
    corrupted[place] ^= 0x55
    assert parse_blocks(*GZIP_MEMBERS[:2], corrupted, *GZIP_MEMBERS[3:]) == [
        *BLOCKS[:2],
        None,
        *BLOCKS[3:],
    ]


def test_truncated_gzip_member_is_reported():
    assert parse_blocks(*GZIP_MEMBERS[:3], GZIP_MEMBERS[3][:5000]) == [
        *BLOCKS[:3],
        None,
    ]
    assert parse_blocks(GZIP_MEMBERS[2][:100], *GZIP_MEMBERS[3:]) == [None, *BLOCKS[3:]]
