"""Test WARC bundle round trips, file format and random access."""

import io
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.comparing import assert_same_rows
from tests.llm.corpus import pages, prose, with_conflicting_columns
from wickline.llm.warc import (
    fetch_records,
    read_index,
    read_records,
    resolve_revisits,
    write_archive,
)
from wickline.llm.warc.seekable import FrameReader

ROWS = [
    (page_id, f"http://example.org/{page_id}", f"<p>{prose(page_id, 150)} é</p>")
    for page_id in range(120)
]


@pytest.fixture
def archive(spark, tmp_path) -> str:
    write_archive(
        pages(spark, ROWS).coalesce(1),
        f"{tmp_path}/an archive",
        frame_bytes=8000,
        bundle_bytes=30_000,
    )
    return f"{tmp_path}/an archive"


def test_round_trip_ignores_partially_written_bundles(spark, archive):
    Path(archive, "bundles", "half-written.warc.zst").write_bytes(b"\x28\xb5\x2f\xfd")
    records = read_records(spark, archive).select("page_id", "url", "payload")
    assert_same_rows(
        records, [(page_id, url, html.encode()) for page_id, url, html in ROWS]
    )


def test_seek_table_and_index_locate_every_record(spark, archive):
    index = read_index(spark, archive).collect()
    assert len({row.bundle for row in index}) > 2
    assert max(row.frame for row in index) > 2 and any(row.offset for row in index)
    for row in index:
        data = Path(archive, "bundles", row.bundle).read_bytes()
        num_frames, _, seekable_magic = struct.unpack("<IBI", data[-9:])
        seek_table = data[-9 - 8 * num_frames - 8 : -9]
        (skippable_magic, table_size), *sizes = struct.iter_unpack("<II", seek_table)
        assert (seekable_magic, skippable_magic, table_size) == (
            0x8F92EAB1,
            0x184D2A5E,
            8 * num_frames + 9,
        )
        start = sum(compressed_size for compressed_size, _ in sizes[: row.frame])
        record = zstandard.decompress(data[start : start + sizes[row.frame][0]])[
            row.offset : row.offset + row.length
        ]
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{row.record_id}>".encode()
        )
        assert record.endswith(ROWS[row.page_id][2].encode() + b"\r\n\r\n")


def test_standard_zstd_decoder_reads_entire_bundle(archive):
    def decompress(file: Path) -> bytes:
        return (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(file.read_bytes()), read_across_frames=True)
            .read()
        )

    assert sum(
        decompress(file).count(b"WARC/1.1\r\n")
        for file in Path(archive, "bundles").iterdir()
    ) == len(ROWS)


def test_fetch_records_reads_only_required_frames(spark, archive):
    # Deliberately corrupt the first frame of every bundle.
    for file in Path(archive, "bundles").iterdir():
        file.write_bytes(bytes(200) + file.read_bytes()[200:])
    entries = read_index(spark, archive).filter("frame = 2")
    expected = [
        (row.page_id, ROWS[row.page_id][2].encode()) for row in entries.collect()
    ]
    assert_same_rows(
        fetch_records(entries.union(entries), archive).select("page_id", "payload"),
        expected,
    )
    with pytest.raises(PythonException, match="Zstd"):
        read_records(spark, archive).collect()


def test_resolves_revisits_and_handles_edge_cases(spark, tmp_path):
    long_html = "é" * 2_000_000
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (9, "u", long_html),
        (8, "u", long_html),
        (1, None, None),
        (2, "", ""),
        (None, "a b\r\nX: y", fake_header),
        (3, "u", fake_header),
    ]
    write_archive(
        with_conflicting_columns(pages(spark, [*rows, rows[0], rows[1]])),
        f"{tmp_path}/a",
        min_revisit_bytes=1,
    )
    records = resolve_revisits(read_records(spark, f"{tmp_path}/a"))
    assert_same_rows(
        records.select("page_id", "url", "record_type", "payload_bytes", "refers_to"),
        [
            *[(9, "u", "revisit", 4_000_000, 8), (8, "u", "response", 4_000_000, None)]
            * 2,
            *[(1, None, "response", 0, None), (2, "", "response", 0, None)],
            *[
                (None, "a%20b%0D%0AX:%20y", "response", len(fake_header), None),
                (3, "u", "revisit", len(fake_header), None),
            ],
        ],
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(pages(spark, []), f"{tmp_path}/a")
    assert resolve_revisits(read_records(spark, f"{tmp_path}/a")).collect() == []


@pytest.mark.parametrize("content", [b"", zstandard.compress(b"an ordinary frame")])
def test_rejects_file_without_seek_table(content):
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(content))
