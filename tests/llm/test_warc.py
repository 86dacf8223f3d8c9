"""Tests that WARC archives round-trip losslessly and follow the format specification."""

import io
import struct
from datetime import datetime
from random import Random

import pytest
import zstandard
from pyspark.sql import functions as F

from shareledger.llm import jobs, warc_format
from shareledger.llm.jobs_sql import ARCHIVED_PAGES
from shareledger.llm.warc import (
    WriteOptions,
    _sample_captures,
    read_archives,
    write_archives,
)
from tests.llm.samples import prose, sql_rows
from tests.support import make_df, collect_sorted

PAGE = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 6, 1)
LONG_TEXT = prose(Random(1), 600_000)
# Synthetic pages. One URL attempts to inject a header into its WARC record.
PAGES = [
    (9, "http://a.example/9", "é" * 50),
    (3, "http://a.example/3", "é" * 50),
    (None, None, "é" * 50),
    (4, "", "x" * 99),
    (5, "http://a.example/\r\nWARC-Type: revisit", "x" * 99),
    (6, "http://a.example/é", None),
    (7, "http://a.example/7", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (8, "http://a.example/8", LONG_TEXT),
    (8, "http://a.example/8", LONG_TEXT),
]


def test_edge_case_pages_round_trip(spark, tmp_path):
    output_dir = str(tmp_path / "with space%20")
    colliding_df = make_df(spark, PAGE, PAGES).withColumns(
        {name: F.lit(1) for name in ("payload", "first", "key")}
    )
    assert (
        sum(
            row.records
            for row in write_archives(colliding_df, output_dir, CAPTURE_TIME).collect()
        )
        == 9
    )
    records_df = read_archives(spark, output_dir)
    assert collect_sorted(records_df, "page_id", "url", "record_type", "payload") == [
        (3, "http://a.example/3", "response", "é".encode() * 50),
        (4, None, "response", b"x" * 99),
        (5, "http://a.example/%0D%0AWARC-Type:%20revisit", "response", b"x" * 99),
        (6, "http://a.example/é", "response", b""),
        (7, "http://a.example/7", "response", b"\r\n\r\nWARC/1.1\r\n\r\n\x00"),
        *[(8, "http://a.example/8", "response", LONG_TEXT.encode())] * 2,
        (9, "http://a.example/9", "revisit", None),
        (None, None, "revisit", None),
    ]
    original_id = records_df.filter("page_id = 3").first().record_id
    assert (
        collect_sorted(records_df.filter("record_type = 'revisit'"), "refers_to")
        == [(original_id,)] * 2
    )
    with pytest.raises(FileExistsError):
        write_archives(colliding_df, output_dir, CAPTURE_TIME)


def test_record_frames_follow_a_dictionary_that_improves_compression(
    spark, data_dir, tmp_path
):
    pages_df = jobs.read_table(spark, str(data_dir / "sf0.01"), "pages")
    options = WriteOptions(
        dictionary_bytes=16_384, sample_records=100, file_bytes=100_000
    )
    files = write_archives(
        pages_df, str(tmp_path / "out"), CAPTURE_TIME, options
    ).collect()
    assert len(files) > 1
    assert {row.file for row in files} == {
        path.name for path in tmp_path.glob("**/*.warc.zst")
    }

    data = (tmp_path / "out" / files[0].file).read_bytes()
    magic, length = struct.unpack_from("<II", data)
    assert (magic, len(data)) == (0x184D2A5D, files[0].bytes)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + length])
    )
    records_df = read_archives(spark, str(tmp_path / "out")).filter(
        F.col("file") == files[0].file
    )
    offsets = [offset for (offset,) in collect_sorted(records_df, "offset")]
    assert offsets[0] == 8 + length and len(offsets) == files[0].records
    size_without_dictionary = 0
    for start, end in zip(offsets, [*offsets[1:], len(data)]):
        assert (
            zstandard.get_frame_parameters(data[start:end]).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        record = decompressor.decompress(data[start:end], allow_extra_data=False)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        size_without_dictionary += len(zstandard.compress(record, options.level))
    assert len(data) < 0.9 * size_without_dictionary


def test_dictionary_improves_compression_when_all_pages_are_large(spark, tmp_path):
    rng = Random(2)
    header = prose(rng, 3000)
    footer = prose(rng, 3000)
    words = prose(rng, 26_000).split()
    bodies = (" ".join(rng.sample(words, len(words))) for _ in range(40))
    rows = [
        (n, f"http://a.example/{n}", f"{header}{body}{footer}")
        for n, body in enumerate(bodies)
    ]
    assert min(len(html) for _, _, html in rows) > 190_000
    files_df = write_archives(
        make_df(spark, PAGE, rows).coalesce(1), str(tmp_path / "out"), CAPTURE_TIME
    )
    size_without_dictionary = sum(
        len(zstandard.compress(html.encode(), 6)) for _, _, html in rows
    )
    assert files_df.first().bytes < 0.95 * size_without_dictionary


def test_sample_covers_all_page_sizes_within_byte_limit(spark):
    rows = [(n, "u", b"x" * (100 if n % 2 else 300_000)) for n in range(80)]
    captures_df = make_df(spark, "page_id long, url string, payload binary", rows)
    sizes = [
        len(page.payload)
        for page in _sample_captures(captures_df, WriteOptions(sample_bytes=1 << 20))
    ]
    assert set(sizes) == {100, WriteOptions.excerpt_bytes} and sum(sizes) <= 1 << 20
    duplicates_df = make_df(
        spark, "page_id long, url string, payload binary", rows[1:2] * 5000
    )
    assert _sample_captures(duplicates_df, WriteOptions(sample_records=1)) == [
        warc_format.Capture(*rows[1])
    ]


def test_rejects_truncated_file():
    record = warc_format.format_record(
        warc_format.Capture(1, "u", b"text"), CAPTURE_TIME
    )
    dictionary = warc_format.train_dictionary([record], 4096)
    archive = warc_format.build_dictionary_frame(dictionary)
    archive += warc_format.create_record_compressor(dictionary, 3).compress(record)
    assert [decoded for _, decoded in warc_format.read_frames(io.BytesIO(archive))] == [
        record
    ]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc_format.read_frames(io.BytesIO(archive[:-1])))


def test_handles_empty_input_and_ignores_failed_task_output(spark, tmp_path):
    assert write_archives(
        make_df(spark, PAGE, []), str(tmp_path / "out"), CAPTURE_TIME
    ).isEmpty()
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "out" / "_drafts" / "lost.warc.zst").write_bytes(b"half a file")
    assert read_archives(spark, str(tmp_path / "out")).isEmpty()


def test_job_matches_reference_sql(spark, data_dir, tmp_path, no_broadcasts):
    skewed_pages = [
        (100 + n, f"http://b.example/{n}", "same " * 30 if n % 3 else f"own {n}")
        for n in range(90)
    ]
    make_df(spark, PAGE, PAGES + skewed_pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for input_dir in (str(data_dir / "sf0.001"), str(tmp_path)):
        assert collect_sorted(jobs.archive_round_trip(spark, input_dir)) == sql_rows(
            ARCHIVED_PAGES, input_dir
        )
