"""Serialize and parse WARC 1.1 records and files in the IIPC Zstandard format.

A file starts with a skippable frame that holds the dictionary. Each record follows in a separate
frame, so it can be read from its offset without decompressing earlier records.
"""

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Values fixed by the WARC and Zstandard specifications.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"

# Placeholder for pages without a URL, since WARC-Target-URI is required.
_UNKNOWN_URL = "urn:x-unknown-url"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_MIN_TRAINING_SAMPLES = 16
_READ_BYTES = 1 << 14


class Capture(NamedTuple):
    """A page to archive. For a revisit, `original_id` is the page with the identical payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    original_id: int | None = None
    original_url: str | None = None


class Record(NamedTuple):
    """A parsed record. A revisit has no payload; `refers_to` is the original's `record_id`."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    refers_to: str | None
    payload: bytes | None


def format_record(capture: Capture, captured_at: datetime) -> bytes:
    """Serialize a page as a response or revisit record. `captured_at` must be in UTC."""
    digest = hashlib.sha256(capture.payload).hexdigest()
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = capture.original_id is not None
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(capture.payload),
    }
    block = _format_header("HTTP/1.1 200 OK", headers) + (
        b"" if is_revisit else capture.payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(capture.page_id, capture.url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(capture.url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": capture.page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                capture.original_id, capture.original_url, digest, date
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(capture.original_url),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def parse_record(record: bytes) -> Record:
    header, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _HEADER_TERMINATOR:
        raise ValueError("a frame doesn't hold exactly one WARC record")
    payload = body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_TERMINATOR)[2]
    page_id = fields.get("warc-page-id")
    url = fields.get("warc-target-uri")
    return Record(
        fields["warc-record-id"],
        fields["warc-type"],
        None if page_id is None else int(page_id),
        None if url == _UNKNOWN_URL else url,
        fields.get("warc-refers-to"),
        None if fields["warc-type"] == "revisit" else payload,
    )


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a compression dictionary of at most `max_bytes` on one or more records."""
    # The trainer rejects too few samples but accepts duplicates, so repeat the records as needed.
    samples = list(records) * -(-_MIN_TRAINING_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _SKIPPABLE_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )


def read_frames(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield each record's offset and decompressed bytes, keeping one record in memory at a time."""
    buffer = stream.read(_SKIPPABLE_HEADER.size)
    offset = 0
    dictionary = None
    if buffer.startswith(_DICTIONARY_FRAME_MAGIC.to_bytes(4, "little")):
        dict_data = stream.read(_SKIPPABLE_HEADER.unpack(buffer)[1])
        buffer, offset = b"", len(buffer) + len(dict_data)
        if dict_data.startswith(zstandard.FRAME_HEADER):
            dict_data = zstandard.decompress(dict_data)
        dictionary = zstandard.ZstdCompressionDict(dict_data)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while buffer := buffer or stream.read(_READ_BYTES):
        decoder = decompressor.decompressobj()
        bytes_read = len(buffer)
        parts = [decoder.decompress(buffer)]
        while not decoder.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(decoder.decompress(chunk))
            bytes_read += len(chunk)
        # Other skippable frames produce no output.
        if record := b"".join(parts):
            yield offset, record
        buffer = decoder.unused_data
        offset += bytes_read - len(buffer)


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _format_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else _UNKNOWN_URL
    )


def _make_record_id(
    page_id: int | None, url: str | None, digest: str, date: str
) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date} {url}')}>"
