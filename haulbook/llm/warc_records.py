"""Encode and parse individual WARC 1.1 (ISO 28500) records, uncompressed or as one gzip member per record."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_READ_BYTES = 1 << 13
_SCAN_BYTES = 1 << 20
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD_LINE = re.compile(rb"([ \t]|[^:\s]+:).*\r\n")


@dataclass(frozen=True)
class Record:
    """A WARC record's header `fields`, keyed by lowercase name, and its content `block`."""

    fields: Mapping[str, str]
    block: bytes


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record to bytes, omitting fields that are None. Field values must not contain line breaks."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields that follow the first line of a WARC or HTTP header."""
    lines = re.sub("\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


class ArchiveReader:
    """Reads records at given offsets of a seekable file."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield `(offset, next_offset)` for each well-formed record that starts in `[start, end)`.

        This includes records embedded in another record's content, such as a nested archive.
        """
        magic = GZIP_MAGIC if self._is_gzip else PLAIN_MAGIC
        for chunk_start in range(start, end, _SCAN_BYTES):
            self._file.seek(chunk_start)
            chunk = self._file.read(
                min(_SCAN_BYTES, end - chunk_start) + len(magic) - 1
            )
            for match in re.finditer(re.escape(magic), chunk):
                if parsed := self.read(chunk_start + match.start(), with_block=False):
                    yield chunk_start + match.start(), parsed[1]

    def read(self, offset: int, with_block: bool = True) -> tuple[Record, int] | None:
        """Return the record at `offset` and the next record's offset, or None if no complete record starts there.

        Headers and blocks have no size limit. Skipping the block with `with_block=False` does not affect validation.
        """
        self._file.seek(offset)
        if not self._is_gzip:
            record = _parse_record(self._file, self._size, with_block)
            return record and (record, self._file.tell())

        decoder = zlib.decompressobj(_GZIP_WBITS)
        content = io.BytesIO()
        try:
            while not decoder.eof and (chunk := self._file.read(_READ_BYTES)):
                content.write(decoder.decompress(chunk))
        except zlib.error:
            return None
        size = content.tell()
        content.seek(0)
        record = _parse_record(content, size, with_block) if decoder.eof else None
        return (
            (record, self._file.tell() - len(decoder.unused_data))
            if record and content.tell() == size
            else None
        )


def _parse_record(stream: BinaryIO, size: int, with_block: bool) -> Record | None:
    """Parse the record at the current position of a stream of `size` bytes, and advance to the end of the record."""
    lines = [stream.read(len(_VERSION_LINES[0]))]
    if lines[0] not in _VERSION_LINES:
        return None
    while _FIELD_LINE.fullmatch(line := stream.readline()):
        lines.append(line)
    fields = parse_fields(b"".join(lines).removesuffix(b"\r\n"))
    if line != b"\r\n" or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        return None
    block_end = stream.tell() + int(fields["content-length"])
    if block_end + len(BLANK_LINE) > size:
        return None
    block = stream.read(block_end - stream.tell()) if with_block else b""
    stream.seek(block_end)
    return Record(fields, block) if stream.read(len(BLANK_LINE)) == BLANK_LINE else None
