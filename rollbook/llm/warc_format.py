"""WARC 1.1 record serialization and parsing, and Zstandard framing for ``.warc.zst`` files.

A file may start with a skippable frame containing a compression dictionary, which may itself be compressed. Each
record is stored in its own frame, which allows random access by offset.
"""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

from rollbook.errors import RollbookError

# Magic numbers and mandatory fields of the format.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = {
    "warc-type": r"\S+",
    "warc-record-id": r"<\S+:\S+>",
    "warc-date": r"[0-9]{4}(-[0-9]{2}){0,2}(T[0-9:.]+Z)?",
    "content-length": r"[0-9]{1,18}",
}
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

_BLANK_LINE = b"\r\n\r\n"
_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER)
_MAX_DICTIONARY_BYTES = 16 << 20
# Zstandard data expands by at most about 32,000x, so small chunks bound the overshoot of the record size limit.
_DECODE_CHUNK_BYTES = 2048
_READ_BYTES = 1 << 20


class WarcError(RollbookError):
    """Raised when a frame or record is malformed."""


class WarcRecord(NamedTuple):
    """A record's header fields keyed by lowercase name, payload, and payload size (the original's, for a revisit)."""

    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a complete WARC record as bytes, omitting fields whose value is None."""
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def parse_record(content: bytes) -> WarcRecord:
    """Parse a record, validating its version, header fields, length, terminator and digests."""
    header, _, body = content.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise WarcError(
            f"the record does not end after its Content-Length of {length} bytes"
        )
    block = body[:length]
    _check_digest(fields, "warc-block-digest", block)

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if fields["warc-type"] == "revisit":
        length_match = re.search(
            rb"(?im)^content-length: *([0-9]{1,18})\s*$", http_header
        )
        return WarcRecord(fields, None, int(length_match[1]) if length_match else None)
    if "warc-truncated" not in fields and "warc-segment-number" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, payload, len(payload))


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(_SKIPPABLE_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )


class FrameReader:
    """Iterate over the decompressed frames of a seekable stream. ``offset`` is the start of the current frame."""

    def __init__(self, stream: BinaryIO, largest_record: int):
        self.offset = 0
        self._stream = io.BufferedReader(stream, _READ_BYTES)
        self._largest_record = largest_record

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while header := self._stream.read(_SKIPPABLE_HEADER_BYTES):
                if header.startswith(zstandard.FRAME_HEADER):
                    self._stream.seek(self.offset)
                    yield _decode_frame(
                        self._stream, decompressor, self._largest_record
                    )
                else:
                    magic, content = self._skippable_frame(header)
                    if magic == DICTIONARY_FRAME_MAGIC and self.offset == 0:
                        decompressor = zstandard.ZstdDecompressor(
                            _load_dictionary(content)
                        )
                self.offset = self._stream.tell()
        except zstandard.ZstdError as error:
            raise WarcError(f"the frame is damaged ({error})") from error

    def _skippable_frame(self, header: bytes) -> tuple[int, bytes]:
        magic, length = struct.unpack(
            _SKIPPABLE_HEADER, header.ljust(_SKIPPABLE_HEADER_BYTES, b"\xff")
        )
        if magic not in SKIPPABLE_FRAME_MAGIC_RANGE:
            raise WarcError("no Zstandard frame begins here")
        if (
            length > _MAX_DICTIONARY_BYTES
            or len(content := self._stream.read(length)) < length
        ):
            raise WarcError("the skippable frame is too large or cut off")
        return magic, content


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decode_frame(
            io.BytesIO(content), zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdCompressionDict(content)


def _decode_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the frame at the current position, leaving the stream at the end of that frame."""
    frame_decoder = decompressor.decompressobj()
    content = bytearray()
    while not frame_decoder.eof:
        if not (chunk := stream.read(_DECODE_CHUNK_BYTES)):
            raise WarcError("the frame is cut off")
        content += frame_decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise WarcError(f"the frame holds more than {max_bytes} bytes")
    stream.seek(-len(frame_decoder.unused_data), io.SEEK_CUR)
    return bytes(content)


def _parse_fields(header: bytes) -> dict[str, str]:
    try:
        version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode()).split("\r\n")
    except UnicodeDecodeError as error:
        raise WarcError("the header is not UTF-8") from error
    if version not in VERSIONS:
        raise WarcError("the record does not begin with a known WARC version")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if not colon or not name or " " in name:
            raise WarcError(f"the header line {line[:80]!r} is not a field")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name, pattern in MANDATORY_FIELDS.items():
        if not re.fullmatch(pattern, fields.get(name, "")):
            raise WarcError(f"the field {name} is missing, repeated or malformed")
    if fields["warc-type"] in TYPES_WITH_TARGET and not fields.get("warc-target-uri"):
        raise WarcError("the field warc-target-uri is missing")
    if fields["warc-type"] == "revisit" and not fields.get("warc-profile"):
        raise WarcError("the field warc-profile is missing")
    return fields


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    """Verify ``content`` against a Base32 or hex digest. Digests with unsupported algorithms are skipped."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise WarcError(f"the content does not match its {field_name}")
