"""Low-level serialisation and parsing of Zstandard-compressed WARC files.

A file may start with a skippable frame containing a dictionary, which may itself be compressed. Each record is then one
regular frame, so it can be decoded from just its offset and the dictionary. Other skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# The format's magic numbers, in on-disk byte order.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
SKIPPABLE_MAGICS = frozenset(struct.pack("<I", 0x184D2A50 + n) for n in range(16))

REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
MAX_DICTIONARY_BYTES = 16 << 20

_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_FIELD_FORMS = {
    "content-length": re.compile(r"[0-9]{1,18}"),
    "warc-record-id": re.compile(r"<[^\s<>]+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
}
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_REPEATED_BYTE_BLOCK, _SEARCH_BYTES = 1, 1 << 16


class WarcError(ValueError):
    """Raised for an invalid frame or record."""


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, HTTP headers (for HTTP messages) and the payload."""

    fields: dict[str, str]
    http_headers: bytes | None
    payload: bytes


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, checking its version, fields, length and digests. Repeated fields are comma-joined."""
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError("unknown version line")
    fields: dict[str, str] = {}
    for match in map(_FIELD.fullmatch, lines):
        if not match:
            raise WarcError("malformed header line")
        name = match[1].lower()
        value = match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    record_type = fields.get("warc-type")
    for name in (
        *REQUIRED_FIELDS,
        *["warc-target-uri"] * (record_type in TYPES_WITH_TARGET),
    ):
        if not fields.get(name):
            raise WarcError(f"missing {name}")
        if name in _FIELD_FORMS and not _FIELD_FORMS[name].fullmatch(fields[name]):
            raise WarcError(f"malformed {name}")
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise WarcError("content-length does not match the block")

    block = payload = body[:length]
    http_headers = None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    _check_digest(fields, "warc-block-digest", block)
    # Revisit, truncated and segmented records do not contain the full payload that the digest covers.
    if record_type != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_headers, payload)


def read_records(
    stream: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, int, Record | WarcError]]:
    """Yield the offset, compressed size and record of each frame in a seekable file, buffering one frame at a time.

    Corrupt data yields an error in place of a record, and reading resumes at the next frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset = stream.tell() - len(magic)
        try:
            if magic in SKIPPABLE_MAGICS:
                (size,) = struct.unpack("<I", _read_exactly(stream, 4))
                if magic == DICTIONARY_MAGIC and offset == 0:
                    decompressor = _load_dictionary(stream, size)
                else:
                    for skipped in range(0, size, _SEARCH_BYTES):
                        _read_exactly(stream, min(size - skipped, _SEARCH_BYTES))
                continue
            content = _decompress(
                decompressor,
                _read_frame(stream, magic, max_record_bytes),
                max_record_bytes,
            )
        except (WarcError, zstandard.ZstdError) as error:
            yield offset, _seek_frame(stream, offset + 1) - offset, WarcError(
                str(error)
            )
            continue
        try:
            record = parse_record(content)
        except WarcError as error:
            record = error
        yield offset, stream.tell() - offset, record


def _load_dictionary(stream: BinaryIO, size: int) -> zstandard.ZstdDecompressor:
    if size > MAX_DICTIONARY_BYTES:
        raise WarcError("dictionary too large")
    content = _read_exactly(stream, size)
    if content.startswith(FRAME_MAGIC):
        content = _decompress(
            zstandard.ZstdDecompressor(), content, MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _read_frame(stream: BinaryIO, magic: bytes, limit: int) -> bytes:
    """Read one frame by walking its block headers, since frames do not store their compressed length."""
    if magic != FRAME_MAGIC:
        raise WarcError("not a Zstandard frame")
    frame = bytearray(magic + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        header = _read_exactly(stream, 3)
        size, flags = divmod(int.from_bytes(header, "little"), 8)
        block_type, is_last = divmod(flags, 2)
        frame += header + _read_exactly(
            stream, 1 if block_type == _REPEATED_BYTE_BLOCK else size
        )
        if len(frame) > limit + zstandard.BLOCKSIZE_MAX:
            raise WarcError("record too large")
    return bytes(frame + _read_exactly(stream, 4 * has_checksum))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    if zstandard.frame_content_size(frame) > limit:
        raise WarcError("record too large")
    return decompressor.decompress(frame, max_output_size=limit)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(content := stream.read(size)) < size:
        raise WarcError("truncated frame")
    return content


def _seek_frame(stream: BinaryIO, start: int) -> int:
    """Seek to the first frame magic number at or after ``start``, or to EOF if none, and return that offset."""
    stream.seek(start)
    while FRAME_MAGIC not in (window := stream.read(_SEARCH_BYTES)):
        if len(window) < _SEARCH_BYTES:
            return stream.tell()
        stream.seek(stream.tell() - len(FRAME_MAGIC) + 1)
    return stream.seek(stream.tell() - len(window) + window.index(FRAME_MAGIC))


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify a base32 or hexadecimal digest. Digests with an unknown algorithm are skipped."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in _DIGESTS:
        actual = hashlib.new(algorithm, content).digest()
        if expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
            actual
        ).decode().lower().rstrip("="):
            raise WarcError(f"{name} does not match")
