"""Serialisation and parsing of WARC records (ISO 28500)."""

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_VERSION = b"WARC/1.1"
_MAX_HEADER_BYTES = 1 << 20


class CorruptRecord(ValueError):
    """Raised when the next record in a stream is malformed or truncated."""


class Record(NamedTuple):
    """A WARC record: raw header bytes, header fields keyed by lowercase name, and content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    @classmethod
    def of(cls, fields: dict[str, str | None], block: bytes) -> "Record":
        """Build a record, omitting fields set to ``None``. Fields must not contain line breaks."""
        fields = {name: value for name, value in fields.items() if value is not None}
        fields["Content-Length"] = str(len(block))
        lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        header = _VERSION + f"\r\n{lines}\r\n".encode()
        return cls(
            header, {name.lower(): value for name, value in fields.items()}, block
        )

    def to_bytes(self) -> bytes:
        return self.head + self.block + b"\r\n\r\n"

    def http_parts(self) -> tuple[str | None, bytes]:
        """Return the HTTP header (``None`` if the block is not an HTTP message) and the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(b"\r\n\r\n")
        return header.decode("latin-1"), payload


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream, delimiting blocks by ``Content-Length``."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptRecord(f"expected a record, found {line[:40]!r}")
        header = line
        while line.strip(b"\r\n"):
            line = stream.readline(_MAX_HEADER_BYTES)
            header += line
            if not line.endswith(b"\n") or len(header) > _MAX_HEADER_BYTES:
                raise CorruptRecord("a header does not end")
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptRecord("a header gives no length")
        yield Record(
            header, fields, _read_exactly(stream, int(fields["content-length"]))
        )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    parts = (line.partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in parts}


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    # Read in chunks so a corrupt length cannot force an allocation far larger than the file.
    chunks = []
    while length:
        chunks.append(stream.read(min(length, 1 << 24)))
        if not chunks[-1]:
            raise CorruptRecord("a block is cut off")
        length -= len(chunks[-1])
    return b"".join(chunks)
