"""Encoding and parsing of WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# The standard profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 31
_RECORD_TERMINATOR = b"\r\n\r\n"


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_as_hex(digest: str | None) -> str | None:
    """Convert a labelled Base32 or Base16 SHA-1 digest to lowercase hex. Return None if it is not SHA-1."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its content length and block digest and omitting None fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join(
            [
                b"WARC/1.1",
                header.encode(),
                _RECORD_TERMINATOR,
                block,
                _RECORD_TERMINATOR,
            ]
        ),
        level,
        _GZIP_WBITS,
    )


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (names lowercased) and content block. Raise `ValueError` if corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        if digest_as_hex(fields.get("warc-block-digest")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the body of an HTTP message, or the entire block for other content types."""
    return (
        block.partition(_RECORD_TERMINATOR)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
