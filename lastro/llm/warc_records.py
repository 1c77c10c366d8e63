"""Read and write WARC 1.1 records, with one gzip member per record to allow random access."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

VERSION = "WARC/1.1"
HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PLACEHOLDER_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 13
_URL = re.compile(
    r"(https?)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


class WarcRecord(NamedTuple):
    """A record's header fields and content block, with the offset and length of its gzip member."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, omitting fields that are None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def parse_records(archive: memoryview) -> Iterator[WarcRecord]:
    """Yield the records of an archive. Raise `ValueError` on a corrupt or truncated record."""
    offset = 0
    while offset < len(archive):
        raw, length = _decompress_gzip_member(archive[offset:])
        header, _, body = raw.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        content_length = int(fields.get("Content-Length", -1))
        if version != VERSION or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"No {VERSION} record at byte {offset}")
        yield WarcRecord(fields, body[:content_length], offset, length)
        offset += length


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP header that precedes a response payload or forms a revisit's entire block."""
    fields = (
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}"
    )
    return b"HTTP/1.1 200 OK\r\n" + fields.encode() + _BLANK_LINE


def parse_http_block(block: bytes) -> tuple[int, bytes]:
    """Return the declared Content-Length and the payload of an HTTP block."""
    header, _, payload = block.partition(_BLANK_LINE)
    return int(re.search(rb"\nContent-Length: (\d+)", header)[1]), payload


def escape_target_uri(url: bytes | None) -> str:
    """Percent-encode a URL's spaces, control characters and non-ASCII bytes for use in a header."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def to_surt_key(uri: str) -> str:
    """Canonicalize a URL to a SURT key, such as `com,example)/a?x=1&y=2`.

    The key ignores case, scheme, user info, a leading `www.`, a default port, trailing slashes,
    query parameter order and the fragment. Anything but an HTTP(S) URL is returned unchanged.
    """
    if not (url_match := _URL.fullmatch(uri.lower())):
        return uri
    scheme, host, port, path, query = url_match.groups("")
    authority = ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))
    if port not in ("", _DEFAULT_PORTS[scheme]):
        authority += f":{port}"
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    return f"{authority}){path.rstrip('/') or '/'}{'?' if sorted_query else ''}{sorted_query}"


def _decompress_gzip_member(data: memoryview) -> tuple[bytes, int]:
    """Decompress the first gzip member in `data` and return its content and compressed length."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    output_chunks = []
    bytes_read = 0
    while not decompressor.eof:
        if not (chunk := data[bytes_read : bytes_read + _READ_BYTES]):
            raise ValueError("The last record is cut off")
        try:
            output_chunks.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise ValueError(f"A record is damaged: {error}") from error
        bytes_read += len(chunk)
    return b"".join(output_chunks), bytes_read - len(decompressor.unused_data)
