"""Parse the headers and payload of an archived HTTP response and decode the payload to text."""

from __future__ import annotations

import codecs
import re
import zlib
from contextlib import suppress

from postlake.llm.warc import HeaderFields

# A response with no media type is also treated as HTML.
HTML_TYPES = ("", "application/xhtml+xml", "text/html")

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE_PATTERN = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15}) *(?:;[^\r\n]*)?\r?\n")
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_BE: "utf-16",
    codecs.BOM_UTF16_LE: "utf-16",
}
# Browsers scan this many leading bytes for a charset declaration.
_SNIFFED_BYTES = 1024


class PayloadDecodeError(ValueError):
    """Raised when a payload cannot be decoded to text; the message gives the reason."""


class Response:
    """A parsed HTTP response. For non-HTTP input, ``status`` is None and ``body`` is the input."""

    def __init__(self, message: bytes):
        raw_headers, *rest = _HEADER_END_PATTERN.split(message, maxsplit=1)
        self.fields = HeaderFields(
            raw_headers.decode("latin-1") if raw_headers.startswith(b"HTTP/") else ""
        )
        status_match = _STATUS_LINE_PATTERN.match(self.fields.first_line)
        self.status = int(status_match[1]) if status_match else None
        self.body = b"".join(rest) if status_match else message
        is_chunked = "chunked" in self.fields.get("Transfer-Encoding", "").lower()
        self.payload = _decode_chunked_body(self.body) if is_chunked else self.body
        self.media_type = (
            self.fields.get("Content-Type", "").partition(";")[0].strip().lower()
        )

    def characters(self, max_bytes: int) -> str:
        """Decompress and decode the payload using its BOM, header or markup charset, else UTF-8."""
        data = self._unpacked(max_bytes)
        bom_charsets = [
            charset
            for bom, charset in _BYTE_ORDER_MARKS.items()
            if data.startswith(bom)
        ]
        header_charsets = _CHARSET_PATTERN.findall(self.fields.get("Content-Type", ""))
        for charset in (
            bom_charsets
            or header_charsets
            or _CHARSET_PATTERN.findall(data[:_SNIFFED_BYTES].decode("latin-1"))
        ):
            with suppress(LookupError, UnicodeError):
                # Browsers decode ASCII and ISO-8859-1 as their superset, Windows-1252.
                use_cp1252 = codecs.lookup(charset).name in ("ascii", "iso8859-1")
                return data.decode(
                    "cp1252" if use_cp1252 else charset, errors="replace"
                )
        return data.decode(errors="replace")

    def _unpacked(self, max_bytes: int) -> bytes:
        encoding = self.fields.get("Content-Encoding", "").lower()
        if encoding in ("", "identity"):
            return self.payload
        if encoding in ("deflate", "gzip", "x-gzip"):
            # Try a gzip or zlib header first, then raw deflate, which some servers send.
            for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
                with suppress(zlib.error):
                    data = zlib.decompressobj(window_bits).decompress(
                        self.payload, max_bytes + 1
                    )
                    if len(data) > max_bytes:
                        raise PayloadDecodeError(
                            f"unpacks to more than {max_bytes} bytes"
                        )
                    return data
        raise PayloadDecodeError(f"cannot unpack {encoding}")


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode as many chunks as possible. Some crawlers store the body already dechunked."""
    chunks, position = [], 0
    while header := _CHUNK_SIZE_PATTERN.match(body, position):
        position = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body
