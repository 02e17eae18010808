"""Decoders for encodings that can hide secrets, with mappings from decoded to source offsets.

Decoders with a signature pattern never check whether their output looks like text: false matches
decode to noise, which no detection rule or subsequent decoder matches.
"""

from __future__ import annotations

import bz2
import html
import lzma
import re
import zlib
from binascii import a2b_base64
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Literal, NamedTuple
from unicodedata import category, normalize

import zstandard

Span = tuple[int, int]
# Returns the number of bytes left in a text's decoded output budget.
RemainingBytesFn = Callable[[], int]

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# Long base64 lines wrap, as in email and PEM files, and may be indented, as in YAML and XML.
_BASE64_LINE = rf"{_BASE64_CHAR}{{60,}}+\r?\n[ \t]*+"
_BASE64_RUN = re.compile(
    f"(?:{_BASE64_LINE})++{_BASE64_CHAR}*+|{_BASE64_CHAR}{{16,}}+".encode()
)
_LINE_BREAK = re.compile(rb"\s+")
_STANDARD_ALPHABET = bytes.maketrans(b"-_", b"+/")
_BACKSLASH_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}
# Read compressed input in small chunks so that corruption loses little of the preceding output.
_CHUNK_BYTES = 64
# Input lengths at which noise almost never inflates without error, or to text, respectively.
_SURELY_DEFLATED, _SURELY_DEFLATED_TEXT = 256, 16
# Fixed-size part of a ZIP local file header, ending with the file name and extra field lengths.
_ZIP_HEADER_BYTES = 30


class DecodedSegment(NamedTuple):
    """The decoded content of one segment of the input.

    Attributes:
        source: Maps a span of ``content`` to the input span it was decoded from.
    """

    content: bytes
    source: Callable[[int, int], Span]


@dataclass(frozen=True)
class Decoder:
    """Base class for decoders. ``sign`` is a signature pattern found in any input in the encoding.

    A decoder without a signature is tried on every decoded layer.
    """

    name: str
    sign: str | None

    def decode(
        self, content: bytes, remaining_bytes: RemainingBytesFn
    ) -> Iterator[DecodedSegment]:
        """Decode all encoded segments of ``content``. Output may be truncated past ``remaining_bytes``."""
        raise NotImplementedError

    @cached_property
    def _sign(self) -> re.Pattern[bytes]:
        return re.compile(self.sign.encode())


@dataclass(frozen=True)
class EscapeDecoder(Decoder):
    """Decodes single-character escape sequences, keeping the rest of the line as context."""

    meaning: Callable[[bytes], bytes]

    def decode(
        self, content: bytes, remaining_bytes: RemainingBytesFn
    ) -> Iterator[DecodedSegment]:
        end = 0
        while first_escape := self._sign.search(content, end):
            start = content.rfind(b"\n", 0, first_escape.start()) + 1
            end = content.find(b"\n", first_escape.end()) + 1 or len(content)
            yield self._line(content, start, end)

    def _line(self, content: bytes, start: int, end: int) -> DecodedSegment:
        # Track each token's decoded and source start offsets. Literal text and escapes alternate.
        decoded, decoded_offsets, source_offsets = bytearray(), [0], [start]
        for escape in self._sign.finditer(content, start, end):
            for token in (
                content[source_offsets[-1] : escape.start()],
                self.meaning(escape[0]),
            ):
                decoded += token
                decoded_offsets.append(len(decoded))
            source_offsets += escape.span()

        def get_source_span(offset: int) -> Span:
            token = bisect_right(decoded_offsets, offset) - 1
            if token % 2:
                return source_offsets[token], source_offsets[token + 1]
            return (
                position := source_offsets[token] + offset - decoded_offsets[token]
            ), position + 1

        line = bytes(decoded + content[source_offsets[-1] : end])
        return DecodedSegment(
            line,
            lambda first, stop: (
                get_source_span(first)[0],
                get_source_span(stop - 1)[1],
            ),
        )


class Base64Decoder(Decoder):
    """Decodes standard or URL-safe base64, with or without padding.

    A match may start with characters that are not part of the data, such as a URL path, so it is
    decoded at all four alignments.
    """

    def decode(
        self, content: bytes, remaining_bytes: RemainingBytesFn
    ) -> Iterator[DecodedSegment]:
        for match in _BASE64_RUN.finditer(content):
            unwrapped_offsets = [0]
            source_offsets = [match.start()]
            for line_break in _LINE_BREAK.finditer(content, *match.span()):
                unwrapped_offsets.append(
                    unwrapped_offsets[-1] + line_break.start() - source_offsets[-1]
                )
                source_offsets.append(line_break.end())
            encoded = match[0].translate(_STANDARD_ALPHABET, b"\r\n \t")
            for shift in range(4):
                # Drop a single leftover character, which cannot encode a full byte.
                aligned = encoded[
                    shift : len(encoded) - ((len(encoded) - shift) % 4 == 1)
                ]
                get_source_span = partial(
                    self._source, unwrapped_offsets, source_offsets, shift
                )
                yield DecodedSegment(a2b_base64(aligned + b"=="), get_source_span)

    @staticmethod
    def _source(
        unwrapped_offsets: list[int],
        source_offsets: list[int],
        shift: int,
        start: int,
        end: int,
    ) -> Span:
        def get_source_offset(bit_offset: int) -> int:
            char_index = shift + bit_offset // 6
            line_index = bisect_right(unwrapped_offsets, char_index) - 1
            return (
                source_offsets[line_index] + char_index - unwrapped_offsets[line_index]
            )

        return get_source_offset(8 * start), get_source_offset(8 * end - 1) + 1


class Utf16Decoder(Decoder):
    """Decodes ASCII text stored as UTF-16 (interleaved with null bytes), in either byte order."""

    def decode(
        self, content: bytes, remaining_bytes: RemainingBytesFn
    ) -> Iterator[DecodedSegment]:
        for match in self._sign.finditer(content):
            yield DecodedSegment(match[0][::2], partial(self._source, match.start()))

    @staticmethod
    def _source(offset: int, start: int, end: int) -> Span:
        return offset + 2 * start, offset + 2 * end - 1


@dataclass(frozen=True)
class CompressedStreamDecoder(Decoder):
    """Decompresses streams identified by a magic number. Any decoded span maps to the whole stream.

    A truncated or corrupt stream yields the data before the error, and its source span ends where
    the error is detected.
    """

    decompressor: Callable[[], object]

    def decode(
        self, content: bytes, remaining_bytes: RemainingBytesFn
    ) -> Iterator[DecodedSegment]:
        search_offset = 0
        while magic := self._sign.search(content, search_offset):
            inflate_fn = partial(
                self._inflate, content, self._stream_start(magic), remaining_bytes() + 1
            )
            decompressed, end, status = inflate_fn(bytewise_from=len(content))
            if status == "damaged":
                # A failed chunk produces no output, so retry the last chunk byte by byte.
                decompressed, end, _ = inflate_fn(bytewise_from=end - _CHUNK_BYTES)
            search_offset = end if status == "whole" else magic.end()
            if decompressed:
                yield DecodedSegment(
                    decompressed,
                    lambda *_, stream_span=(magic.start(), end): stream_span,
                )

    def _stream_start(self, magic: re.Match[bytes]) -> int:
        return magic.start()

    def _inflate(
        self, content: bytes, start: int, limit: int, bytewise_from: int
    ) -> tuple[bytes, int, Literal["whole", "unfinished", "damaged"]]:
        """Return up to ``limit`` bytes decompressed from ``start``, the end offset and the status."""
        stream = self.decompressor()
        decompressed = bytearray()
        end = start
        try:
            while not stream.eof and end < len(content) and len(decompressed) < limit:
                chunk = content[
                    end : end + (_CHUNK_BYTES if end < bytewise_from else 1)
                ]
                end += len(chunk)
                decompressed += stream.decompress(chunk, limit - len(decompressed))
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            return bytes(decompressed), end, "damaged"
        status = "whole" if stream.eof else "unfinished"
        return bytes(decompressed), end - len(stream.unused_data), status


class ZipMemberDecoder(CompressedStreamDecoder):
    """Decompresses the deflated members of a ZIP archive, such as a JAR or an office document.

    Members are located by their local file headers, so the central directory may be missing. Stored
    members need no decoding, and bzip2 or Zstandard members have their own magic numbers.
    """

    def _stream_start(self, magic: re.Match[bytes]) -> int:
        end = magic.start() + _ZIP_HEADER_BYTES
        lengths = magic.string[end - 4 : end - 2], magic.string[end - 2 : end]
        return end + sum(int.from_bytes(length, "little") for length in lengths)


class RawDeflateDecoder(Decoder):
    """Decodes headerless deflate at the start of a layer, as in SAML redirects and packed scripts.

    Short or repetitive noise can also inflate, even to a repeated hexadecimal digit. To avoid false
    positives, a stream must reach its end or the output limit, and a short one must decode to text.
    """

    def decode(
        self, content: bytes, remaining_bytes: RemainingBytesFn
    ) -> Iterator[DecodedSegment]:
        stream = _raw_deflate_decompressor()
        limit = remaining_bytes() + 1
        try:
            decompressed = stream.decompress(content, limit)
        except zlib.error:
            return
        end = len(content) - len(stream.unused_data or stream.unconsumed_tail)
        is_likely_deflate = end >= _SURELY_DEFLATED or (
            end >= _SURELY_DEFLATED_TEXT and _is_text(decompressed)
        )
        if is_likely_deflate and (stream.eof or len(decompressed) == limit):
            yield DecodedSegment(decompressed, lambda *_: (0, end))


class _ZstandardDecompressor:
    """Adapts Zstandard to the stdlib decompressor interface. A chunk expands to a few MB at most."""

    eof, unused_data = False, b""

    def __init__(self) -> None:
        self._stream = zstandard.ZstdDecompressor().decompressobj()

    def decompress(self, chunk: bytes, limit: int) -> bytes:
        decompressed = self._stream.decompress(chunk)
        self.eof, self.unused_data = self._stream.eof, self._stream.unused_data
        return decompressed[:limit]


def _is_text(content: bytes) -> bool:
    return "".join(content.decode(errors="surrogateescape").split()).isprintable()


def _decode_url_escape(escape: bytes) -> bytes:
    return bytes([int(escape[-2:], 16)])


def _decode_form_escape(escape: bytes) -> bytes:
    return escape.replace(b"+", b" ")


def _decode_unicode_escape(escape: bytes) -> bytes:
    if not escape.isascii():
        character = escape.decode()
        return (
            b""
            if category(character) == "Cf"
            else normalize("NFKC", character).encode()
        )
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    escape_char = escape[1:2]
    digits = escape[2:].strip(b"{}")
    if not digits:
        return _BACKSLASH_ESCAPES.get(escape_char, escape_char)
    if escape_char == b"x":
        return bytes([int(digits, 16)])
    return chr(min(int(digits, 16), 0x10FFFF)).encode(errors="replace")


_raw_deflate_decompressor = partial(zlib.decompressobj, -zlib.MAX_WBITS)

_HEX = "[0-9A-Fa-f]"
# Programming language and HTML escapes, followed by the UTF-8 sequences for full-width ASCII
# and zero-width characters.
_UNICODE_ESCAPES = (
    rf"""\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U{_HEX}{{8}}|u\{{{_HEX}{{1,6}}\}}|[nrt"'/\\])""",
    rf"%u{_HEX}{{4}}|&(?:#[0-9]{{1,7}}|#[xX]{_HEX}{{1,6}}|amp|apos|quot);",
    r"\xEF\xBC[\x81-\xBF]|\xEF\xBD[\x80-\x9E]",
    r"\xC2\xAD|\xE2\x80[\x8B-\x8D]|\xE2\x81\xA0|\xEF\xBB\xBF",
)

DECODERS = (
    # Repeated URL encoding only inserts 25 after the percent sign, so one pass decodes any depth.
    EscapeDecoder("url", f"%(?:25)*{_HEX}{{2}}", _decode_url_escape),
    # Form encoding writes a space as "+", which only affects detection next to ":" or "=".
    EscapeDecoder("form", r"\+[:=]\+?|[:=]\+", _decode_form_escape),
    EscapeDecoder("unicode", "|".join(_UNICODE_ESCAPES), _decode_unicode_escape),
    Utf16Decoder("utf-16", r"(?:[\t-~]\x00){12,}[\t-~]?"),
    Base64Decoder("base64", f"{_BASE64_CHAR}{{16}}"),
    CompressedStreamDecoder(
        "gzip", r"\x1F\x8B\x08", partial(zlib.decompressobj, 16 + zlib.MAX_WBITS)
    ),
    CompressedStreamDecoder("zlib", r"\x78[\x01\x5E\x9C\xDA]", zlib.decompressobj),
    CompressedStreamDecoder("bzip2", "BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    CompressedStreamDecoder("xz", r"\xFD7zXZ\x00", lzma.LZMADecompressor),
    CompressedStreamDecoder("zstd", r"\x28\xB5\x2F\xFD", _ZstandardDecompressor),
    ZipMemberDecoder(
        "zip", r"PK\x03\x04[\x00-\xFF]{4}\x08\x00", _raw_deflate_decompressor
    ),
    RawDeflateDecoder("deflate", None),
)
