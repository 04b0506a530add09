"""Single-step decoders for encodings that can hide a secret, each with a span mapping back to its source text.

Decoded bytes are read as UTF-8, with each invalid byte preserved as a lone surrogate, so binary layers are lossless.

Escapes are decoded only within a window of a few surrounding words, to avoid copying long texts. Mixed escape types are
decoded in a fixed order rather than in every permutation, so the number of layers is the sum of their nesting depths
rather than the product.
"""

import base64
import bz2
import html
import io
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import zstandard

# Maps a span of decoded text to its source span. End offsets are exclusive.
SpanMapper = Callable[[int, int], tuple[int, int]]

COMPRESSED = "compressed"

# The shortest secret is 12 bytes, which encodes to 16 base64 characters or 24 hex characters.
BASE64_RUN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
HEX_RUN = r"(?:[0-9A-Fa-f]{2}){12,}"
BYTE_ESCAPE = r"(?:%|\\x)[0-9A-Fa-f]{2}"
CHARACTER_ESCAPE = (
    r"[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}|\\[\\/\"']"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&[A-Za-z]{2,8};"
)
# Invisible characters (NUL pads ASCII in UTF-16), non-standard spaces, and circled, fullwidth and mathematical variants.
CONFUSABLE_CHARACTER = (
    "[\N{NULL}\N{SOFT HYPHEN}\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
    "\N{NO-BREAK SPACE}\N{EN QUAD}-\N{RIGHT-TO-LEFT MARK}\N{IDEOGRAPHIC SPACE}"
    "\N{CIRCLED LATIN CAPITAL LETTER A}-\N{CIRCLED DIGIT ZERO}"
    "\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}"
    "\N{MATHEMATICAL BOLD CAPITAL A}-\N{MATHEMATICAL MONOSPACE DIGIT NINE}]"
)

_BASE64, _HEX, _ESCAPED, _LOOKALIKE = map(
    re.compile, (BASE64_RUN, HEX_RUN, CHARACTER_ESCAPE, CONFUSABLE_CHARACTER)
)
_ESCAPED_BYTE = re.compile(BYTE_ESCAPE.encode())
_FORM_BYTE = re.compile(rf"{BYTE_ESCAPE}|\+".encode())
_WRAPPED_BASE64 = re.compile(r"\r(?<=[A-Za-z0-9+/]{60}\r)\n|\n(?<=[A-Za-z0-9+/]{60}\n)")
_ANY_ESCAPE = re.compile(
    "|".join(
        [CONFUSABLE_CHARACTER, CHARACTER_ESCAPE, BYTE_ESCAPE, _WRAPPED_BASE64.pattern]
    )
)
_REST_OF_WORD = re.compile(r"\S*", re.ASCII)

# (encoding, prefix, filler): each round of re-escaping inserts one more filler after an escape's prefix.
_DOUBLE_ESCAPES = (("url", "%", "25"), ("escape", "&", "amp;"))

# Magic bytes of gzip/zlib, bzip2, xz and Zstandard streams, each mapped to a decompressor with an output size limit.
_DECOMPRESSORS: dict[bytes, Callable[[bytes, int], bytes]] = {
    rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]": lambda data, limit: zlib.decompressobj(
        47
    ).decompress(data, limit),
    rb"BZh[1-9]1AY": lambda data, limit: bz2.BZ2Decompressor().decompress(data, limit),
    rb"\xfd7zXZ\x00": lambda data, limit: lzma.LZMADecompressor(
        memlimit=2**27
    ).decompress(data, limit),
    rb"\x28\xb5\x2f\xfd": lambda data, limit: zstandard.ZstdDecompressor()
    .stream_reader(io.BytesIO(data))
    .read(limit),
}
_STREAM_START = re.compile(b"|".join(b"(%s)" % magic for magic in _DECOMPRESSORS))


class DecodedLayer(NamedTuple):
    """The result of one decoding step on part of a text. ``times`` is the number of encoding levels removed."""

    encoding: str
    text: str
    locate: SpanMapper
    times: int = 1


def decode_once(
    text: str, max_decompressed_bytes: int, context_words: int
) -> Iterator[DecodedLayer]:
    """Yield the layers produced by one decoding step.

    Escapes keep ``context_words`` words on each side. Decompressed output is truncated at ``max_decompressed_bytes``.
    """
    for start, end in _find_escaped_regions(text, context_words):
        for layer in unescape_once(text[start:end]):
            yield layer._replace(
                locate=_compose_mappers(
                    layer.locate, _scaled(start, end, chars=1, per_bytes=1)
                )
            )
    for base64_match in _BASE64.finditer(text):
        yield from _decode_base64(
            base64_match[0].rstrip("="), base64_match.start(), base64_match.end()
        )
        for hex_match in _HEX.finditer(text, *base64_match.span()):
            yield _decode_bytes(
                "hex",
                bytes.fromhex(hex_match[0]),
                _scaled(*hex_match.span(), chars=2, per_bytes=1),
            )
    data = text.encode(errors="surrogateescape")
    converter = _OffsetConverter(text)
    for start in _STREAM_START.finditer(data):
        decompress = list(_DECOMPRESSORS.values())[start.lastindex - 1]
        # Most magic-byte matches in binary data are false positives.
        with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            decoded = decompress(
                memoryview(data)[start.start() :], max_decompressed_bytes
            )
            yield _decode_bytes(
                COMPRESSED,
                decoded,
                _compose_mappers(
                    _constant_mapper(start.start(), len(data)), converter.to_characters
                ),
            )


def unescape_once(text: str) -> Iterator[DecodedLayer]:
    """Decode the first applicable escape type. Byte escapes follow character escapes, as they may encode binary data."""
    for encoding, prefix, filler in _DOUBLE_ESCAPES:
        if nested_runs := re.findall(f"{prefix}((?:{filler}){{8,}})", text):
            levels = min(map(len, nested_runs)) // len(filler) - 2
            outer_pattern = re.compile(
                f"(?<={prefix})(?=(?:{filler}){{8}})(?:{filler}){{{levels}}}"
            )
            yield DecodedLayer(
                encoding,
                *_substitute_with_spans(text, outer_pattern, lambda _: ""),
                levels,
            )
            return
    for encoding, pattern, replacement in (
        ("unicode", _LOOKALIKE, _normalize_character),
        ("escape", _ESCAPED, _unescape_character),
    ):
        if (
            layer := DecodedLayer(
                encoding, *_substitute_with_spans(text, pattern, replacement)
            )
        ).text != text:
            yield layer
            return
    data = text.encode(errors="surrogateescape")
    converter = _OffsetConverter(text)
    if _ESCAPED_BYTE.search(data):
        for encoding, pattern in (("url", _ESCAPED_BYTE), ("form", _FORM_BYTE)):
            decoded, map_span = _substitute_with_spans(data, pattern, _unescape_byte)
            yield _decode_bytes(
                encoding, decoded, _compose_mappers(map_span, converter.to_characters)
            )
    elif _WRAPPED_BASE64.search(text):
        yield DecodedLayer(
            "line-wrap", *_substitute_with_spans(text, _WRAPPED_BASE64, lambda _: "")
        )


def _find_escaped_regions(text: str, context_words: int) -> Iterator[tuple[int, int]]:
    """Yield the spans of words containing escapes, plus context. An escape in another's context extends that span."""
    context_pattern = re.compile(rf"\S*+(?:\s++\S++){{0,{context_words}}}", re.ASCII)
    start, word_end, end = None, 0, 0
    for escape in _ANY_ESCAPE.finditer(text):
        if escape.end() <= word_end:
            continue
        if start is None or escape.start() > end:
            if start is not None:
                yield start, end
            start = (
                escape.start()
                - context_pattern.match(text[word_end : escape.start()][::-1]).end()
            )
        word_end = _REST_OF_WORD.match(text, escape.end()).end()
        end = context_pattern.match(text, word_end).end()
    if start is not None:
        yield start, end


def _decode_base64(encoded: str, start: int, end: int) -> Iterator[DecodedLayer]:
    """Decode base64 at every alignment, since the payload may be preceded by other characters, as in a path."""
    for offset in range(min(4, len(encoded) - 15)):
        aligned = encoded[offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)]
        decoded = base64.urlsafe_b64decode(aligned + "==")
        yield _decode_bytes(
            "base64", decoded, _scaled(start + offset, end, chars=4, per_bytes=3)
        )


def _decode_bytes(
    encoding: str, data: bytes, map_byte_span: SpanMapper
) -> DecodedLayer:
    text = data.decode(errors="surrogateescape")
    return DecodedLayer(
        encoding, text, _compose_mappers(_OffsetConverter(text).to_bytes, map_byte_span)
    )


def _substitute_with_spans(
    text: str | bytes, pattern: re.Pattern, replacement: Callable
) -> tuple[str | bytes, SpanMapper]:
    """Replace every match and return the result with a span mapper.

    A span that overlaps a replacement maps back to include the entire original match.
    """
    parts, old_bounds, new_bounds = [], [0], [0]
    for match in pattern.finditer(text):
        parts += [text[old_bounds[-1] : match.start()], replacement(match[0])]
        old_bounds += match.span()
        new_bounds += [
            new_bounds[-1] + len(parts[-2]),
            new_bounds[-1] + len(parts[-2]) + len(parts[-1]),
        ]

    def map_span(start: int, end: int) -> tuple[int, int]:
        # Even-indexed segments were copied verbatim; odd-indexed segments were replaced.
        first = bisect_right(new_bounds, start) - 1
        last = bisect_left(new_bounds, end) - 1
        return (
            (
                old_bounds[first]
                if first % 2
                else old_bounds[first] + start - new_bounds[first]
            ),
            (
                old_bounds[last + 1]
                if last % 2
                else old_bounds[last] + end - new_bounds[last]
            ),
        )

    return text[:0].join([*parts, text[old_bounds[-1] :]]), map_span


def _unescape_byte(escape: bytes) -> bytes:
    return b" " if escape == b"+" else bytes([int(escape[-2:], 16)])


def _unescape_character(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 2:
        return escape[1]
    character = chr(int(escape[2:].strip("{}"), 16))
    return (
        "\N{REPLACEMENT CHARACTER}"
        if unicodedata.category(character) == "Cs"
        else character
    )


def _normalize_character(character: str) -> str:
    return (
        ""
        if unicodedata.category(character) in ("Cc", "Cf")
        else unicodedata.normalize("NFKC", character)
    )


def _scaled(start: int, end: int, chars: int, per_bytes: int) -> SpanMapper:
    """Return a mapper from decoded bytes to the whole character groups encoding them between ``start`` and ``end``."""
    return lambda first, last: (
        start + first // per_bytes * chars,
        min(start + -(-last // per_bytes) * chars, end),
    )


def _constant_mapper(start: int, end: int) -> SpanMapper:
    return lambda *_: (start, end)


def _compose_mappers(first: SpanMapper, second: SpanMapper) -> SpanMapper:
    return lambda start, end: second(*first(start, end))


class _OffsetConverter:
    """Convert spans between character offsets and byte offsets. The lookup table is built lazily."""

    def __init__(self, text: str) -> None:
        self._text, self._starts = text, None

    def to_bytes(self, start: int, end: int) -> tuple[int, int]:
        return int(self._byte_starts()[start]), int(self._byte_starts()[end])

    def to_characters(self, start: int, end: int) -> tuple[int, int]:
        return bisect_right(self._byte_starts(), start) - 1, bisect_left(
            self._byte_starts(), end
        )

    def _byte_starts(self) -> np.ndarray | range:
        if self._text.isascii():
            return range(len(self._text) + 1)
        if self._starts is None:
            # Each invalid byte becomes a single "?", so every byte but a UTF-8 continuation byte starts a character.
            data = np.frombuffer(self._text.encode(errors="replace") + b".", np.uint8)
            self._starts = np.flatnonzero(data & 0xC0 != 0x80)
        return self._starts
