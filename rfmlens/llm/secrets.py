"""Find credentials in texts, also where they are wrapped in layers of encoding.

A text starts a worklist of layers. Each layer is scanned, then unwrapped in every way that
applies: percent escapes, Unicode escapes, base64, and compressed bytes inside base64. New
layers are made one at a time and followed to their end; a layer seen before is not followed
again, which ends cycles. Every character of a layer knows the span of the original text that it came from.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.common import read_table

#: Kinds of finding in the order they are reported at one position.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U000[0-9a-fA-F]{5}|\\U0010[0-9a-fA-F]{4}|\\x[0-9a-fA-F]{2}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Lines of base64 that follow each other, as mail and command-line tools wrap it.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[^\S\n]*+\n[^\S\n]*+[A-Za-z0-9+/_-]++)++={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
#: Compressed contents are read in pieces of this size, however long they are.
PIECE_BYTES = 4 << 20
#: No credential and no encoding holds such a character, so contents can be parted after it.
_APART = re.compile(r"""[^A-Za-z0-9+/_.=%\\:"'\s-]""")

FINDINGS = "array<struct<kind: string, start: int, end: int, depth: int>>"
_FINDING = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())])


class Layer(NamedTuple):
    """Decoded text; ``starts[i]`` and ``ends[i]`` bound what character i was in the original text."""

    text: str
    starts: np.ndarray | range
    ends: np.ndarray | range
    depth: int


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every credential that stands in plain sight."""
    for found in _ASSIGN.finditer(text):
        if len(found[2]) >= LEAST_VALUE:
            yield "assign", *found.span()
    if "AKIA" in text:
        for found in _ACCESS.finditer(text):
            yield "access", *found.span()
    for found in _HEX.finditer(text):
        yield "hex", *found.span()


def find(text: str) -> list[tuple[str, int, int, int]]:
    """All findings as (kind, start, end, depth) by start and kind; depth 0 stands in plain sight."""
    found: dict[tuple[int, int, int], int] = {}
    waiting = [iter([Layer(text, range(len(text)), range(1, len(text) + 1), 0)])] if text else []
    seen: dict[tuple[int, int, int], int] = {}
    while waiting:
        layer = next(waiting[-1], None)
        if layer is None:
            waiting.pop()
            continue
        key = hash(layer.text), len(layer.text), int(layer.starts[0])
        if seen.get(key, layer.depth + 1) <= layer.depth:
            continue
        seen[key] = layer.depth
        for kind, start, end in scan(layer.text):
            place = int(layer.starts[start]), KINDS.index(kind), int(layer.ends[end - 1])
            found[place] = min(layer.depth, found.get(place, layer.depth))
        waiting.append(unwrapped(layer))
    return [(KINDS[kind], start, end, depth) for (start, kind, end), depth in sorted(found.items())]


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """Every layer that one step of decoding makes of this one; none is empty."""
    if "%" in layer.text:
        yield from _rewritten(layer, _PERCENT, _percent_text)
    if "\\" in layer.text:
        yield from _rewritten(layer, _ESCAPE, _escape_text)
    joined = 0
    wrapped = _wrapped_blobs(layer.text)
    lines = next(wrapped, None)
    for blob in _BASE64.finditer(layer.text):
        while lines and lines[0][0] < blob.start():
            lines = next(wrapped, None)
        if blob.start() < joined:
            continue
        if lines and lines[0][0] == blob.start():
            for spans in (lines, lines[:-1]):
                for inner in _base64_layers(layer, spans) if len(spans) > 1 else ():
                    joined = spans[-1][1]
                    yield inner
                if joined > blob.start():
                    break
        if blob.start() >= joined:
            yield from _base64_layers(layer, [blob.span()])


def _wrapped_blobs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of the lines of every wrapped blob: all are equally wide, but the last may be shorter."""
    for block in _WRAPPED.finditer(text):
        lines: list[tuple[int, int]] = []
        for line in _LINE.finditer(text, *block.span()):
            start, end = line.span()
            width = lines[0][1] - lines[0][0] if lines else 0
            if lines and (end - start > width or lines[-1][1] - lines[-1][0] < width):
                yield lines
                lines = []
            lines.append((start, end))
        yield lines


def _percent_text(escapes: str) -> tuple[str, np.ndarray] | None:
    """The characters of a run of percent escapes, and the escapes' offset where each begins and the last ends."""
    try:
        text = bytes.fromhex(escapes.replace("%", "")).decode()
    except UnicodeDecodeError:
        return None
    return text, 3 * _byte_edges(text)


def _escape_text(escape: str) -> tuple[str, np.ndarray] | None:
    codes = [int(code, 16) for code in re.findall(r"\\[uUx]([0-9a-fA-F]+)", escape)]
    code = codes[0] if len(codes) == 1 else 0x10000 + ((codes[0] - 0xD800) << 10) + codes[1] - 0xDC00
    return None if 0xD800 <= code < 0xE000 else (chr(code), np.array([0, len(escape)]))


def _byte_edges(text: str) -> np.ndarray:
    """Where each character's UTF-8 bytes begin, and where the last ends."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.concatenate([[0], np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))])


def _rewritten(layer: Layer, pattern: re.Pattern, decode) -> Iterator[Layer]:
    """The whole layer with every match of ``pattern`` decoded in place, if that changes anything."""
    texts, starts, ends, at = [], [], [], 0
    all_starts, all_ends = np.asarray(layer.starts), np.asarray(layer.ends)
    for match in pattern.finditer(layer.text):
        decoded = decode(match[0])
        if decoded is None:
            continue
        text, edges = decoded
        texts += [layer.text[at : match.start()], text]
        starts += [all_starts[at : match.start()], all_starts[match.start() + edges[:-1]]]
        ends += [all_ends[at : match.start()], all_ends[match.start() + edges[1:] - 1]]
        at = match.end()
    if texts:
        yield Layer("".join(texts) + layer.text[at:], np.concatenate([*starts, all_starts[at:]]), np.concatenate([*ends, all_ends[at:]]), layer.depth + 1)


def _base64_layers(layer: Layer, spans: list[tuple[int, int]]) -> Iterator[Layer]:
    """What the base64 in these spans of the layer holds, read as one blob."""
    written = "".join(layer.text[start:end] for start, end in spans).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(written + "=" * (-len(written) % 4))
    except binascii.Error:
        return
    start, end = layer.starts[spans[0][0]], layer.ends[spans[-1][1] - 1]
    packed = False
    for text in _inflated_texts(data):
        packed = True
        yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)), layer.depth + 1)
    if packed:
        return
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return
    if not text:
        return
    edges, at = _byte_edges(text), np.concatenate([np.arange(*span) for span in spans])
    first, last = at[8 * edges[:-1] // 6], at[(8 * edges[1:] + 5) // 6 - 1]
    yield Layer(text, np.asarray(layer.starts)[first], np.asarray(layer.ends)[last], layer.depth + 1)


def inflated(data: bytes) -> Iterator[bytes]:
    """Contents of all members of gzip or zlib bytes in pieces, as far as they are sound; none for other bytes."""
    while data[:2] == b"\x1f\x8b" or (data[:1] == b"x" and int.from_bytes(data[:2], "big") % 31 == 0):
        member = zlib.decompressobj(wbits=47)
        while not member.eof:
            try:
                piece = member.decompress(data, PIECE_BYTES)
            except zlib.error:
                return
            data = member.unconsumed_tail
            if piece:
                yield piece
            elif not data and not member.eof:
                return
        data = member.unused_data


def _inflated_texts(data: bytes) -> Iterator[str]:
    """Compressed text in parts that no credential or encoding crosses; none if the contents are not UTF-8."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for piece in inflated(data):
            decoder.decode(piece)
    except UnicodeDecodeError:
        return
    decoder.reset()
    held: list[str] = []
    for piece in inflated(data):
        text = decoder.decode(piece)
        apart = _APART.search(text[::-1]) if len(piece) == PIECE_BYTES else None
        if apart:
            cut = len(text) - apart.start()
            yield "".join([*held, text[:cut]])
            held, text = [], text[cut:]
        held.append(text)
    if any(held):
        yield "".join(held)


def _find_all(texts: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(_FINDING.names, f)) for f in find(text.as_py() or "")] for text in texts], pa.list_(_FINDING))


def redacted(text: str, marker: str) -> str:
    """The text with every found span replaced by ``marker``; overlapping spans share one."""
    parts, at = [], 0
    for _, start, end, _ in find(text):
        if start >= at:
            parts += [text[at:start], marker]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def find_secrets(text: Column) -> Column:
    """All findings of a text column, by start and kind, as structs of ``kind``, ``start``, ``end``, ``depth``.

    Positions count code points of the original text, ends are exclusive, and ``depth`` says how
    many layers were unwrapped. A null or empty text has none. Compressed bytes are read to
    their end.
    """
    return F.arrow_udf(_find_all, FINDINGS)(text)


def redact_secrets(text: Column, marker: str = "[SECRET]") -> Column:
    """A text column with its secrets, encoded ones included, replaced by ``marker``; a null text stays null.

    Finding and replacing share one function, so that each task needs one Python worker.
    """

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(text.as_py(), marker) if text.is_valid else None for text in texts], pa.string())

    return F.arrow_udf(redact, "string")(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many stand in plain sight, a digest of those, and all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("findings"))
    plain = F.filter("findings", lambda f: f["depth"] == 0)

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
