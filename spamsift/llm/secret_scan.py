"""Find secrets in text, also under nested encodings.

Each text starts a worklist.  A layer is scanned for secrets and unwrapped:
URL and Unicode escapes are replaced, base64 runs decoded, and compressed
content inflated, in pieces if it is long.  Every result not met before at its
place becomes a layer of its own, until none is left.  Positions are carried along, so a secret found in any
layer is reported where it lies in the original text.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.llm.columns import append_columns

#: Kinds of secrets, in the order in which they are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|(?:\\x[0-9A-Fa-f]{2})+")
_B, _BREAK = "[A-Za-z0-9+/_-]", r"[\t\x20]*\r?\n[\t\x20]*"
#: A base64 run, which may go on over line breaks.
_BASE64 = re.compile(rf"(?<!{_B})(?:{_B}{{16,}}+|{_B}++(?={_BREAK}{_B}))(?:{_BREAK}{_B}++)*+={{0,2}}")
#: Every secret, escaped or encoded ones too, is at least so long a run of plain characters.
_READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{12}")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: Inflated content is read in pieces of so many bytes, each with the end of the one before.
PIECE, OVERLAP = 16_000_000, 100_000

_NAMES = ("passw", "secret", "token", "api_key", "apikey")
_HEX_BYTES = bytes(120 if re.match("[0-9a-f]$", chr(i)) else 32 for i in range(256))


class Layer(NamedTuple):
    text: str
    start: np.ndarray | None  # per character, where it begins in the original text; None: as it stands
    end: np.ndarray | None

    def locate(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.start is None else (int(self.start[start]), int(self.end[end - 1]))

    @property
    def key(self) -> tuple[int, int, int, int]:
        """The text, by its hash, with its place, as equal texts may lie in several."""
        return (hash(self.text), len(self.text), *self.locate(0, len(self.text)))


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Secrets in the text as it stands: kind, start and end of each."""
    found, lower = [], text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if b"x" * 32 in text.encode("utf-8", "replace").translate(_HEX_BYTES):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _escaped(run: str) -> tuple[str, int]:
    """The characters that a run of escapes stands for, and how long each escape is.

    Bytes become characters one by one: secrets are ASCII, and no other byte
    beside them, valid or not, may hide them.
    """
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("latin-1"), 3
    if run[1] == "x":
        return bytes.fromhex(run.replace("\\x", "")).decode("latin-1"), 4
    width = 6 if run[1] == "u" else 10
    codes = (int(run[k + 2 : k + width], 16) for k in range(0, len(run), width))
    return "".join(chr(c) if c < 0x110000 else "?" for c in codes), width


def _replace(layer: Layer, pattern: re.Pattern) -> Layer | None:
    """The whole layer with its escapes replaced; None if it has none."""
    parts, starts, ends, at = [], [], [], 0
    places = np.arange(len(layer.text))
    for m in pattern.finditer(layer.text):
        value, width = _escaped(m[0])
        own = m.start() + width * np.arange(len(value))
        parts += [layer.text[at : m.start()], value]
        starts += [places[at : m.start()], own]
        ends += [places[at : m.start()], own + width - 1]
        at = m.end()
    if not parts:
        return None
    start = np.concatenate([*starts, places[at:]])
    end = np.concatenate([*ends, places[at:]])
    if layer.start is None:
        return Layer("".join(parts) + layer.text[at:], start, end + 1)
    return Layer("".join(parts) + layer.text[at:], layer.start[start], layer.end[end])


def _pieces(data: memoryview) -> Iterator[tuple[bytes, int | None]]:
    """Content of the compressed stream that `data` starts with, and where that ends once known."""
    stream, tail = zlib.decompressobj(47), b""
    while True:
        try:
            content = stream.decompress(data, PIECE)
        except zlib.error:
            return
        yield tail + content, len(data) - len(stream.unused_data) if stream.eof else None
        if stream.eof or not content:
            return
        data, tail = stream.unconsumed_tail, content[-OVERLAP:]


def _inflate(layer: Layer) -> Iterator[Layer]:
    """Content of all gzip or zlib data in a layer of bytes; it lies where that data does."""
    data, at = layer.text.encode("latin-1", "replace"), 0
    while m := _PACKED.search(data, at):
        at, to = m.start() + 1, len(data)
        for content, end in _pieces(memoryview(data)[m.start() :]):
            if end is not None and len(content) <= PIECE:
                at = to = m.start() + end
            start, end = layer.locate(m.start(), to)
            yield from _readings(content, np.broadcast_to(start, len(content)), np.broadcast_to(end, len(content)))


def _readings(data: bytes, start: np.ndarray, end: np.ndarray) -> Iterator[Layer]:
    """Decoded bytes as a layer, if they may hold anything; UTF-16 also without its zero bytes."""
    if _READABLE.search(data) or _PACKED.search(data):
        yield Layer(data.decode("latin-1"), start, end)
    if data.count(0) >= 12:
        own = np.flatnonzero(np.frombuffer(data, np.uint8))
        narrow = data.replace(b"\0", b"")
        if _READABLE.search(narrow):
            yield Layer(narrow.decode("latin-1"), start[own], end[own])


def _decode(layer: Layer) -> Iterator[Layer]:
    """Content of the layer's base64 runs.

    What comes before an encoded text, such as a path or a name, may belong to
    the same run, so each run is read from all four alignments.
    """
    for m in _BASE64.finditer(layer.text):
        if m.end() - m.start() < 16:
            continue
        run = np.frombuffer(m[0].rstrip("=").encode(), np.uint8)
        place = np.flatnonzero(run > 32)
        run = run[place].tobytes().replace(b"-", b"+").replace(b"_", b"/")
        place += m.start()
        for first in range(min(4, len(run))):
            part = run[first : len(run) - ((len(run) - first) % 4 == 1)]
            data = base64.b64decode(part + b"=" * (-len(part) % 4))
            i = np.arange(len(data))  # byte i lies in characters 4i/3 to 4(i+1)/3
            start, end = place[first + i * 4 // 3], place[first - (-(i + 1) * 4 // 3) - 1] + 1
            if len(data) and first + len(part) == len(run):
                end[-1] = m.end()
            if layer.start is not None:
                start, end = layer.start[start], layer.end[end - 1]
            yield from _readings(data, start, end)


def _unwrap(layer: Layer) -> Iterator[Layer]:
    """Every layer that one decoding step of any kind finds in this one."""
    for sign, pattern in (("%", _URL), ("\\", _UNICODE)):
        if sign in layer.text and (inner := _replace(layer, pattern)) is not None:
            yield inner
    yield from _decode(layer)
    if layer.start is not None:
        yield from _inflate(layer)


def find_nested(text: str) -> list[tuple[str, int, int]]:
    """Secrets that show only once the text is decoded, where they lie in it."""
    found, seen, work = [], set(), [iter([Layer(text, None, None)])]
    while work:
        # Layers are unwrapped one by one, so only those around the current one are held.
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and layer.key not in seen:
            seen.add(layer.key)
            if layer.start is not None:
                found += [(kind, *layer.locate(a, b)) for kind, a, b in find_plain(layer.text)]
            work.append(_unwrap(layer))
    return found


def _listed(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append plain_secrets and secrets to every row: arrays of (kind, start, end).

    The first holds what the text shows as it stands, the second also what its
    decoded layers show.  Positions are code points, ends exclusive.  A null or
    empty text has none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def make(column):
        plain, every = [], []
        for value in column.to_pylist():
            own = find_plain(value or "")
            nested = find_nested(value) if value else []
            plain.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in _listed(own)])
            every.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in _listed(own + nested)] if nested else plain[-1])
        return [pa.array(x, pa.list_(span)) for x in (plain, every)]

    kind = "array<struct<kind: string, start: int, end: int>>"
    return append_columns(docs, text, keep, f"plain_secrets {kind}, secrets {kind}", make)


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every found span, overlapping ones together, replaced by `mark`."""
    first = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, span):
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.when(span["start"] >= state["at"], F.concat(state["done"], gap, F.lit(mark))).otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    cut = F.aggregate(secrets, first, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)
