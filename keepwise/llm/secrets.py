"""Secrets in texts, in plain sight or under layers of encoding."""

from __future__ import annotations

import binascii
import codecs
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count

import numpy as np
from pyspark.sql import DataFrame

from keepwise.llm.columns import add_columns

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})")
_NESTED = re.compile(r"(%)((25){3,})(?=[0-9A-Fa-f]{2})"), re.compile(r"(\\)((u005[cC]){3,})(?=u[0-9A-Fa-f]{4})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"\r?\n[>\x20\t]*([A-Za-z0-9+/_-]++={0,2})(?=[\x20\t]*(?:\r?\n|\Z))")
_SEPARATOR = re.compile(r"[+/]")
_URL_SAFE = str.maketrans("-_", "+/")

_BLANKS = re.compile(rb" {17,}")

PART, OVERLAP = 1 << 20, 1 << 16
"""Bytes of decompressed data that are looked at together, and how many of them again with the next."""

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def plain_secrets(text: str) -> list[Span]:
    """Secrets that ``text`` shows as it is."""
    lower, found = text.lower(), []
    if any(name in lower for name in _NAMES):  # much faster than trying the pattern at every character
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def all_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets of ``text`` itself, and of it and every layer encoded in it, as spans of ``text``, sorted.

    Layers wait in a worklist.  Each is scanned, and what decodes in it comes
    next, until nothing new turns up; a layer seen before isn't opened again,
    unless it comes from another place.  A secret that spans characters of a
    layer gets the range of ``text`` that these characters were decoded from.
    Only the layers around the current one are held at a time.
    """
    plain = sorted(plain_secrets(text))
    spans, seen = set(plain), {(hash(text), len(text), 0, len(text))}
    waiting: list[tuple[Iterator, np.ndarray | None, np.ndarray | None]] = [(_layers(text), None, None)]
    while waiting:
        layers, starts, ends = waiting[-1]
        inner, froms, tos = next(layers, (None, None, None))
        if inner is None:
            waiting.pop()
            continue
        if not inner:
            continue
        if starts is not None:
            froms, tos = starts[froms], ends[tos - 1]
        place = hash(inner), len(inner), int(froms[0]), int(tos[-1])
        if place not in seen:
            seen.add(place)
            spans.update((int(froms[a]), kind, int(tos[b - 1])) for a, kind, b in plain_secrets(inner))
            waiting.append((_layers(inner), froms, tos))
    return plain, sorted(spans)


def _layers(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """What ``text`` decodes to, with the start and end in ``text`` that each character comes from."""
    for nested in _NESTED:  # escapes of escapes of escapes lose half of their layers at once
        if nested.search(text):
            yield from _replaced(text, nested, lambda m: m[1] + m[2][:len(m[2]) // len(m[3]) // 2 * len(m[3])])
            return
    if "%" in text:
        yield from _replaced(text, _URL, lambda m: binascii.unhexlify(m[0].replace("%", "")).decode("utf-8", "replace"))
    if "\\" in text:
        yield from _replaced(text, _UNICODE, lambda m: _character(int(m[m.lastindex], 16)))
    for value, places, end in _base64_values(text):
        for inner, at in _payloads(value):
            yield inner, np.full(len(inner), places(at), np.int32), np.full(len(inner), end, np.int32)


def _base64_values(text: str) -> Iterator[tuple[str, Callable[[int], int], int]]:
    """Runs of base64 characters, each by itself and joined where lines wrap: value, place of a character, and end."""
    joined = 0
    for m in _BASE64.finditer(text):
        yield m[0], m.start().__add__, m.end()
        if m.start() < joined or m[0][-1] == "=":
            continue
        lines = [m.span()]
        while more := _NEXT_LINE.match(text, lines[-1][1]):
            size = len(more[1])
            if len(lines) == 1:
                width = size
                if m.end() - text.rfind("\n", 0, m.start()) - 1 < width:
                    break
            if size > width:
                break
            lines.append(more.span(1))
            if size < width or more[1][-1] == "=":
                break
        if len(lines) > 1:
            # A first line of another width may not belong to the value, which then starts at the second.
            joined = lines[-1][1] if len(m[0]) == width else lines[1][0]
            firsts = np.cumsum([0, *(b - a for a, b in lines)])

            def place(at: int, lines: list = lines, firsts: np.ndarray = firsts) -> int:
                line = int(np.searchsorted(firsts, at, "right")) - 1
                return lines[line][0] + at - int(firsts[line])

            yield "".join(text[a:b] for a, b in lines), place, lines[-1][1]


def _character(code: int) -> str:
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "\ufffd"


def _replaced(text: str, pattern: re.Pattern, decode) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    parts, runs, at = [], [], 0
    for m in pattern.finditer(text):
        new = decode(m)
        parts += [text[at:m.start()], new]
        runs += [(at, m.start(), m.start() - at, 1), (m.start(), m.end(), len(new), 0)]
        at = m.end()
    if parts:
        runs.append((at, len(text), len(text) - at, 1))
        start, end, size, kept = np.array(runs, np.int32).T
        shift = np.arange(size.sum(), dtype=np.int32) - np.repeat((np.cumsum(size) - size).astype(np.int32), size)
        kept = np.repeat(kept, size)
        starts = np.repeat(start, size) + shift * kept
        yield "".join([*parts, text[at:]]), starts, np.where(kept, starts + 1, np.repeat(end, size))


def _payloads(value: str) -> Iterator[tuple[str, int]]:
    """Texts inside a base64 value or its parts after a separator, each with where in ``value`` it starts.

    Parts whose starts are a multiple of four apart decode to the same bytes,
    so one decoding serves them all.  The byte before a part comes from the
    separator and is never a base64 character, so it can't blur what follows.
    """
    value = value.rstrip("=").translate(_URL_SAFE)
    starts = [0, *(m.end() for m in _SEPARATOR.finditer(value, 0, max(len(value) - 15, 0)))]
    for shift in range(4) if len(starts) > 1 else (0,):
        parts = [p for p in starts if p % 4 == shift]
        if not parts:
            continue
        coded = value[parts[0]:]
        data = binascii.a2b_base64(coded[:len(coded) - (len(coded) % 4 == 1)] + "==")
        cuts = [(p - parts[0]) // 4 * 3 for p in parts]
        first = next((p for p, a, b in zip(parts, cuts, [*cuts[1:], len(data)]) if _readable(data[a:b])), parts[0])
        for inner in _texts(data):
            yield inner, first
        for part, cut in zip(parts, cuts):
            if _has_header(data[cut:cut + 3]):
                for inner in _unpacked(data[cut:]):
                    yield inner, part


def _readable(data: bytes) -> bool:
    """Whether most of ``data`` is text or compressed text, not what a prefix that isn't base64 decodes to."""
    text = codecs.utf_8_decode(data[:64], "replace", False)[0]
    return _has_header(data) or 3 * sum(c == "\ufffd" or "\0" < c < "\t" or "\r" < c < "\x1b" for c in text) < len(text)


def _unpacked(data: bytes) -> Iterator[str]:
    """Texts that compressed ``data`` holds, down to the last layer of compression, in parts of bounded size."""
    seen: set[int] = set()  # compressed data can hold itself
    for depth in count(1):
        stream: Iterable[bytes] = [data]
        for _ in range(depth):
            stream = _decompressed(stream)
        first = next(iter(stream), b"")
        if not first or hash(first) in seen:
            return
        seen.add(hash(first))
        for part in _overlapping(chain([first], stream)):
            yield from _texts(part)
        if not _has_header(first):
            return


def _overlapping(stream: Iterable[bytes]) -> Iterator[bytes]:
    """Parts of ``PART`` bytes, about, each starting with the end of the one before.

    Long runs of blanks are shortened, so what makes a secret never needs more than the overlap.
    """
    held, new = b"", False
    for piece in stream:
        held, new = held + piece, True
        if len(held) >= PART:
            held = _BLANKS.sub(b" " * 16, held)
            if len(held) < PART // 2:
                continue
            yield held
            # A part starts after a blank, or else at a whole group of four base64 characters.
            at = len(held) - OVERLAP
            cut = held.find(b" ", at, at + OVERLAP // 2)
            held, new = held[cut + 1 if cut >= 0 else at - at % 4:], False
    if new:
        yield held


def _texts(data: bytes) -> Iterator[str]:
    """``data`` as text, bytes that aren't valid replaced; zero bytes hint at UTF-16, which may start at either byte."""
    yield data.decode("utf-8", "replace")
    if b"\0" in data and len(data) > 2:
        low_first = data[1::2].count(0) >= data[::2].count(0)
        yield data.decode("utf-16-le" if low_first else "utf-16-be", "replace")
        yield data[1:].decode("utf-16-be" if low_first else "utf-16-le", "replace")


def _has_header(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] & 0x8F == 8 and (data[0] << 8 | data[1]) % 31 == 0


def _decompressed(stream: Iterable[bytes]) -> Iterator[bytes]:
    """What gzip or zlib data holds, as far as it is intact; nothing if it has neither header."""
    source, data = iter(stream), b""
    while True:
        while len(data) < 3 and (more := next(source, b"")):
            data += more
        if not _has_header(data):
            return
        unpack = zlib.decompressobj(wbits=47)  # either header
        while not unpack.eof:
            if not data:
                data = next(source, b"")
                if not data:
                    return
            now, data = data[:4096], data[4096:]
            while now:
                try:
                    found = unpack.decompress(now, PART // 4)
                except zlib.error:
                    return
                if found:
                    yield found
                now = unpack.unconsumed_tail
                if unpack.eof:
                    break
        data = unpack.unused_data + data  # gzip files may follow each other


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: (``kind``, ``start``, ``end``, ``plain``) of each secret in the whole text.

    Positions are code points, the end exclusive, sorted by start, kind and
    end.  ``plain`` is false for what only a decoded layer shows; its range is
    that of the encoded text.  A null text has none.
    """

    def scan(texts: list) -> list[list]:
        out = []
        for value in texts:
            plain, spans = all_secrets(value or "")
            shown = set(plain)
            out.append([{"kind": KINDS[s[1]], "start": s[0], "end": s[2], "plain": s in shown} for s in spans])
        return [out]

    return add_columns(docs, [text], "secrets array<struct<kind: string, start: int, end: int, plain: boolean>>",
                       scan, keep)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by ``mark``, overlapping ones by one; all rows stay."""

    def redact(value: str | None) -> str | None:
        parts, at = [], 0
        for start, _, end in all_secrets(value or "")[1]:
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join([*parts, value[at:]]) if parts else value

    return add_columns(docs, [text], f"`{text}` string", lambda texts: [[redact(t) for t in texts]]) \
        .select(*[f"`{c}`" for c in docs.columns])
