"""Secrets in whole texts, also under layers of encoding.

A text is scanned with the patterns of secrets. Then a worklist unwraps what looks encoded in it (URL and Unicode escapes,
base64, compressed bytes), scans each new layer, and goes on with that layer until nothing new comes out. What a layer
hides is reported at the encoded characters of the original text.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int, str]
# From a stretch of a layer to the characters of the original text that it comes from.
Place = Callable[[int, int], tuple[int, int]]
Layer = tuple[str, Place]

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

_PERCENTS = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
_NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
_URL_SAFE = str.maketrans("-_", "+/")
# How gzip and zlib data begin.
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")
# Decompressed data is scanned in blocks of so many bytes, each with the end of the one before.
BLOCK = 1 << 22
OVERLAP = 1 << 16


def _long_words(text: str) -> list[str]:
    return [word for word in text.split() if len(word) >= 16]


def base_spans(text: str) -> list[Span]:
    """Secrets in plain sight as (start, end, kind), by start and then in the order of KINDS.

    Quick looks at the words first spare most texts the patterns.
    """
    found, small = [], text.lower()
    if any(name in small for name in ("passw", "secret", "token", "apikey", "api_key")):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if any(_HEX.search(word) for word in _long_words(text)):
        found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def _inflated(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompressed gzip or zlib data in blocks, of all members one after another, up to the first byte that is neither."""
    unpack = zlib.decompressobj(47)
    try:
        for data in chunks:
            waiting = True
            while data or waiting:
                block = unpack.decompress(data, BLOCK)
                if block:
                    yield block
                waiting = len(block) == BLOCK
                data = unpack.unconsumed_tail
                if unpack.eof:
                    data, unpack = unpack.unused_data, zlib.decompressobj(47)
    except zlib.error:
        return


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Blocks of what compressed data holds, however often it was compressed; nothing if it only ever holds itself."""
    blocks, seen = _inflated(iter([data])), set()
    while first := next(blocks, b""):
        blocks = chain([first], blocks)
        if not next(_inflated(iter([first])), b""):
            return blocks
        if first in seen:
            break
        seen.add(first)
        blocks = _inflated(blocks)
    return iter(())


def _as_text(data: bytes) -> str:
    """Bytes as text in which ASCII is right whatever the encoding: one character a byte, without the zeros of UTF-16."""
    return data.replace(b"\0", b"").decode("latin-1")


def _held(run: str) -> Iterator[str]:
    """What base64 in either alphabet holds. It is read from each of four places, as a path or a word may stand before it."""
    run = run.rstrip("=").translate(_URL_SAFE)
    for skipped in range(4):
        coded = run[skipped : len(run) - ((len(run) - skipped) % 4 == 1)]
        data = base64.b64decode(coded + "=" * (-len(coded) % 4))
        yield _as_text(data)
        for start in _COMPRESSED.finditer(data):
            before = b""
            for block in _unpacked(memoryview(data)[start.start() :]):
                yield _as_text(before + block)
                before = (before + block)[-OVERLAP:]


def _base64_runs(text: str) -> Iterator[tuple[int, int, str]]:
    """Stretches of base64; lines below one another are one stretch, up to the first of another length than the second."""
    at = 0
    while run := _BASE64.search(text, at):
        lines, at, width = [run[0]], run.end(), 0
        while not lines[-1].endswith("=") and (line := _NEXT_LINE.match(text, at)):
            lines.append(line[1])
            at, width = line.end(), width or len(line[1])
            if len(line[1]) != width:
                break
        yield run.start(), at, "".join(lines)


def _unescaped(text: str, escapes: re.Pattern[str], decode: Callable[[str], str], place: Place) -> Layer:
    """A text with its escapes decoded; its places are those of the characters and whole escapes they come from."""
    parts, starts, origins, at, length = [], [], [], 0, 0
    for escape in escapes.finditer(text):
        for part, origin in ((text[at : escape.start()], at), (decode(escape[0]), escape.start())):
            parts.append(part)
            starts.append(length)
            origins.append(origin)
            length += len(part)
        at = escape.end()
    parts.append(text[at:])
    starts.append(length)
    origins.append(at)

    def original(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        begin = origins[first] + (0 if first % 2 else start - starts[first])
        return place(begin, origins[last + 1] if last % 2 else origins[last] + end - starts[last])

    return "".join(parts), original


def _characters(escapes: str) -> str:
    codes = [int(code, 16) for code in re.split(r"\\[ux]", escapes)[1:]]
    return "".join(map(chr, codes)).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _unwrapped(text: str, place: Place) -> Iterator[Layer]:
    """The layers right under a text: itself without escapes, and what its base64 holds."""
    if "%" in text and _PERCENTS.search(text):
        yield _unescaped(text, _PERCENTS, unquote, place)
    if "\\" in text and _ESCAPES.search(text):
        yield _unescaped(text, _ESCAPES, _characters, place)
    if any(_BASE64.search(word) for word in _long_words(text)):
        for start, end, run in _base64_runs(text):
            whole = place(start, end)
            for plain in _held(run):
                yield plain, lambda *_, whole=whole: whole


def hidden_spans(text: str) -> list[Span]:
    """Secrets under layers of encoding, at the encoded characters of the text, as kinds ``decoded_<kind>``.

    Layers may be of any size and depth. Only compressed data inside base64 that is itself inside compressed data is
    read no further than the end of its block.
    """
    found: set[Span] = set()
    seen: set[tuple[bytes, int, int]] = set()
    work = [_unwrapped(text, lambda start, end: (start, end))]
    while work:
        plain, place = next(work[-1], (None, None))
        if plain is None:
            work.pop()
        elif plain:
            layer = (hashlib.blake2b(plain.encode("utf-8", "surrogatepass"), digest_size=16).digest(), *place(0, len(plain)))
            if layer not in seen:
                seen.add(layer)
                for start, end, kind in base_spans(plain):
                    first, last = place(start, end)
                    if text[first:last] != plain[start:end]:
                        found.add((first, last, f"decoded_{kind}"))
                work.append(_unwrapped(plain, place))
    return sorted(found)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    spans lists kind:start:end of every secret by start, in code points with the end exclusive, those under encodings
    after plain ones at the same start. The counts and the digest of such a list are of the plain ones. Null and empty
    texts have none.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain = base_spans(text or "")
            every = sorted(plain + hidden_spans(text or ""), key=lambda s: s[0])
            counts = [sum(kind == k for *_, kind in plain) for k in KINDS]
            rows.append((*counts, hashlib.sha256(_listed(plain).encode()).hexdigest(), _listed(every)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select("doc_id", scanned("text").alias("s")).select("doc_id", "s.*")
