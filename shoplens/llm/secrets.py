"""Find credentials in text: keyword search first, patterns only at the hits, then checksums.

An Aho-Corasick automaton looks for all keywords in one pass. Each pattern is then tried only where
one of its keywords starts. Long hexadecimal runs have no keyword; sampling every third byte rules out
nearly all texts without one. Tokens that carry a checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import slices, text_bytes

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")
SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"

# Assignments ignore the case of A-Z alone, hence the ASCII flag.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Prefixed tokens of code and package hosts: 30 random characters and their CRC-32 in base 62.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
KEYWORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
            "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")}


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in base 62."""
    value = 0
    for c in check:
        value = value * 62 + DIGITS.index(c)
    return value == zlib.crc32(body.encode())


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str, maybe_hex: bool = True) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of all secrets in code points, in order."""
    spans = []
    done = dict.fromkeys(KEYWORDS, 0)
    # bytes.lower() changes A-Z alone, so positions stay those of the text
    lowered = text if text.islower() else text.encode("utf-8", "replace").lower().decode("utf-8")
    hits = [(end + 1 - n, kind) for end, (kind, n) in _automaton().iter(lowered)]
    for start, kind in sorted(hits):
        if start < done[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if not match:
            continue
        done[kind] = match.end()
        if (len(match[2]) >= 6 if kind == "assign" else len(match[0]) >= 20 if kind == "access"
                else checksum_holds(match[1], match[2])):
            spans.append((start, KINDS.index(kind), match.end()))
    if maybe_hex:
        spans += [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _rows_with_long_hex(column: pa.Array) -> np.ndarray:
    """Rows that may hold 24 hexadecimal digits in a row: eight of every third byte are then digits."""
    raw, limits = text_bytes(column)
    is_hex = np.zeros(256, dtype=bool)
    is_hex[[*b"0123456789abcdef"]] = True
    run = is_hex[raw[::3]]
    for k in (1, 2, 4):
        run = run[:-k] & run[k:] if len(run) > k else run[:0]
    # a run found here lies inside one row or crosses into the next; mark both
    at = np.flatnonzero(run) * 3
    maybe = np.zeros(len(limits), dtype=bool)
    for edge in (at, at + 21):
        maybe[np.searchsorted(limits, edge, side="right") - 1] = True
    return maybe[:-1]


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every document (doc_id, text): array of kind, start and end, by start and then kind.

    Positions are code points, the end exclusive. A null or empty text has none. Repeated rows are
    scanned each.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            maybe = _rows_with_long_hex(batch.column(1))
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(text or "", bool(m))]
                     for text, m in zip(batch.column(1).to_pylist(), maybe, strict=True)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SPANS)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; other columns and clean texts are unchanged."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            maybe = _rows_with_long_hex(batch.column(at))
            texts = []
            for text, m in zip(batch.column(at).to_pylist(), maybe, strict=True):
                parts, done = [], 0
                for start, _, end in find_spans(text or "", bool(m)):
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                texts.append("".join([*parts, text[done:]]) if parts else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
