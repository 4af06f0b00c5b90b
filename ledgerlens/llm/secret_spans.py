"""Find credentials in texts: known shapes and strings of high local entropy.

Known shapes (assignments to password-like names, access keys, long
hexadecimal runs) are matched by pattern.  Every other unbroken string of at
least :data:`WINDOW` characters is slid over by a window whose Shannon entropy
is kept up to date from character counts; stretches above the limit of the
string's character class are reported, less what a known shape or an allow-list
entry covers.  What is left of a stretch counts at any length, since it may be
the rest of a secret, unless it reads as words and numbers.  So do links, paths
and file names, which are no secrets either.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
"""Span kinds in the order in which spans with equal starts are listed."""

WINDOW = 20
ENTROPY_LIMITS = {"hex": 3.0, "lower": 3.7, "upper": 3.7, "mixed": 3.8}
"""Bits per character above which a window counts as random, by character class.

A window of 20 characters has 4.32 bits at most.  Strings of letters alone or
digits alone have no limit: words, names and numbers are not secrets.
"""

_ALPHABET = "abcdefghij" + "(?:".join(["", *"klmnopqrstuvwxyz"]) + ")?" * 16
ALLOWED = (
    r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",  # a UUID
    *(  # a stated checksum, at most as long as in hexadecimal digits
        rf"{name}[-:=][a-z0-9+/]{{1,{digits}}}={{0,2}}"
        for name, digits in (("md5", 32), ("sha1", 40), ("sha256", 64), ("sha384", 96), ("sha512", 128))
    ),
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",  # the key that manuals print
    rf"(?:0123456789)?{_ALPHABET}",
    r"0123456789(?:abcdef)?",
    r"example|placeholder|changeme",
)
"""Parts of strings, in either case, that no entropy span covers."""

_NAMES = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
_SIGNS = re.compile(r"[+/_=-]+")
_READABLE = re.compile(r"[0-9]{1,8}|(?:[A-Za-z]{1,3}|(?:[A-Z]?[a-z]{2,})+|[A-Z]+)[0-9]{0,4}")
_DIGIT = re.compile(r"[0-9]")
_LETTER = re.compile(r"[A-Za-z]")
_SPANS = "array<struct<kind: string, start: int, end: int>>"


def known_shapes(text: str) -> list[tuple[int, int, int]]:
    """Leftmost, non-overlapping matches of each known shape as (start, kind, end)."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def entropy_limit(string: str) -> float | None:
    """The limit of the string's character class, or None where none applies."""
    if not _DIGIT.search(string) or not _LETTER.search(string):
        return None
    if not re.search(r"[^0-9a-fA-F]", string):
        return ENTROPY_LIMITS["hex"]
    lower, upper = re.search(r"[a-z]", string), re.search(r"[A-Z]", string)
    return ENTROPY_LIMITS["mixed" if lower and upper else "lower" if lower else "upper"]


def random_stretches(string: str, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Maximal stretches covered by windows whose entropy reaches ``limit``.

    The entropy of a window is ``log2(w) - sum(c * log2(c)) / w`` over its
    character counts ``c``; one step changes two counts.
    """
    weight = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    counts = Counter(string[:window])
    total = sum(weight[c] for c in counts.values())
    found: list[tuple[int, int]] = []
    for start in range(len(string) - window + 1):
        if start:
            for char, change in ((string[start - 1], -1), (string[start + window - 1], 1)):
                c = counts[char]
                total += weight[c + change] - weight[c]
                counts[char] = c + change
        if math.log2(window) - total / window >= limit:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], start + window)
            else:
                found.append((start, start + window))
    return found


def uncovered(start: int, end: int, covers: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of a stretch outside all ``covers``, which are sorted by start."""
    found = []
    for a, b in covers:
        if a >= end:
            break
        if a > start:
            found.append((start, a))
        start = max(start, b)
    return found + [(start, end)] if start < end else found


def is_readable(string: str) -> bool:
    """Whether all parts between signs are words, short numbers or both, as in ``2024/03/UserGuide2``."""
    return all(_READABLE.fullmatch(part) for part in _SIGNS.split(string) if part)


def find_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """All spans of one text as (start, kind, end), sorted; positions are code points."""
    found = known_shapes(text)
    shapes = [(start, end) for start, _, end in found]
    for m in _STRING.finditer(text):
        limit = entropy_limit(m[0])
        if limit is None:
            continue
        stretches = random_stretches(m[0], limit)
        if not stretches or _SIGNS.search(m[0].strip("+/_=-")) and is_readable(m[0]):
            continue
        permitted = [(m.start() + a.start(), m.start() + a.end()) for a in allowed.finditer(m[0])]
        covers = sorted(permitted + [(a, b) for a, b in shapes if a < m.end() and m.start() < b])
        for start, end in stretches:
            whole = (m.start() + start, m.start() + end)
            found += [(a, 3, b) for a, b in uncovered(*whole, covers) if (a, b) == whole or not is_readable(text[a:b])]
    return sorted(found)


def allowed_pattern(allowed: tuple[str, ...]) -> str:
    """One pattern for all allow-list entries; without any it matches nothing."""
    return "|".join(f"(?:{a})" for a in allowed) or r"(?!)"


def secret_spans(text: Column | str, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Secrets of a text column as an array of (kind, start, end).

    Positions count code points, the end is exclusive.  A null or empty text
    has none.  An entropy span never overlaps a span of a known shape.
    """
    pattern = allowed_pattern(allowed)

    @F.arrow_udf(_SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        permitted = re.compile(pattern, re.IGNORECASE)
        rows = [
            [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(t or "", permitted)]
            for t in texts.to_pylist()
        ]
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(kinds))

    return spans(text)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    """``text`` with every (start, end) replaced; overlapping spans become one mask."""
    parts, done = [], 0
    for start, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact(text: Column | str, spans: Column | str, mask: str = "[secret]") -> Column:
    """A text column with the spans of :func:`secret_spans` masked; null texts stay null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), found.to_pylist(), strict=True)
        rows = [mask_spans(t, [(x["start"], x["end"]) for x in s], mask) if t and s else t for t, s in pairs]
        return pa.array(rows, pa.string())

    return masked(text, spans)


def redact_secrets(text: Column | str, allowed: tuple[str, ...] = ALLOWED, mask: str = "[secret]") -> Column:
    """A text column with all its secrets masked; null texts stay null.

    Equal to :func:`redact` with :func:`secret_spans`, but a task needs one
    Python worker for both and sends each text to it once.
    """
    pattern = allowed_pattern(allowed)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        permitted = re.compile(pattern, re.IGNORECASE)
        found = ((t, [(start, end) for start, _, end in find_spans(t or "", permitted)]) for t in texts.to_pylist())
        return pa.array([mask_spans(t, spans, mask) if spans else t for t, spans in found], pa.string())

    return masked(text)
