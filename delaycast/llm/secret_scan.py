"""Finding secrets, and linking the parts of credentials.

Three patterns stand for themselves: assignments to telling names, access
keys and long hexadecimal strings.  Other parts of a credential (account
names, random-looking strings, endpoints) are common and harmless alone.
They are joined by place: a part is reported only if a part that completes
it lies within the same scope, which is at most ``REACH`` characters without
a blank line.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from delaycast.llm.texts import slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = ("passw", "secret", "token", "api")

ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.IGNORECASE | re.ASCII)
ACCOUNT_NAMES = ("user", "login", "account", "id")
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""")
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{16,}")

# Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "account", "random", "endpoint")
# What completes a part of a credential.
COMPLEMENTS = {
    "account": ("assign", "hex", "random"),
    "random": ("access", "account", "endpoint"),
    "endpoint": ("assign", "access", "hex", "random"),
}
REACH = 300

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def plain_spans(text: str) -> list[Span]:
    """Spans that are reported wherever they occur, by start."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _random_looking(part: str) -> bool:
    return any(c.isdigit() for c in part) and any(c.isupper() for c in part) and any(c.islower() for c in part)


def linked_spans(text: str, plain: list[Span]) -> list[Span]:
    """Weak parts with a complementary part in their scope."""
    lower = text.lower()
    weak: list[Span] = []
    if any(name in lower for name in ACCOUNT_NAMES) and ("=" in text or ":" in text):
        weak += [(m.start(), 3, m.end()) for m in ACCOUNT.finditer(text)]
    if "://" in text:
        weak += [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    if not weak and not plain:
        return []
    weak += [(m.start(), 4, m.end()) for m in RANDOM.finditer(text) if _random_looking(m[0])]
    # Spans of one kind don't overlap each other, so the neighbours of that kind tell.
    plain_kinds = [[p for p in plain if p[1] == k] for k in range(3)]
    weak = [w for w in weak if not any(p[0] < w[2] and w[0] < p[2] for found in plain_kinds for p in _around(found, w))]
    by_kind = {name: sorted(s for s in (*plain, *weak) if s[1] == k) for k, name in enumerate(KINDS)}
    return [w for w in weak if any(_in_scope(text, w, o) for kind in COMPLEMENTS[KINDS[w[1]]] for o in _apart(by_kind[kind], w))]


def _around(spans: list[Span], span: Span) -> list[Span]:
    """The neighbours of a span in a sorted list: no other span of the list is nearer on their side."""
    at = bisect_left(spans, span)
    return spans[max(at - 1, 0) : at + 1]


def _apart(spans: list[Span], span: Span) -> list[Span]:
    """The nearest spans of a sorted list that end before a span or start after it: a part can't complete itself."""
    before = [s for s in spans[max(bisect_left(spans, span) - 2, 0) : bisect_left(spans, span)] if s[2] <= span[0]]
    after = bisect_left(spans, (span[2],))
    return before[-1:] + spans[after : after + 1]


def _in_scope(text: str, a: Span, b: Span) -> bool:
    low, high = min(a[2], b[2]), max(a[0], b[0])
    return high - low <= REACH and text.find("\n\n", low, high) < 0


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text in batch.column("text").to_pylist():
            plain = plain_spans(text or "")
            every = sorted(plain + linked_spans(text or "", plain))
            counts = [sum(s[1] == k for s in plain) for k in range(3)]
            rows.append((*counts, hashlib.sha256(listed(plain).encode()).hexdigest(), listed(every)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        )


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with its secrets.

    Returns doc_id, the number of assignments, access keys and hexadecimal
    strings, the SHA-256 of their spans, and all spans, as ``kind:start:end``
    in code points, joined by commas.  Null and empty texts have none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)
