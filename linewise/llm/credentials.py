"""Find credentials in texts, linking the parts of one that is written in several pieces.

Three forms are credentials on their own: an assignment to a name such as ``password``, an
access identifier, and a long hexadecimal string. Other pieces mean little alone: an account
name, a host address, an unlabelled random token. They are reported only where parts that
complete each other stand close together in one scope, which an interval join over the
parts of a text decides.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "account", "endpoint", "opaque")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ACCOUNT = re.compile(
    r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    re.IGNORECASE | re.ASCII,
)
_ENDPOINT = re.compile(r"""\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|[a-z0-9-]{1,63}+(?:\.[a-z0-9-]{1,63}+){1,8}+:\d{2,5}\b)""")
_OPAQUE = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![\w+/=-])")
_DIGIT = re.compile(r"[0-9]")
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n")

# The role each kind plays in a credential, and the roles that complete it.
_ROLE = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "account": "identifier",
    "endpoint": "endpoint",
    "opaque": "secret",
}
_COMPLETED_BY = {
    "identifier": ("secret",),
    "endpoint": ("secret",),
    "secret": ("identifier", "endpoint"),
}

PARTS_TYPE = "array<struct<kind: string, start: int, end: int, scope: int>>"
_ARROW_PARTS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("scope", pa.int32())])
)


def _is_random(token: str) -> bool:
    """Digits, both letter cases and a spread of characters that words do not have."""
    counts = Counter(token)
    entropy = -sum(n / len(token) * math.log2(n / len(token)) for n in counts.values())
    return (
        entropy >= 3.5
        and any(c.isdigit() for c in token)
        and any(c.islower() for c in token)
        and any(c.isupper() for c in token)
    )


def _base_parts(text: str) -> Iterator[tuple[str, int, int]]:
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _weak_parts(text: str) -> Iterator[tuple[str, int, int]]:
    if ":" in text or "=" in text:
        for m in _ACCOUNT.finditer(text):
            yield "account", m.start(), m.end()
    if ":" in text:
        for m in _ENDPOINT.finditer(text):
            yield "endpoint", m.start(), m.end()
    if _DIGIT.search(text):  # a random token holds one
        for m in _OPAQUE.finditer(text):
            if _is_random(m.group()):
                yield "opaque", m.start(), m.end()


def linked_parts(text: str | None, reach: int) -> list[dict]:
    """All credential parts of one text, sorted by start and kind.

    A weak part stays only if a part that completes it starts in the same scope (a block
    between blank lines) and the gap between the two is at most ``reach`` characters.
    """
    if not text:
        return []
    strong = list(_base_parts(text))
    weak = []
    taken = sorted((start, end) for _, start, end in strong)
    starts = [start for start, _ in taken]
    for part in _weak_parts(text):
        # Base spans of different kinds may nest, so look at every one that starts before the end.
        i = bisect_left(starts, part[2])
        if not any(end > part[1] for _, end in taken[max(0, i - len(KINDS)) : i]):
            weak.append(part)
    if not strong and len(weak) < 2:
        return []
    breaks = [m.start() for m in _SCOPE_BREAK.finditer(text)]
    parts = [(start, KINDS.index(kind), end, bisect_right(breaks, start)) for kind, start, end in strong]
    if weak:
        parts += _join_weak(strong, weak, breaks, reach)
    return [
        {"kind": KINDS[kind], "start": start, "end": end, "scope": scope} for start, kind, end, scope in sorted(parts)
    ]


def _join_weak(strong: list, weak: list, breaks: list[int], reach: int) -> list[tuple[int, int, int, int]]:
    """Interval join of weak parts with the parts that complete them: in each scope and role
    only the nearest neighbour on either side has to be looked at, so work is n log n."""
    by_role: dict[tuple[int, str], list[tuple[int, int]]] = {}
    for kind, start, end in strong + weak:
        by_role.setdefault((bisect_right(breaks, start), _ROLE[kind]), []).append((start, end))
    ends: dict[tuple[int, str], list[int]] = {}
    for key, spans in by_role.items():
        spans.sort()
        furthest, ends[key] = 0, []
        for _, end in spans:
            furthest = max(furthest, end)
            ends[key].append(furthest)
    found = []
    for kind, start, end in weak:
        scope = bisect_right(breaks, start)
        for role in _COMPLETED_BY[_ROLE[kind]]:
            spans = by_role.get((scope, role), [])
            i = bisect_left(spans, (start, end))
            before = i > 0 and start - ends[scope, role][i - 1] <= reach
            after = i < len(spans) and spans[i][0] - end <= reach
            if before or after:
                found.append((start, KINDS.index(kind), end, scope))
                break
    return found


def find_credentials(docs: DataFrame, text: str = "text", into: str = "credentials", reach: int = 200) -> DataFrame:
    """``docs`` with the column ``into``: every credential part of the whole text.

    Each part has its kind, start and end in code points (end exclusive) and the number of
    its scope. A null or empty text has no parts. Rows are handled one by one, so repeated
    rows and repeated ids need no care; a column already named ``into`` is replaced.
    """

    @F.arrow_udf(PARTS_TYPE)
    def parts(texts: pa.Array) -> pa.Array:
        return pa.array([linked_parts(t.as_py(), reach) for t in texts], type=_ARROW_PARTS)

    return docs.withColumn(into, parts(F.col(text)))


def spans_text(parts: Column) -> Column:
    """Parts written as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(parts, lambda p: F.concat_ws(":", p["kind"], p["start"].cast("string"), p["end"].cast("string"))),
        ",",
    )


def redact_credentials(docs: DataFrame, text: str = "text", mask: str = "[credential]", reach: int = 200) -> DataFrame:
    """``docs`` with every credential part in the text replaced by ``mask``.

    Overlapping parts become one mask. Texts without parts, null ones among them, are unchanged.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([_masked(t.as_py(), mask, reach) for t in texts], type=pa.string())

    return docs.withColumn(text, redacted(F.col(text)))


def _masked(text: str | None, mask: str, reach: int) -> str | None:
    parts = linked_parts(text, reach)
    if not parts:
        return text
    kept, at = [], 0
    for part in parts:
        if part["start"] >= at:
            kept += [text[at : part["start"]], mask]
        at = max(at, part["end"])
    return "".join([*kept, text[at:]])
