"""Find secrets in texts: known forms by pattern, others by the entropy of their characters.

A window slides over every long unbroken string. Its Shannon entropy is kept
up to date from the counts of the characters that enter and leave, and is
judged by the character class of the window: sixteen hex digits can't reach
the entropy that sixty-four base64 characters can. Harmless strings of known
form are on an allow-list.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Known forms by kind, in the order in which spans with the same start are listed.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")
LEAST_ASSIGNED = 6

#: Strings that the entropy scan reads.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: A window's character class, tried in order, and the entropy in bits from which it is a secret.
CLASSES = (
    (frozenset("0123456789"), 99.0),
    (frozenset("0123456789abcdef"), 3.0),
    (frozenset("0123456789ABCDEF"), 3.0),
    (frozenset("abcdefghijklmnopqrstuvwxyz"), 99.0),
    (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), 99.0),
    (frozenset("abcdefghijklmnopqrstuvwxyz0123456789"), 3.5),
    (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 3.45),
)
MIXED_BITS = 3.9
#: Harmless strings: UUIDs, and words joined by hyphens or slashes.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|/?[A-Za-z]+([-_/][A-Za-z]+)+/?")
#: Documented example keys: secrets of 40 characters, session tokens, and others without joining characters.
EXAMPLE_KEY = re.compile(
    r"[A-Za-z0-9+/]{30}EXAMPLEKEY(?![A-Za-z0-9])|AQoEXAMPLE[A-Za-z0-9+/]*|(?<![A-Za-z0-9])[A-Za-z0-9]+EXAMPLE(?:KEY)?(?![A-Za-z0-9])"
)
JOINING = "/_=-"

Span = tuple[int, int, int]


def known_secrets(text: str) -> list[Span]:
    """(start, kind, end) of secrets of a known form; leftmost and non-overlapping within a kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_STRING.finditer(text)]
    return sorted(found)


def least_bits(counts: Counter[str]) -> float:
    """The entropy from which a window with these characters is a secret."""
    held = {c for c, n in counts.items() if n}
    return next((bits for members, bits in CLASSES if held <= members), MIXED_BITS)


def random_parts(string: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the parts covered by windows of high entropy."""
    counts: Counter[str] = Counter()
    weighted, start, end = 0.0, None, 0
    for i, char in enumerate(string):
        n = counts[char]
        weighted += (n + 1) * log2(n + 1) - (n * log2(n) if n else 0.0)
        counts[char] = n + 1
        if i >= WINDOW:
            n = counts[string[i - WINDOW]]
            weighted -= n * log2(n) - ((n - 1) * log2(n - 1) if n > 1 else 0.0)
            counts[string[i - WINDOW]] = n - 1
        if i >= WINDOW - 1 and log2(WINDOW) - weighted / WINDOW >= least_bits(counts):
            begin = i - WINDOW + 1
            if start is not None and begin > end:
                yield start, end
                start = None
            start, end = begin if start is None else start, i + 1
    if start is not None:
        yield start, end


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets of known form, and those that only their entropy shows."""
    known = known_secrets(text)
    covered = united(known)
    ends = [end for _, end in covered]
    more = []
    for match in CANDIDATE.finditer(text):
        near = covered[bisect_right(ends, match.start()) : bisect_right(covered, (match.end(),))]
        for start, end in unexplained(text, match, near):
            part = text[start:end]
            if not ALLOWED.fullmatch(part if part == match[0] else part.strip(JOINING)):
                more += [(start + a, 3, start + b) for a, b in random_parts(part)]
    return known, more


def united(spans: list[Span]) -> list[tuple[int, int]]:
    """(start, end) of the stretches that sorted spans cover, in order and apart from each other."""
    stretches: list[tuple[int, int]] = []
    for start, _, end in spans:
        if stretches and start <= stretches[-1][1]:
            stretches[-1] = stretches[-1][0], max(end, stretches[-1][1])
        else:
            stretches.append((start, end))
    return stretches


def unexplained(text: str, string: re.Match[str], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of the parts of an unbroken string between the known secrets that it meets and example keys."""
    start, end = string.span()
    explained = [*known, *(m.span() for m in EXAMPLE_KEY.finditer(text, start, end))]
    for a, b in [*sorted(explained), (end, end)]:
        if a > start:
            yield start, a
        start = max(start, b)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The documents' other columns, counts by kind, a digest of the known spans, and all ``spans``.

    Spans read ``kind:start:end``, in characters, end exclusive, joined by
    commas. A null or empty text has none. Input columns with the names of the
    new ones are replaced.
    """
    new = {"n_assign": "long", "n_access": "long", "n_hex": "long", "n_entropy": "long", "base_sha256": "string", "spans": "string"}
    passed = [c for c in docs.columns if c != "text" and c not in new]
    schema = docs.select(*passed).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in pc.fill_null(batch.column("text"), ""):
                known, more = find_secrets(text.as_py())
                kinds = Counter(kind for _, kind, _ in known)
                digest = hashlib.sha256(written(known).encode()).hexdigest()
                rows.append((kinds[0], kinds[1], kinds[2], len(more), digest, written(sorted(known + more))))
            columns = [pa.array(c, pa.string() if k == "string" else pa.int64()) for c, k in zip(zip(*rows, strict=True), new.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), *columns], names=[*passed, *new])

    return docs.select(*passed, "text").mapInArrow(run, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
