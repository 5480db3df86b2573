"""Find secrets in texts: fixed patterns, and high-entropy strings.

A sliding window runs over every unbroken string of a character class.  It keeps
the count of each character and the sum of count * log2(count), so one step costs
the same whatever the window's length, and gives the window's Shannon entropy.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .storage import table, text_blocks

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Strings to look at, and what of them a hexadecimal number may be.
STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
HEXADECIMAL = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{20,}(?![0-9A-Fa-f])")
#: Least entropy of a window in bits by alphabet; of 1000 windows of random characters, about one has less.
LEAST_HEX, LEAST_ONE_CASE, LEAST_BOTH_CASES = 2.8, 3.3, 3.55
#: Parts of a path or an assignment that end a token: placeholders, runs of the alphabet, numbers and words.
_WORD = r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[A-Za-z](?![A-Za-z0-9]))++"
PLACEHOLDER = r"(?i:example|placeholder|changeme|your[_-]|x{6}|0123456789|abcdefgh)"
PLAIN_PART = re.compile(rf"{PLACEHOLDER}|^(?:[A-Z]?[a-z]{{3,}}+|[A-Z]{{4,}}+|[0-9]{{4,}}+)++$"
                        rf"|^(?:{_WORD}|[0-9]++)(?:[-_]++(?:{_WORD}|[0-9]++))++[-_]*$")
#: Whole tokens that look random but are no secrets: names with numbers at their ends, and UUIDs.
PLAIN_TOKEN = re.compile(rf"^[-_/+=]*+(?:{_WORD}[0-9]*+|[0-9]++)(?:[-_/+=]++(?:{_WORD}[0-9]*+|[0-9]++))*+[-_/+=]*$"
                         r"|^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$")
_PART = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 2)]


def random_spans(string: str, least: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``string`` covered by windows with at least ``least`` bits of entropy."""
    counts: dict[str, int] = {}
    parts, start, end = 0.0, -1, -1
    for i, c in enumerate(string):
        n = counts.get(c, 0)
        counts[c] = n + 1
        parts += _PART[n + 1] - _PART[n]
        if i >= WINDOW:
            old = string[i - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            parts += _PART[n - 1] - _PART[n]
        if i >= WINDOW - 1 and math.log2(WINDOW) - parts / WINDOW >= least:
            if start >= 0 and i - WINDOW + 1 > end:
                yield start, end
                start = -1
            start, end = (i - WINDOW + 1 if start < 0 else start), i + 1
    if start >= 0:
        yield start, end


def tokens(string: str) -> Iterator[tuple[int, int]]:
    """Stretches of ``string`` between its plain parts; a secret may itself hold the signs that part a path."""
    start = end = -1
    for m in re.finditer(r"[^/=]+=*", string):
        if PLAIN_PART.search(m[0].rstrip("=")):
            if start >= 0:
                yield start, end
            start = -1
        else:
            start, end = (m.start() if start < 0 else start), m.end()
    if start >= 0:
        yield start, end


def is_random(token: str) -> bool:
    """Whether a window of ``token`` has the entropy of random characters of its alphabet."""
    if len(token) < WINDOW or PLAIN_TOKEN.search(token):
        return False
    least = LEAST_ONE_CASE if token in (token.lower(), token.upper()) else LEAST_BOTH_CASES
    numbers = [m[0] for m in HEXADECIMAL.finditer(token) if not m[0].isdigit()]
    return any(any(random_spans(s, bits)) for s, bits in [(token, least), *((n, LEAST_HEX) for n in numbers)])


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """What the ``spans`` cover, as separate spans in order."""
    out: list[tuple[int, int]] = []
    for s, e in sorted(spans):
        if out and s <= out[-1][1]:
            out[-1] = out[-1][0], max(e, out[-1][1])
        else:
            out.append((s, e))
    return out


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text`` in code points, by start, then kind as in KINDS.

    The value of an assignment has 8 or more characters.  High-entropy strings are whole
    tokens, looked for in what the fixed patterns leave.  NULL and empty texts hold none.
    """
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    # Strings and fixed spans are gone through together, so that a text of any number of both is read once.
    fixed, i, extra = merged((s, e) for _, s, e in found), 0, []
    for m in STRING.finditer(text):
        at = m.start()
        while i < len(fixed) and fixed[i][1] <= at:
            i += 1
        while at < m.end():
            s, e = fixed[i] if i < len(fixed) and fixed[i][0] < m.end() else (m.end(), m.end())
            extra += [("entropy", at + a, at + b) for a, b in tokens(text[at:max(at, s)]) if is_random(text[at + a:at + b])]
            at = max(at, e)
            i += e < m.end()
    return sorted(found + extra, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def redact(text: str | None) -> str | None:
    """``text`` with every secret replaced by ``<secret>``; overlapping ones by a single mark."""
    out, at = [], 0
    for _, a, b in find_secrets(text):
        if a >= at:
            out += [text[at:a], "<secret>"]
        at = max(at, b)
    return "".join(out) + text[at:] if out else text


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; every row and all other columns stay as they are."""
    def run(batches):
        for b in text_blocks(batches):
            at = b.schema.get_field_index("text")
            yield b.set_column(at, b.schema.field(at), pa.array(map(redact, b["text"].to_pylist()), b.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): counts by kind and the places of all secrets.

    Every row gives one row, repeated ids too; NULL and empty texts give zeros and
    empty strings (the digest is that of no span).
    """
    def run(batches):
        for b in text_blocks(batches):
            found = [find_secrets(text) for text in b["text"].to_pylist()]
            base = [[s for s in spans if s[0] != "entropy"] for spans in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": b["doc_id"],
                **{f"n_{kind}": pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64())
                   for kind in KINDS},
                "base_sha256": pa.array([hashlib.sha256(joined(x).encode()).hexdigest() for x in base], pa.string()),
                "spans": pa.array(map(joined, found), pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, n_entropy long, base_sha256 string, spans string")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every whole text of ``documents``."""
    return scan_documents(table(spark, root, "documents"))
