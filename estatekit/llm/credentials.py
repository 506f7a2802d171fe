"""Credential scan: single secrets, and weak candidates that complete one another.

Strong patterns are always reported. Weak ones (a bare random string, an account
name, an endpoint) mean little alone. They are reported only where the parts of
one credential stand together: an identifier, a secret and, for endpoints, both.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import common

# Kinds in reporting order: the first three are reported on their own, the others only when linked.
KINDS = ("assign", "access", "hex", "account", "bare", "endpoint")
STRONG = 3
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ACCOUNT = re.compile(r"""\b(?i:user(?:name)?|login|account(?:_?name)?|client_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.A)
BARE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/=_-])")
# An address is found by its "://": the scheme before it starts at a letter, and the rest ends at a space or quote.
SCHEME = frozenset("abcdefghijklmnopqrstuvwxyz0123456789+.-")
LETTER = re.compile(r"\b[a-z]", re.A)
ADDRESS = re.compile(r"[^\s\"'<>]+", re.A)
HOST = re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b", re.A)
SCOPE = 300

FOUND_SCHEMA = "doc_id long, spans array<struct<kind: int, start: long, end: long>>"

Part = tuple[int, int, int]


def endpoints(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with a scheme, then hosts with a port outside them."""
    at, addresses = 0, []
    while (colon := text.find("://", at)) >= 0:
        first, at = colon, colon + 3
        while first and text[first - 1] in SCHEME:
            first -= 1
        begin, rest = LETTER.search(text, first, colon), ADDRESS.match(text, at)
        if begin and rest:
            at = rest.end()
            addresses.append((begin.start(), at))
    yield from addresses
    yield from outside([m.span() for m in HOST.finditer(text)], addresses)


def outside(spans: list, taken: list[tuple[int, int]]) -> list:
    """The spans whose last two fields, start and end, overlap none of ``taken``."""
    starts, ends = [], []
    for a, b in sorted(taken):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    free = []
    for span in spans:
        i = bisect_left(starts, span[-1]) - 1
        if i < 0 or ends[i] <= span[-2]:
            free.append(span)
    return free


def parts_of(text: str) -> list[Part]:
    """Strong and weak parts as (kind, start, end) in code points, by start, then kind."""
    strong = [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    strong += [(1, *m.span()) for m in ACCESS.finditer(text)]
    strong += [(2, *m.span()) for m in HEX.finditer(text)]
    weak = [(3, *m.span()) for m in ACCOUNT.finditer(text)] if "=" in text or ":" in text else []
    weak += [(4, *m.span()) for m in BARE.finditer(text)
             if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])]
    weak += [(5, *span) for span in endpoints(text)] if ":" in text else []
    # A weak part inside a strong one is the same text seen twice.
    return sorted(strong + outside(weak, [s[1:] for s in strong]), key=lambda s: (s[1], s[0]))


def linked(parts: list[Part], scope: int = SCOPE) -> list[Part]:
    """The strong parts, and the weak ones whose complements start within ``scope`` code points.

    An interval join of the parts with the identifiers and the secrets of the same
    text, each in order of their starts. A bare secret needs an identifier, an
    account needs a secret, and an endpoint needs both.
    """
    if all(kind < STRONG for kind, _, _ in parts):
        return parts
    identifiers = [start for kind, start, _ in parts if kind in (1, 3)]
    secrets = [start for kind, start, _ in parts if kind in (0, 2, 4)]

    def near(starts: list[int], at: int) -> bool:
        i = bisect_left(starts, at - scope)
        return i < len(starts) and starts[i] <= at + scope

    return [(kind, start, end) for kind, start, end in parts
            if kind < STRONG or (kind == 3 or near(identifiers, start)) and (kind == 4 or near(secrets, start))]


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id`` and ``spans`` to report (kind, start, end), by start, then kind, for every row.

    Each row is judged by its own text, so repeated or null ids don't matter. A null text has no spans.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in linked(parts_of(t), scope)]
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "spans"])

    return common.texts_of(docs).mapInArrow(scan, FOUND_SCHEMA)


def spelled(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts of the strong kinds, their digest and all spans."""
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return find_credentials(common.documents(spark, data_dir)).select(
        "doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(STRONG)],
        F.sha2(spelled(F.filter("spans", lambda s: s["kind"] < STRONG)), 256).alias("base_sha256"),
        spelled("spans").alias("spans"))


def redacted(text: str, scope: int = SCOPE) -> str:
    """``text`` with each reported credential as its kind in brackets; overlapping ones go under the first."""
    out, at = [], 0
    for kind, start, end in linked(parts_of(text), scope):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``docs`` with every reported credential replaced by its kind in brackets; all other columns stay.

    Every row is cleaned by its own text, with or without a ``doc_id``. Null texts stay null.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redacted(t, scope), na_action="ignore")

    return docs.withColumn("text", clean("text"))
