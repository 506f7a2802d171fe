"""Exact removal of long byte strings that occur more than once in a corpus.

Equal strings must meet in one task. Each string of ``length`` bytes is placed by
its anchor: the run of ANCHOR_BYTES inside it with the smallest hash. Equal strings
have equal anchors, so strings whose anchor occurs once are unique. The stretches
around the other anchors are dealt to shards, one copy of each. In a shard, a suffix
array and its permuted common prefixes show which strings start
twice. An anchor with too many different stretches for one shard has its strings
counted by hash instead.

Passages of many short words can repeat without reaching that length. They stay in
the text, but their documents are marked. They are placed in the same way, by an anchor
of ANCHOR_WORDS words, and compared by hash.
"""

from __future__ import annotations

import math
import re
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import common
from estatekit.llm.shingles import _BYTE, _STEP, located_words, mixed
from estatekit.llm.suffix_array import common_prefixes, suffix_array

REPEAT_BYTES = 400
ANCHOR_BYTES = 150
PASSAGE_WORDS = 51
ANCHOR_WORDS = 12
SHARD_BYTES = 3 << 20
FREQUENT = 1000
# Texts are hashed in pieces of this size, which bounds memory for very long ones.
PIECE_BYTES = 1 << 21
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_GAP = re.compile(rb"[\x20\x09-\x0D]")
_STRETCH = "doc_id long, anchor long, start long, end long, content long, by_words boolean"


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` values, from differences of one running sum."""
    n = len(values)
    powers = np.cumprod(np.full(n, _STEP))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers, out=sums[1:])
    back = np.cumprod(np.full(n - size + 1, _INVERSE))
    return mixed((sums[size:] - sums[:-size]) * back)


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value in every window of ``width`` values."""
    low = np.uint64((1 << 22) - 1)
    # The low bits carry the position, so equal values prefer the left one.
    smallest, size = (values & ~low) | np.arange(len(values), dtype=np.uint64), 1
    while size < width:
        step = min(size, width - size)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        size += step
    return (smallest & low).astype(np.int64)


def stretches(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(number of the text, anchor hash, start, end, hash of the content) of stretches that cover all strings.

    A stretch holds the consecutive strings that share an anchor.
    """
    data, offsets = b"\n".join(texts), np.cumsum([0, *(len(t) + 1 for t in texts)])
    for begin in range(0, len(data) - length + 1, PIECE_BYTES):
        piece = data[begin:begin + PIECE_BYTES + length - 1]
        hashes = run_hashes(_BYTE[np.frombuffer(piece, np.uint8)], ANCHOR_BYTES)
        anchor = smallest_in_windows(hashes, length - ANCHOR_BYTES + 1)
        # Strings that reach into the next text are left out.
        inside = np.ones(len(anchor) + 1, bool)
        for end in (offsets[1:] - begin).tolist():
            inside[max(0, end - length):max(0, end)] = False
        within = np.flatnonzero(inside[:-1])
        first = np.flatnonzero(np.diff(anchor[within], prepend=-1))
        a, b = within[first], within[np.append(first[1:], len(within))[:len(first)] - 1] + length
        content = np.fromiter((xxhash.xxh3_64_intdigest(piece[x:y]) for x, y in zip(a.tolist(), b.tolist())), np.uint64, len(a))
        text = np.searchsorted(offsets, a + begin, "right") - 1
        start = begin - offsets[text]
        yield text, hashes[anchor[a]].view(np.int64), a + start, b + start, content.view(np.int64)


def passage_words(texts: list[bytes], words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(number of the text, word hash, start, end) of the words of all texts, in overlapping parts.

    Every run of ``words`` words is whole in one part.
    """
    data, found, begin = b"\n".join(texts), [], 0
    while begin < len(data):
        gap = _GAP.search(data, begin + PIECE_BYTES)
        end = gap.start() if gap else len(data)
        hashes, starts, ends = located_words(data[begin:end])
        found.append((hashes, starts + begin, ends + begin))
        begin = end
    if found:
        hashes, starts, ends = map(np.concatenate, zip(*found))
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        text = np.searchsorted(offsets, starts, "right") - 1
        columns = text, hashes, starts - offsets[text], ends - offsets[text]
        for at in range(0, len(hashes) - words + 1, PIECE_BYTES):
            yield tuple(c[at:at + PIECE_BYTES + words - 1] for c in columns)


def passages(texts: list[bytes], words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``stretches`` for runs of ``words`` words, as arrays that begin with the number of the text."""
    for text, hashes, starts, ends in passage_words(texts, words):
        runs, short = run_hashes(hashes, words), run_hashes(hashes, ANCHOR_WORDS)
        within = np.flatnonzero(text[:len(runs)] == text[words - 1:])
        anchor = smallest_in_windows(short, words - ANCHOR_WORDS + 1)[within]
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        a, b = within[first], within[np.append(first[1:], len(within))[:len(first)] - 1]
        # The first and the last run overlap, so together they hold the whole stretch.
        content = mixed(runs[a] * _STEP + runs[b] + (b - a).astype(np.uint64))
        yield text[a], short[anchor[first]].view(np.int64), starts[a], ends[b + words - 1], content.view(np.int64)


def locate(docs: DataFrame, length: int, words: int) -> DataFrame:
    """Every stretch of every text, of strings of ``length`` bytes and, ``by_words``, of runs of ``words`` words."""
    names = ["doc_id", "anchor", "start", "end", "content", "by_words"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                ids, texts = (batch.column(k).slice(i, 100).to_pylist() for k in (0, 1))
                ids, texts = np.array(ids, np.int64), [t.encode("utf-8", "surrogatepass") for t in texts]
                for by_words, found in ((False, stretches(texts, length)), (True, passages(texts, words))):
                    for text, *columns in found:
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, (ids[text], *columns, np.full(len(text), by_words)))], names=names)

    return docs.mapInArrow(find, _STRETCH)


def cut(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` stretches without their places, and with ``bytes``: their text."""
    kept = wanted.drop("doc_id", "start", "end")

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, found = batch.column("parts"), []
            starts, ends = (parts.flatten().field(c).to_pylist() for c in ("start", "end"))
            at = 0
            for text, n in zip(batch.column("text"), parts.value_lengths().to_pylist()):
                data = text.as_py().encode("utf-8", "surrogatepass")
                found += [data[a:b] for a, b in zip(starts[at:at + n], ends[at:at + n])]
                at += n
            yield pa.RecordBatch.from_arrays([*(parts.flatten().field(c) for c in names), pa.array(found, pa.binary())],
                                             names=[*names, "bytes"])

    names = kept.columns
    parts = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", *names)).alias("parts"))
    return docs.join(parts, "doc_id").select("text", "parts").mapInArrow(
        slices, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema), "bytes binary"]))


def with_totals(rows: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of stored ``rows`` with ``totals``, which has one row for each key and the number ``n`` of its rows.

    Keys with more than one in FREQUENT of all rows, of which there are fewer than
    FREQUENT, are sent to every task. Their rows stay where they are.
    """
    many = F.col("n") > rows.count() / FREQUENT
    frequent = F.broadcast(totals.where(many))
    others = rows.join(F.broadcast(totals.where(many).select(keys)), keys, "left_anti").join(totals.where(~many), keys)
    return rows.join(frequent, keys).unionByName(others)


def repeated_strings(pieces: DataFrame, length: int) -> DataFrame:
    """``anchor, content, from, to`` of every string of ``length`` bytes that starts twice or more in the pieces.

    Counts hashes of single strings, so no task needs all the pieces of an anchor.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, piece in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(piece) - length + 1
                hashes = [xxhash.xxh3_64_intdigest(piece[i:i + length]) - (1 << 63) for i in range(n)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (
                    hashes, np.full(n, anchor), np.full(n, content), np.arange(n))], names=["string", "anchor", "content", "from"])

    strings = common.stored(pieces.mapInArrow(split, "string long, anchor long, content long, from long"), "strings")
    often = common.stored(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1"), "repeated-strings")
    return with_totals(strings, often, ["string"]).select("anchor", "content", "from", (F.col("from") + length).alias("to"))


def shared_passages(pieces: DataFrame, words: int) -> DataFrame:
    """``anchor, content`` of the pieces with a run of ``words`` words that another document has too.

    ``first_doc`` and ``last_doc`` are the smallest and the largest id of the documents with the piece.
    """
    names = ["passage", "anchor", "content", "first_doc", "last_doc"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in names[1:]]
            for piece, hashes, *_ in passage_words(batch.column("bytes").to_pylist(), words):
                runs = run_hashes(hashes, words).view(np.int64)
                within = np.flatnonzero(piece[:len(runs)] == piece[words - 1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[within]), *(pa.array(c[piece[within]]) for c in columns)], names=names)

    runs = common.stored(pieces.mapInArrow(split, ", ".join(f"{c} long" for c in names)), "passages")
    owners = runs.groupBy("passage").agg(F.count("*").alias("n"), F.min("first_doc").alias("a"), F.max("last_doc").alias("b"))
    shared = common.stored(owners.where("a < b").select("passage", "n"), "shared-passages")
    return with_totals(runs.select("passage", "anchor", "content"), shared, ["passage"]).select("anchor", "content").distinct()


def repeated_runs(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of the piece, from, to) of the byte ranges covered by strings of ``length`` that start twice or more."""
    # Byte 255 never occurs in UTF-8 text, so it ends each piece; 0 ends the whole.
    text = np.append(np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8).astype(np.int16) + 1, np.int16(0))
    previous, shared = common_prefixes(text, suffix_array(text))
    twice = np.zeros(len(text), bool)
    long_ = np.flatnonzero(shared >= length)
    twice[long_] = twice[previous[long_]] = True
    offsets = np.cumsum([0, *(len(p) + 1 for p in pieces)])
    starts = np.flatnonzero(twice)
    piece = np.searchsorted(offsets, starts, "right") - 1
    # Equal texts can go on beyond the end of a piece.
    whole = starts + length < offsets[piece + 1]
    starts, piece = starts[whole], piece[whole]
    new = (np.diff(starts, prepend=-length - 1) > length) | (np.diff(piece, prepend=-1) > 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    piece = piece[first]
    return piece, starts[first] - offsets[piece], starts[last] - offsets[piece] + length


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of the covered bytes; runs that touch become one."""
    out: list[list[int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def find_repeats(docs: DataFrame, length: int = REPEAT_BYTES, words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, text, runs, shares_passage`` for every row with a ``doc_id``.

    ``runs`` are the byte ranges covered by strings of ``length`` bytes that start at
    any other place, in the same text or another. ``shares_passage`` tells whether
    another document has the same ``words`` words in a row, whatever the white space
    between them and the case of A-Z. Null texts count as empty; texts shorter than
    ``length`` bytes have no repeats. ``doc_id`` must be unique.
    """
    docs = common.texts_of(docs).where("doc_id is not null")
    located = common.stored(locate(docs, length, words), "stretches")
    # Copies of a stretch are merged before anything else, so a passage of many documents is one row from here on.
    kinds = common.stored(located.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
        *(F.first(c).alias(c) for c in ("doc_id", "start", "end", "by_words")))
        .withColumn("whole", F.when(F.col("by_words"), F.col("first_doc") < F.col("last_doc")).otherwise(F.col("copies") > 1)),
        "stretch-kinds")
    # A stretch that occurs twice is repeated throughout. Others are compared with all that have the same anchor.
    anchors = common.stored(kinds.groupBy("anchor").agg(
        F.count("*").alias("n"), F.sum(F.col("end") - F.col("start")).alias("size"), F.max("by_words").alias("by_words"),
        F.min("whole").alias("settled")).where("n > 1 and not settled").drop("settled"), "anchors")
    crowded = F.col("size") > SHARD_BYTES
    total = anchors.where(~crowded & ~F.col("by_words")).agg(F.sum("size")).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_BYTES))
    different = with_totals(kinds.drop("copies", "whole", "by_words"), anchors, ["anchor"]).drop("n")
    pieces = common.stored(cut(docs, common.stored(different, "mixed-stretches")), "pieces")
    strings = pieces.where("not by_words").select("anchor", "content", "size", "bytes")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        piece, start, end = repeated_runs(rows["bytes"].to_list(), length)
        return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[piece], "content": rows["content"].to_numpy()[piece],
                             "from": start, "to": end})

    compared = (strings.where(~crowded).drop("size").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
                .applyInPandas(compare, "anchor long, content long, from long, to long"))
    if not anchors.where(crowded & ~F.col("by_words")).isEmpty():
        compared = compared.unionByName(repeated_strings(strings.where(crowded).drop("size"), length))
    whole = kinds.where("whole and not by_words").select(
        "anchor", "content", F.lit(0).cast("long").alias("from"), (F.col("end") - F.col("start")).alias("to"))
    copies, keys = kinds.select("anchor", "content", F.col("copies").alias("n")), ["anchor", "content"]
    ranges = (compared.unionByName(whole).groupBy(keys).agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
              .join(copies, keys))
    found = with_totals(located.where("not by_words").drop("by_words"), common.stored(ranges, "repeated-ranges"), keys)
    runs = (found.select("doc_id", "start", F.explode("ranges").alias("r")).groupBy("doc_id").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("r.from")).alias("from"), (F.col("start") + F.col("r.to")).alias("to"))).alias("runs")))

    shared = shared_passages(pieces.where("by_words"), words).join(copies, keys).unionByName(
        kinds.where("whole and by_words").select(*keys, F.col("copies").alias("n"))).distinct()
    sharing = with_totals(located.where("by_words").select("doc_id", *keys), common.stored(shared, "shared-stretches"), keys)
    marks = runs.join(sharing.select("doc_id", F.lit(True).alias("shares_passage")).distinct(), "doc_id", "full")
    return docs.join(marks, "doc_id", "left").withColumn("shares_passage", F.coalesce("shares_passage", F.lit(False)))


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans, shares_passage``: every text as bytes without its repeated strings."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, runs, shares in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode("utf-8", "surrogatepass")
                spans = merged([(r["from"], r["to"]) for r in runs or []])
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, kept, len(data), len(data) - len(kept), len(spans), shares))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6,
                                                (pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.bool_()))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "shares_passage"])

    return find_repeats(docs, length).select("doc_id", "text", "runs", "shares_passage").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, shares_passage boolean")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing every repeated string of 400 bytes takes from each document, and a digest of the rest.

    Also tells which documents share a passage of over 50 words, even if it is too short to be removed.
    """
    return without_repeats(common.documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("has_repeats"), "shares_passage")
