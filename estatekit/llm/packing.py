"""Packing documents into training sequences by minimum bin slack.

Each sequence starts from the longest piece left. A subset-sum computation over
the lengths still available, with a bitset of reachable sums, then finds the
combination that fills the rest most fully, and those pieces are removed.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import common

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 50_000


def fullest(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, out of those with a count, whose sum comes closest to ``room`` without exceeding it.

    Longer pieces are offered first, so short ones stay for later gaps; the
    search ends as soon as the room can be filled exactly.
    """
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, size = min(int(counts[length]), room // length), 1
        while left and not reach >> room & 1:
            take = min(size, left)  # 1, 2, 4, ... copies at once reach every number of copies
            steps.append((reach, length, take))
            reach |= reach << length * take & within
            left, size = left - take, size * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece may be longer than ``capacity``."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    order = np.argsort(lengths, kind="stable")
    taken = np.cumsum(counts) - counts  # where the unused pieces of each length start in ``order``
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    longest = capacity
    while longest:
        if not counts[longest]:
            longest -= 1
            continue
        counts[longest] -= 1
        pattern = [longest, *fullest(counts, capacity - longest)]
        counts[longest] += 1
        kinds, copies = np.unique(pattern, return_counts=True)
        # The same combination stays the fullest one while its lengths last.
        times = int((counts[kinds] // copies).min())
        numbers, at = np.arange(used, used + times), 0
        for length in pattern:
            rows = order[taken[length]:taken[length] + times]
            sequence[rows], offset[rows] = numbers, at
            taken[length] += times
            counts[length] -= times
            at += length
        used += times
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenize every whole text, add the end id, and cut only documents longer than ``capacity``.

    The first piece of a cut document takes the remainder and the others are
    full. A null or empty text gives one piece with the end id alone. ``ids`` holds
    the piece's token ids as little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = common.ByteEncoder.load(tokenizer)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                docs_, texts = (batch.column(k).slice(i, 256).to_pylist() for k in (0, 1))
                rows = []
                for doc_id, coded in zip(docs_, encoder.encode(texts)):
                    coded += end
                    n = len(coded) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, coded[4 * a:4 * b])
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return common.texts_of(docs).mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces, whose ``row`` is unique and is dropped.

    Pieces are dealt at random into groups of about ``group_pieces``, each
    packed by one task, so memory stays bounded at any input size. Only lengths are
    dealt; the places found are joined to the pieces. A group leaves at most its last
    sequences unfilled. Repeated documents are packed as often as they occur.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")  # a repeated task must find the same places
        sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({"row": rows["row"], "sequence_id": key[0] * (1 << 32) + sequence, "offset": offset})

    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("long").alias("group"))
    placed = dealt.groupBy("group").applyInPandas(packed, "row long, sequence_id long, offset long")
    return pieces.join(placed, "row").drop("row")


def pack_documents(docs: DataFrame) -> DataFrame:
    """The token ids of every document, whole or in pieces, each with its sequence and its offset there."""
    pieces = token_pieces(docs, common.tokenizer_path()).withColumn("row", F.monotonically_increasing_id())
    return pack(common.stored(pieces, "pieces"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens stand in the training sequences, with a checksum of the ids."""
    return pack_documents(common.documents(spark, data_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
