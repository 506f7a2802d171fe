"""Compressed token files: documents as token ids under a range asymmetric numeral system.

A file is a Parquet table with one row for each segment. A segment holds whole
documents in ascending ``doc_id`` order, one static frequency table that all
its blocks share, and blocks that decode independently of each other. In a
block, token ``i`` belongs to lane ``i % LANES``; all lanes advance together,
so each step is one vector operation. A block's checkpoint names its place in
the payload, its lanes' coder states and a checksum of its tokens.
"""

from __future__ import annotations

import zlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.llm import common

LANES = 2048
BLOCK_TOKENS = 1 << 19
SEGMENT_TOKENS = 1 << 21
SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
END_OF_DOCUMENT = 2

SEGMENT_SCHEMA = ("part int, first_doc long, start_in_part long, n_tokens long, doc_ids array<long>, "
                  "doc_tokens array<long>, symbols binary, frequencies binary, payload binary, "
                  "blocks array<struct<tokens: long, words_from: long, states: binary, crc32: long>>")


def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens and their frequencies, scaled to sum to 2**SCALE_BITS, each at least 1."""
    symbols, counts = np.unique(tokens, return_counts=True)
    total = 1 << SCALE_BITS
    if len(symbols) > total:
        raise ValueError(f"a segment may hold at most {total} distinct tokens")
    scaled = np.maximum(1, counts * total // max(1, counts.sum()))
    excess = int(scaled.sum()) - total
    # What rounding added or lost is taken from, or given to, the most frequent tokens.
    for i in np.argsort(-scaled, kind="stable"):
        if excess <= 0:
            scaled[i] -= excess
            break
        cut = min(excess, int(scaled[i]) - 1)
        scaled[i] -= cut
        excess -= cut
    return symbols.astype(np.uint32), scaled.astype(np.uint64)


def encode_block(index: np.ndarray, freq: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code one block of symbol indexes; returns the lanes' final states and the 32-bit words."""
    states = np.full(LANES, LOWEST, dtype=np.uint64)
    shift, low = np.uint64(SCALE_BITS), np.uint64(0xFFFFFFFF)
    words = []
    for at in range((len(index) - 1) // LANES * LANES, -1, -LANES):
        step = index[at:at + LANES]
        x, f = states[:len(step)], freq[step]
        full = x >= ((LOWEST >> shift) << np.uint64(32)) * f
        words.append((x[full] & low).astype("<u4"))
        x[full] >>= np.uint64(32)
        quotient = x // f
        x[:] = (quotient << shift) + (x - quotient * f) + start[step]
    return states, np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")


def decode_block(n: int, states: np.ndarray, words: np.ndarray, slots: np.ndarray,
                 freq: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Inverse of ``encode_block``; ``slots`` maps each scaled position to its symbol index."""
    states = states.copy()
    out = np.empty(n, dtype=slots.dtype)
    mask, used = np.uint64((1 << SCALE_BITS) - 1), 0
    for at in range(0, n, LANES):
        x = states[:min(LANES, n - at)]
        slot = x & mask
        step = slots[slot]
        out[at:at + LANES] = step
        x[:] = freq[step] * (x >> np.uint64(SCALE_BITS)) + slot - start[step]
        empty = np.flatnonzero(x < LOWEST)
        x[empty] = (x[empty] << np.uint64(32)) | words[used:used + len(empty)]
        used += len(empty)
    return out


def encode_segment(tokens: np.ndarray) -> dict:
    symbols, freq = frequency_table(tokens)
    start = np.cumsum(freq) - freq
    index = np.searchsorted(symbols, tokens)
    blocks, payload, at = [], [], 0
    for i in range(0, len(tokens), BLOCK_TOKENS):
        states, words = encode_block(index[i:i + BLOCK_TOKENS], freq, start)
        part = tokens[i:i + BLOCK_TOKENS]
        blocks.append({"tokens": len(part), "words_from": at, "states": states.astype("<u8").tobytes(),
                       "crc32": zlib.crc32(part.astype("<u4").tobytes())})
        payload.append(words)
        at += len(words)
    return {"symbols": zlib.compress(symbols.astype("<u4").tobytes(), 1),
            "frequencies": zlib.compress(freq.astype("<u4").tobytes(), 1),
            "payload": np.concatenate(payload).tobytes(), "blocks": blocks}


def decode_segment(segment: dict, blocks: list[int] | None = None) -> np.ndarray:
    """The tokens of a segment, or of only the given blocks; a damaged block raises ValueError."""
    symbols = np.frombuffer(zlib.decompress(segment["symbols"]), "<u4")
    freq = np.frombuffer(zlib.decompress(segment["frequencies"]), "<u4").astype(np.uint64)
    start = np.cumsum(freq) - freq
    slots = np.repeat(np.arange(len(symbols), dtype=np.uint32), freq.astype(np.int64))
    payload = np.frombuffer(segment["payload"], "<u4").astype(np.uint64)
    out = []
    for i, block in enumerate(segment["blocks"]):
        if blocks is None or i in blocks:
            states = np.frombuffer(block["states"], "<u8")
            tokens = symbols[decode_block(block["tokens"], states, payload[block["words_from"]:], slots, freq, start)]
            if zlib.crc32(tokens.astype("<u4").tobytes()) != block["crc32"]:
                raise ValueError(f"block {i} of the segment that starts at document {segment['first_doc']} is damaged")
            out.append(tokens)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Tokenize every whole text and write the ids in ascending ``doc_id`` order to ``path``.

    A null or empty text becomes the end id alone. Rows that share a ``doc_id``
    are all written, next to each other. An empty table gives an empty file.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = common.ByteEncoder.load(tokenizer)
        part, before, held = TaskContext.get().partitionId(), 0, []

        def close() -> pa.RecordBatch:
            nonlocal before, held
            tokens = np.frombuffer(b"".join(ids for _, ids in held), "<u4")
            row = encode_segment(tokens) | {
                "part": part, "first_doc": held[0][0], "start_in_part": before, "n_tokens": len(tokens),
                "doc_ids": [d for d, _ in held], "doc_tokens": [len(ids) // 4 for _, ids in held]}
            before, held = before + len(tokens), []
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        size = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                ids, texts = (batch.column(k).slice(i, 256).to_pylist() for k in (0, 1))
                for doc_id, coded in zip(ids, encoder.encode(texts)):
                    held.append((doc_id, coded + end))
                    size += len(coded) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield close()
                        size = 0
        if held:
            yield close()

    arrow = pa.schema([
        ("part", pa.int32()), ("first_doc", pa.int64()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("symbols", pa.binary()),
        ("frequencies", pa.binary()), ("payload", pa.binary()),
        ("blocks", pa.list_(pa.struct([("tokens", pa.int64()), ("words_from", pa.int64()),
                                       ("states", pa.binary()), ("crc32", pa.int64())])))])
    (common.texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENT_SCHEMA)
     .write.option("compression", "uncompressed").parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file: ``doc_id, start, n_tokens, ids_crc32`` and the ``ids`` as little-endian binary.

    ``start`` counts the ids of all documents before this one in the file.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                ids = decode_segment(segment).astype("<u4")
                ends = np.cumsum(segment["doc_tokens"])
                starts = ends - segment["doc_tokens"]
                each = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(segment["doc_ids"], pa.int64()), pa.array(starts + segment["base"], pa.int64()),
                    pa.array(segment["doc_tokens"], pa.int64()), pa.array([zlib.crc32(x) for x in each], pa.int64()),
                    pa.array(each, pa.binary())], names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each written part, so the running total runs over a short table.
    parts = segments.groupBy("part").agg(F.min(F.struct("first_doc", "part")).alias("first"),
                                         F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    return (segments.join(parts, "part")
            .select("first_doc", "doc_ids", "doc_tokens", "symbols", "frequencies", "payload", "blocks",
                    (F.col("part_start") + F.col("start_in_part")).alias("base"))
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a compressed token file and list each document's place and checksum in it."""
    path = common.work_path(spark, "tokens")
    write_token_file(common.documents(spark, data_dir), path, common.tokenizer_path())
    return read_token_file(spark, path).drop("ids")
