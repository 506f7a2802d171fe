"""Quality by perplexity under an n-gram model of trusted text.

The model is an interpolated, modified Kneser-Ney model over pairs of words. Words
are hashed to CLASSES, so what depends on a single word is an array of known size;
the pairs and their counts grow with the corpus and are dealt to shards.

A pair's information is that of its two words alone, less a gain if trusted text
has the pair. The first part is summed where a document is read. For the second,
every document's distinct pairs are joined with the counts of their shard. Pairs
travel as sorted, compressed arrays, which take about a third of the space of rows.

A document fails if its perplexity is above a high quantile of trusted documents in
its language. These are held out: the model has not seen them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import common
from estatekit.sources.tables import read_table

CLASS_BITS = 20
CLASSES = 1 << CLASS_BITS
KEPT_QUANTILE = 0.995
# One trusted document in this many sets the thresholds instead of training the model.
HELD_OUT = 10
SLICE_WORDS = 1 << 21
SHARD_CHARS = 1 << 26
LEAST_SHARDS = 16
# Up to this many trusted ids are sent to every task; with more, the documents' texts are shuffled to them.
BROADCAST_IDS = 2_000_000
# Stands for a null doc_id inside packed arrays.
NO_ID = -(1 << 63)
_BLOCKS = 16
_COUNTS = "shard int, pairs binary, n binary"


def packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit integers, bytes of equal weight together."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def word_classes(text: str) -> np.ndarray:
    """Classes of a text's words in lower case, between two zeros; nothing for a text without words."""
    words = text.lower().encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    return np.concatenate([[0], hashes % (CLASSES - 1) + 1, [0]]) if words else hashes


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of some texts, each one's number of word pairs, and all pairs in order; about SLICE_WORDS words at a time."""
    for batch in batches:
        ids, classes, size = [], [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(NO_ID if doc_id is None else doc_id)
            classes.append(word_classes(text.as_py()))
            size += len(classes[-1])
            if size >= SLICE_WORDS:
                yield word_pairs(ids, classes)
                ids, classes, size = [], [], 0
        if ids:
            yield word_pairs(ids, classes)


def word_pairs(ids: list[int], classes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths, words = np.array([len(c) for c in classes]), np.concatenate(classes)
    inside = np.ones(len(words), bool)
    inside[np.cumsum(lengths)[lengths > 0] - 1] = False  # a text's last word starts no pair
    at = np.flatnonzero(inside)
    return np.array(ids, np.int64), np.maximum(lengths - 1, 0), (words[at] << CLASS_BITS) | words[at + 1]


def by_shard(pairs: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the positions of its pairs, in order."""
    shard = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    return ((s, order[a:b]) for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a)


def count_pairs(docs: DataFrame, shards: int) -> DataFrame:
    """``shard, pairs, n``: how often each pair of words occurs in all texts, one row for each shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, pairs in slices(batches):
            pairs, n = np.unique(pairs, return_counts=True)
            rows = [(s, packed(np.diff(pairs[at], prepend=0)), packed(n[at])) for s, at in by_shard(pairs, shards)]
            yield pa.RecordBatch.from_pylist([dict(zip(("shard", "pairs", "n"), r)) for r in rows],
                                             pa.schema([("shard", pa.int32()), ("pairs", pa.binary()), ("n", pa.binary())]))

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = np.concatenate([np.cumsum(unpacked(p)) for p in rows["pairs"]])
        n = np.concatenate([unpacked(p) for p in rows["n"]])
        order = np.argsort(pairs, kind="stable")
        pairs, n = pairs[order], n[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pd.DataFrame({"shard": rows["shard"][:1], "pairs": [packed(np.diff(pairs[first], prepend=0))],
                             "n": [packed(np.add.reduceat(n, first))]})

    return common.texts_of(docs).mapInArrow(count, _COUNTS).groupBy("shard").applyInPandas(add, _COUNTS)


def class_totals(counts: DataFrame) -> np.ndarray:
    """Seven numbers for each word class.

    As first word: occurrences, different pairs, and pairs that occur once, twice,
    three and four times. As second word: different pairs.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((7, CLASSES), np.int64)
        for batch in batches:
            for p, c in zip(batch.column("pairs"), batch.column("n")):
                pairs, n = np.cumsum(unpacked(p.as_py())), unpacked(c.as_py())
                first = pairs >> CLASS_BITS
                totals[0] += np.bincount(first, n, CLASSES).astype(np.int64)
                totals[1] += np.bincount(first, minlength=CLASSES)
                for k in range(1, 5):
                    totals[k + 1] += np.bincount(first[n == k], minlength=CLASSES)
                totals[6] += np.bincount(pairs & (CLASSES - 1), minlength=CLASSES)
        parts = [packed(part.ravel()) for part in np.split(totals, _BLOCKS, axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(parts, pa.binary())],
                                         names=["block", "totals"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": rows["block"][:1], "totals": [packed(sum(map(unpacked, rows["totals"])))]})

    schema = "block int, totals binary"
    # The driver gets one array of known size, whatever the corpus holds.
    rows = counts.select("pairs", "n").mapInArrow(tally, schema).groupBy("block").applyInPandas(add, schema).collect()
    if not rows:
        return np.zeros((7, CLASSES), np.int64)
    return np.concatenate([unpacked(r.totals).reshape(7, -1) for r in sorted(rows, key=lambda r: r.block)], axis=1)


def discounts(times: list[int]) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, given how many things occur once, twice, three and four times."""
    t = [max(1, int(x)) for x in times]
    rate = t[0] / (t[0] + 2 * t[1])
    return np.array([0.0] + [min(k, max(0.1, k - (k + 1) * rate * t[k] / t[k - 1])) for k in (1, 2, 3)])


@dataclass
class WordModel:
    """What the model knows of single words, as arrays over the word classes."""

    chance: np.ndarray  # of a word, whatever precedes it
    total: np.ndarray  # occurrences as the first word of a pair
    left: np.ndarray  # the share that a first word leaves to words it was never seen with
    cut: np.ndarray  # discounts of a pair's count

    @classmethod
    def of(cls, totals: np.ndarray) -> "WordModel":
        total, kinds, *times, contexts = totals
        low, cut = discounts([(contexts == k).sum() for k in range(1, 5)]), discounts([t.sum() for t in times])
        taken, everything = low[np.minimum(contexts, 3)], max(1, contexts.sum())
        spare = taken.sum() / everything if contexts.any() else 1.0
        taken_pairs = cut[1] * times[0] + cut[2] * times[1] + cut[3] * (kinds - times[0] - times[1])
        return cls((contexts - taken) / everything + spare / CLASSES, np.maximum(total, 1),
                   np.where(total > 0, taken_pairs / np.maximum(total, 1), 1.0), cut)

    def without_pair(self, pairs: np.ndarray) -> np.ndarray:
        """Probability of each pair's second word after its first, if trusted text lacks the pair."""
        return self.left[pairs >> CLASS_BITS] * self.chance[pairs & (CLASSES - 1)]

    def with_pair(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The same for pairs that trusted text has ``n`` times."""
        return (n - self.cut[np.minimum(n, 3)]) / self.total[pairs >> CLASS_BITS] + self.without_pair(pairs)


def score(docs: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """``doc_id, perplexity`` for every different ``doc_id``; without any word the perplexity is null.

    Rows with the same ``doc_id``, or with none, are scored as one text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordModel.of(class_totals(counts)))
    columns = {"shard": pa.int32(), "ids": pa.binary(), "pairs": pa.binary(), "doc": pa.binary(), "n": pa.binary(),
               "bits": pa.binary()}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, pairs in slices(batches):
            doc = np.repeat(np.arange(len(ids)), lengths)
            bits = np.bincount(doc, -np.log2(shared.value.without_pair(pairs)), len(ids))
            # Sums of single words pass through any shard; n is the number of pairs here.
            rows = [{"shard": int(ids[0] % shards), "ids": packed(ids), "n": packed(lengths), "bits": bits.tobytes()}]
            width = len(ids).bit_length()
            both, n = np.unique((pairs << width) | doc, return_counts=True)
            pairs, doc = both >> width, both & ((1 << width) - 1)
            rows += [{"shard": s, "ids": packed(ids), "pairs": packed(np.diff(pairs[at], prepend=0)),
                      "doc": packed(doc[at]), "n": packed(n[at])} for s, at in by_shard(pairs, shards)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(columns.items())))

    def answer(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        model, out = shared.value, []
        have = np.concatenate([np.cumsum(unpacked(p)) for p in known["pairs"]] + [[1 << 62]]).astype(np.int64)
        times = np.concatenate([unpacked(p) for p in known["n"]] + [[0]]).astype(np.int64)
        for row in asked.itertuples():
            ids, n = unpacked(row.ids), unpacked(row.n)
            if row.bits is not None:
                out.append((ids, np.frombuffer(row.bits), n))
                continue
            pairs = np.cumsum(unpacked(row.pairs))
            at = np.searchsorted(have, pairs)
            hit = np.flatnonzero(have[at] == pairs)
            pairs, doc = pairs[hit], unpacked(row.doc)[hit]
            gain = np.log2(model.without_pair(pairs) / model.with_pair(pairs, times[at[hit]])) * n[hit]
            some = np.unique(doc)
            out.append((ids[some], np.bincount(doc, gain, len(ids))[some], np.zeros(len(some), np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 3
        return pd.DataFrame(dict(zip(("doc_id", "bits", "n"), columns)))

    asked = common.texts_of(docs).mapInArrow(ask, ", ".join(f"{c} {'int' if c == 'shard' else 'binary'}" for c in columns))
    parts = counts.groupBy("shard").cogroup(asked.groupBy("shard")).applyInPandas(answer, "doc_id long, bits double, n long")
    return (parts.groupBy("doc_id").agg(F.sum("bits").alias("bits"), F.sum("n").alias("n"))
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
                    F.when(F.col("n") > 0, F.pow(F.lit(2.0), F.col("bits") / F.col("n"))).alias("perplexity")))


def classify(docs: DataFrame, trusted_ids: DataFrame, quantile: float = KEPT_QUANTILE) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for every row of ``docs``.

    ``trusted_ids`` has the ``doc_id`` of trusted documents. The threshold is the
    quantile of held-out trusted documents in the same language (a null language is
    one of its own), or of all of them for a language without any. Without a
    perplexity a document isn't kept; without held-out documents every other one is.
    """
    trusted_ids = common.stored(trusted_ids.select(F.col("doc_id").cast("long")).distinct(), "trusted-ids")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    training = trusted_ids.where(~held_out)
    if training.count() <= BROADCAST_IDS:
        training = F.broadcast(training)
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(LEAST_SHARDS, math.ceil(chars / SHARD_CHARS))
    counts = common.stored(count_pairs(docs.join(training, "doc_id", "left_semi"), shards), "word-pairs")

    scores = score(docs, counts, shards).withColumnRenamed("doc_id", "_id")
    scores = common.stored(docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"))
                           .join(scores, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id"), "perplexity")
    bar = F.percentile_approx("perplexity", quantile, 10_000)
    trusted = scores.join(trusted_ids.where(held_out), "doc_id", "left_semi")
    by_language = trusted.groupBy(F.col("lang").alias("_lang")).agg(bar.alias("own"))
    overall = trusted.agg(bar.alias("bar")).first().bar
    threshold = F.coalesce("own", F.lit(overall if overall is not None else float("inf")))
    return (scores.join(by_language, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "lang", "perplexity", threshold.alias("threshold"),
                    F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept")))


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against the text of documents labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return classify(common.documents(spark, data_dir), good)
