"""Alignment of two tokenizers: which of their tokens cover the same bytes of each document.

Both token sequences of a document spell the same bytes, so their ends are two sorted
lists. Between two neighbouring ends lies a stretch that belongs to one token of each
side: these two are linked. Where both sides end together, a group of tokens closes.

The merge of the ends is cut by merge paths: on each diagonal of the grid that both
lists span, a binary search finds how many ends of either list come first. The pieces
between diagonals hold equally many ends and are merged independently, however
unevenly the two sides cut the text. An end that both sides share may be split by a
diagonal, and a group may span several pieces; both are stitched from the pieces' edges.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import common

# Ends that one piece merges.
PIECE_ENDS = 1 << 16
# Bytes of text, or of one side's ids, that a task aligns at once.
BLOCK_BYTES = 1_000_000
# Pairs of token ids whose counts are sent to every task; the others' counts are joined.
FREQUENT_PAIRS = 1 << 20


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many elements of ``a`` and ``b`` stand before every ``piece``-th place of their merge.

    Of equal elements, that of ``a`` comes first. All diagonals are searched at once.
    """
    total = len(a) + len(b)
    place = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(place - len(b), 0), np.minimum(place, len(a))
    while (searching := low < high).any():
        i = (low + high) // 2
        more = np.zeros(len(place), bool)
        more[searching] = a[i[searching]] <= b[(place - i - 1)[searching]]
        low = np.where(more, i + 1, low)
        high = np.where(searching & ~more, i, high)
    return low, place - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """For each token of ``a`` and of ``b``, given by their ends, the other side's token where it ends.

    Every link stands in the result once: for an end that both sides share, the token
    of ``b`` has -1. Both lists end with the same number.
    """
    of_a, of_b = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    i, j = merge_path(a, b, piece)
    for i0, i1, j0, j1 in zip(i, i[1:], j, j[1:]):
        of_a[i0:i1] = j0 + np.searchsorted(b[j0:j1], a[i0:i1], "left")
        other = i0 + np.searchsorted(a[i0:i1], b[j0:j1], "right")
        # The element before may belong to the piece before.
        shared = (other > 0) & (a[other - 1] == b[j0:j1])
        of_b[j0:j1] = np.where(shared, -1, other)
    return of_a, of_b


class Vocabulary(NamedTuple):
    """A side's encoder and the bytes of its tokens by id."""

    encode: callable
    tokens: list[bytes]


@lru_cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE file; a space is put before the text."""
    encoder = common.ByteEncoder.load(path)
    return Vocabulary(lambda text: encoder.ids(" " + text),
                      [encoder.tokens.get(i, b"") for i in range(max(encoder.tokens) + 1)])


@lru_cache
def pieces(path: str) -> Vocabulary:
    """A sentencepiece model, which puts a space before the text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spelled = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return Vocabulary(lambda text: model.encode(text, num_threads=1),
                      [bytes([int(s[3:5], 16)]) if model.is_byte(i) else s.replace("▁", " ").encode()
                       for i, s in enumerate(spelled)])


def id_type(vocabulary: Vocabulary) -> np.dtype:
    return np.min_scalar_type(len(vocabulary.tokens))


class Block:
    """The links and groups of some documents' tokens, all computed at once."""

    def __init__(self, a_ids: list[np.ndarray], b_ids: list[np.ndarray], a: Vocabulary, b: Vocabulary):
        self.n_a, self.n_b = (np.array([len(x) for x in ids]) for ids in (a_ids, b_ids))
        self.a, self.b = (np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64) for ids in (a_ids, b_ids))
        lengths = [np.array([len(t) for t in side.tokens]) for side in (a, b)]
        # Both sides of a document have equally many bytes, so the running totals agree at every document's end.
        self.of_a, self.of_b = overlaps(np.cumsum(lengths[0][self.a]), np.cumsum(lengths[1][self.b]))
        self.alone = self.of_b >= 0

    def pairs(self, size_b: int) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of ids as single numbers: those where a token of ``a`` ends, and the others."""
        return self.a * size_b + self.b[self.of_a], self.a[self.of_b[self.alone]] * size_b + self.b[self.alone]

    def by_document(self, of_a: np.ndarray, of_b: np.ndarray) -> np.ndarray:
        """Sums of a value for each link, given in the order of ``pairs``."""
        total = np.zeros(len(self.n_a), np.int64)
        for values, n in ((of_a, self.n_a), (of_b, self._alone_in_document)):
            running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            ends = np.cumsum(n)
            total += running[ends] - running[ends - n]
        return total

    @property
    def _alone_in_document(self) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(self.alone)])
        ends = np.cumsum(self.n_b)
        return running[ends] - running[ends - self.n_b]

    def groups(self) -> tuple[np.ndarray, list[str]]:
        """Each document's number of groups, and the groups as text: ``a1,a2|b1;a3|b2,b3``."""
        last_b = np.flatnonzero(~self.alone)
        # The token of ``a`` that ends with such a token of ``b`` is the first to point at it.
        last_a = np.searchsorted(self.of_a, last_b, "right") - 1
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        group = np.arange(len(last_b))
        place_a = np.arange(len(self.a)) + np.repeat(last_b - size_b + 1, size_a)
        place_b = np.arange(len(self.b)) + np.repeat(last_a + 1, size_b)
        ids = np.empty(len(self.a) + len(self.b), np.int32)
        ids[place_a], ids[place_b] = self.a, self.b
        after = np.full(len(ids), ord(","), np.uint8)
        after[place_a[last_a]], after[place_b[last_b]] = ord("|"), ord(";")
        # One row of digits for each token, of which leading zeros are left out.
        width = len(str(max(ids.max(initial=0), 1)))
        powers = 10 ** np.arange(width - 1, -1, -1, dtype=np.int32)
        text = np.empty((len(ids), width + 1), np.uint8)
        text[:, :-1] = ids[:, None] // powers % 10 + ord("0")
        text[:, -1] = after
        shown = np.ones(text.shape, bool)
        shown[:, :-2] = ids[:, None] >= powers[:-1]
        written = np.concatenate([[0], np.cumsum(shown.sum(1))])[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])]
        flat = text[shown].tobytes().decode()
        n = np.diff(np.searchsorted(last_a, np.cumsum(self.n_a) - 1, "right"), prepend=0)
        return n, [flat[i:max(i, j - 1)] for i, j in zip(written, written[1:])]


def tokenized(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``row, doc_id, a, b``: every document's ids on both sides, and rows of ``pair, n`` that count links.

    A document has no ids if its text is null or empty, or if either side's tokens
    spell other bytes than a space and the text. Links are counted for each block
    of text, so most of them meet before any shuffle.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(a_path), pieces(b_path)
        row = TaskContext.get().partitionId() << 33
        for documents in blocks(batches):
            ids = []
            for text in documents.column(1).to_pylist():
                both = [side.encode(text) if text else [] for side in (a, b)]
                spelled = (b" " + text.encode()) if text else b""
                same = all(b"".join(map(side.tokens.__getitem__, x)) == spelled for side, x in zip((a, b), both))
                ids.append([np.array(x if same else [], id_type(side)) for side, x in zip((a, b), both)])
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + n), pa.int64()), documents.column(0),
                 *[pa.array([x[k].tobytes() for x in ids], pa.binary()) for k in (0, 1)],
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], schema=arrow)
            row += n
            with_ids = [x for x in ids if len(x[0])]
            if with_ids:
                block = Block(*zip(*with_ids), a, b)
                pair, times = np.unique(np.concatenate(block.pairs(len(b.tokens))), return_counts=True)
                empty = [pa.nulls(len(pair), field.type) for field in arrow][:4]
                yield pa.RecordBatch.from_arrays([*empty, pa.array(pair), pa.array(times)], schema=arrow)

    arrow = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("a", pa.binary()), ("b", pa.binary()),
                       ("pair", pa.int64()), ("n", pa.int64())])
    return common.stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "row long, doc_id long, a binary, b binary, pair long, n long"), "tokens")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BLOCK_BYTES bytes of the second column, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES)) + 1
        for i, j in zip([0, *cuts], [*cuts, batch.num_rows]):
            if j > i:
                yield batch.slice(i, j - i)


def link_counts(tokens: DataFrame, size_b: int) -> DataFrame:
    """``pair, n, best``: how many links of the whole corpus hold each pair, and whether that is its ``b`` id's highest."""
    counts = common.stored(tokens.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n")), "link-counts")
    b = F.pmod("pair", F.lit(size_b))
    # One row for each id of the vocabulary.
    highest = counts.groupBy(b.alias("b")).agg(F.max("n").alias("highest"))
    return counts.join(F.broadcast(highest), b == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def frequent_pairs(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``pair, n, best`` of the most frequent pairs, at most FREQUENT_PAIRS, ordered by pair."""
    size = F.floor(F.log2("n")).cast("int")
    held, least = 0, 64
    for magnitude, n in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += n
        if held > FREQUENT_PAIRS:
            break
        least = magnitude
    found = counts.where(size >= least).toPandas().sort_values("pair")
    return tuple(found[c].to_numpy() for c in ("pair", "n", "best"))


def aligned(tokens: DataFrame, counts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``row, doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups, rare`` for every document.

    ``n_best`` and ``count_sum`` cover the links of frequent pairs; ``rare`` lists the others
    as (pair, times), to be joined with ``counts``.
    """
    frequent = tokens.sparkSession.sparkContext.broadcast(frequent_pairs(counts))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(a_path), pieces(b_path)
        known, times, is_best = frequent.value
        known = np.append(known, np.int64(-1))  # a place for pairs beyond the last one

        def looked_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            at = np.searchsorted(known[:-1], pairs)
            found = known[at] == pairs
            return found, np.where(found, np.append(times, 0)[at], 0), found & np.append(is_best, False).astype(bool)[at]

        for batch in blocks(pa.RecordBatch.from_arrays([x.column(0), x.column(2), x.column(3), x.column(1)],
                                                       names=["row", "a", "b", "doc_id"]) for x in batches):
            a_ids, b_ids = ([np.frombuffer(x, id_type(side)) for x in batch.column(k).to_pylist()]
                            for k, side in ((1, a), (2, b)))
            block = Block(a_ids, b_ids, a, b)
            pairs = block.pairs(len(b.tokens))
            found = [looked_up(p) for p in pairs]
            n_groups, groups = block.groups()
            documents = [np.repeat(np.arange(len(a_ids)), n) for n in (block.n_a, block._alone_in_document)]
            rest = np.concatenate([np.stack([d[~f[0]], p[~f[0]]], 1) for d, p, f in zip(documents, pairs, found)])
            rest, n = np.unique(rest, axis=0, return_counts=True) if len(rest) else (rest, np.zeros(0, np.int64))
            offsets = np.searchsorted(rest[:, 0], np.arange(len(a_ids) + 1)).astype(np.int32)
            rare = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(rest[:, 1]), pa.array(n)], ["pair", "times"]))
            sums = [block.by_document(*values) for values in (
                [np.ones(len(p), np.int64) for p in pairs], [f[2] for f in found], [f[1] for f in found])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), *map(pa.array, (block.n_a, block.n_b, n_groups, *sums)),
                 pa.array(groups, pa.string()), rare],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"])

    return tokens.where("row IS NOT NULL").select("row", "doc_id", "a", "b").mapInArrow(
        align, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups string, rare array<struct<pair: long, times: long>>")


def align_documents(docs: DataFrame, a_path: str, b_path: str, *columns: str) -> DataFrame:
    """Align the tokens of a byte-level BPE file and of a sentencepiece model over every whole text.

    Returns for each row of ``docs``: ``doc_id``; ``n_a``, ``n_b``, ``n_groups``, ``n_links``;
    ``n_best``, the links whose pair of ids is the most frequent one of its ``b`` id in the
    whole corpus, ties included; ``count_sum``, the corpus-wide counts of the links' pairs
    added up; and ``columns``, expressions over ``groups``, the groups as text.

    Null and empty texts, and texts that either tokenizer changes, have zeros and no
    groups. Repeated rows are aligned as often as they occur. An empty table gives none.
    """
    size_b = len(pieces(b_path).tokens)
    tokens = tokenized(docs, a_path, b_path)
    counts = common.stored(link_counts(tokens, size_b), "link-counts")
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    found = common.stored(aligned(tokens, counts, a_path, b_path).select(
        "row", "doc_id", *numbers, "n_best", "count_sum", *map(F.expr, columns), "rare"), "aligned")
    rare = (found.select("row", F.explode("rare").alias("link")).select("row", "link.*").join(counts, "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("rare_best"),
                                F.sum(F.col("times") * F.col("n")).alias("rare_sum")))
    added = {whole: F.col(whole) + F.coalesce(part, F.lit(0))
             for whole, part in (("n_best", "rare_best"), ("count_sum", "rare_sum"))}
    return found.drop("rare").join(rare, "row", "left").withColumns(added).drop("row", "rare_best", "rare_sum")


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the sentencepiece vocabulary cut the documents, with a digest of the groups."""
    folder = os.path.dirname(common.tokenizer_path())
    return align_documents(common.documents(spark, data_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model",
                           "CASE WHEN n_a = 0 THEN '' ELSE sha2(groups, 256) END AS groups_sha256")
