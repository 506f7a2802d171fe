"""Benchmark decontamination: documents that hold a test item, up to a few edits.

An item with an error budget of k edits is cut into k + 1 pieces. If the item
stands in a document with at most k edits, at least one piece is untouched
(pigeonhole), so exact piece hits find every candidate place. Myers'
bit-parallel edit distance then verifies the text around each hit.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import common
from estatekit.sources.tables import read_table

ERROR_SHARE = 0.08
# Items are matched in blocks of at most this many characters, so what a task holds is bounded.
BLOCK_CHARS = 8_000_000
SPACES = dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")


def folded(text: str) -> str:
    """Lower case with every white-space character as a space; offsets stay those of ``text``."""
    lower = text.lower()
    if len(lower) != len(text):  # a few characters grow when lower-cased
        lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    return lower.translate(SPACES)


def pieces_of(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces of near-equal length that cover the item, with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """(distance, end) of the item's best occurrence in ``text`` within the budget, by Myers' bit vectors."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = every, 0, len(item), None
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        zero = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | ~(zero | up) & every, up & zero
        score += bool(plus & top) - bool(minus & top)
        # A match may start anywhere, so the row above the first character stays at 0.
        plus, minus = plus << 1 & every, minus << 1 & every
        up, down = minus | ~(zero | plus) & every, plus & zero
        if score <= budget and (best is None or score < best[0]):
            best = score, end
    return best


class ItemMatcher:
    """Finds test items in texts; built once for each task from one block of items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int, str, int]]] = {}
        for item_id, text in items:
            item = folded(text).strip()
            budget = math.floor(len(item) * error_share)
            for offset, piece in pieces_of(item, budget) if item else []:
                places.setdefault(piece, []).append((item_id, offset, item, budget))
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, start of the searched stretch, end of the match, distance), the best one for each item."""
        if not len(self.pieces):
            return []
        text, stretches = folded(text), {}
        for last, (length, found) in self.pieces.iter(text):
            for item_id, offset, item, budget in found:
                start = last + 1 - length - offset
                # Hits of the same occurrence shift by at most the budget: verify them once.
                stretches.setdefault((item_id, item, budget), set()).add(start // (budget + 1))
        out = []
        for (item_id, item, budget), starts in stretches.items():
            found, done = [], -1
            for start in sorted(starts):
                start = max(0, start * (budget + 1) - budget)
                if start >= done:
                    done = start + budget + 1
                    stretch = text[start:start + len(item) + 4 * budget + 2]
                    if match := (0, len(item) + stretch.index(item)) if item in stretch else best_match(item, stretch, budget):
                        found.append((match[0], start, start + match[1]))
            if found:
                distance, start, end = min(found)
                out.append((item_id, max(start, end - len(item) - distance), end, distance))
        return out


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items, streamed to the driver in blocks of bounded size."""
    block, size = [], 0
    for row in items.where(F.length("text") > 0).select("item_id", "text").toLocalIterator():
        if block and size + len(row.text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def find_leaks(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, item_id, start, end, distance`` for each test item that a document holds.

    At most ``error_share`` of an item's characters may be edited; case and the
    kind of white space don't count. Null and blank texts or items match nothing.
    Repeated rows give repeated matches. No shuffle: each block of items is one pass.
    """
    spark, result = docs.sparkSession, None
    for block in item_blocks(items, block_chars):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(shared.value, error_share)
            for batch in batches:
                rows = [(d, *m) for d, t in zip(*(c.to_pylist() for c in batch.columns)) for m in matcher.matches(t)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                                                 names=["doc_id", "item_id", "start", "end", "distance"])

        found = common.texts_of(docs).mapInArrow(
            search, "doc_id long, item_id long, start long, end long, distance long")
        result = found if result is None else result.unionAll(found)
    return result


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(common.documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def holds_no_item(items: Broadcast, error_share: float) -> Callable[[str], Column]:
    """A condition on a text column: none of ``items`` stands in the text. A null text holds none."""
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = ItemMatcher(items.value, error_share)
        for texts in batches:
            yield pd.Series([not (t and matcher.matches(t)) for t in texts], dtype=bool)

    return clean


def without_leaks(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without the documents that hold a test item.

    Each row is judged by its own text, with or without a ``doc_id``. Between two
    blocks of items the remaining rows are stored, so a task never holds the items
    of both.
    """
    for i, block in enumerate(item_blocks(items, block_chars)):
        clean = holds_no_item(docs.sparkSession.sparkContext.broadcast(block), error_share)
        docs = (common.stored(docs, "checked-for-leaks") if i else docs).where(clean("text"))
    return docs
