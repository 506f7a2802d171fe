"""Exact Jaccard join of documents on word n-grams, with the links' components.

Index lists. Shingles are ordered from rare to common, by their counts in all
documents. Two similar sets share their first common shingle within the first
positions of both, so only those positions are indexed, and all later ones are
skipped. Shingles that no other set has come first and need no list. A passage that
thousands of documents share stands at late positions and brings nothing together.

Answers from similar sets. Sets that meet in a list form a group. Inside a large
group, each set is described by its difference from the group's common content.
Two sets' distance follows from those short differences. All sets that are close to
the most central one get its answers; only the others are looked at again.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.llm import common
from estatekit.llm.components import connected_components
from estatekit.llm.shingles import mixed, shingle_set

WORDS = 5
SIMILARITY = 0.8
# Sets of a group of up to this many are compared in one task.
GROUP_SETS = 12_000
# One of so many shingles, picked by hash, has its occurrences counted.
COUNTED_ONE_OF = 3
CENTRE_SETS = 15
ROUNDS = 4


def allowed(n: np.ndarray | int, percent: int):
    """Most shingles by which a set of ``n`` may differ from a similar one of any size."""
    return n * (100 - percent) // percent


def prefix_size(n: np.ndarray | int, percent: int):
    """So many of a set's first shingles, in an order common to all sets, hold one of any similar set."""
    return n * (100 - percent) // 100 + 1


def shingled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, counted, further`` for every row; equal sets share a 64-bit key.

    ``counted`` holds the shingles whose occurrences are counted, a fixed share of all
    that exist, picked by hash: enough to fill a set's first positions. ``further`` fills
    them up in a set that has too few. Only the first copy of a set in a task has them.
    A text without words has a null key.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, keys, counted, further = [], [], [], []
            for text in batch.column(1).to_pylist():
                s = shingle_set(text, words)
                key = int(mixed(np.add.reduce(mixed(s), keepdims=True)).view(np.int64)[0]) if len(s) else None
                sizes.append(len(s))
                keys.append(key)
                chosen = s % np.uint64(COUNTED_ONE_OF) == 0
                new = key is not None and key not in seen
                counted.append(s[chosen].view(np.int64) if new else None)
                further.append(s[~chosen][:max(0, prefix_size(len(s), percent) - chosen.sum())].view(np.int64) if new else None)
                seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 *(pa.array(c, pa.list_(pa.int64())) for c in (counted, further))],
                names=["doc_id", "n_shingles", "set_key", "counted", "further"])

    return common.texts_of(docs).mapInArrow(
        describe, "doc_id long, n_shingles long, set_key long, counted array<long>, further array<long>")


def index_lists(described: DataFrame, percent: int) -> DataFrame:
    """``set_key, list``: the shingles at each set's first positions, where another set has them too.

    The order is: counted shingles of a single set, counted ones from rare to common,
    all others. Shingles of a single set take up positions without naming a list, so
    most sets that resemble no other are in none.
    """
    new = described.where("counted IS NOT NULL")
    shingles = new.select("set_key", F.explode("counted").alias("list"))
    repeated = (shingles.groupBy("list").agg(F.count("*").alias("n"), F.min("set_key").alias("a"), F.max("set_key").alias("b"))
                .where("a <> b").select("list", "n"))
    places = F.least(F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1, F.col("size"))
    sets = (new.select("set_key", "n_shingles", F.size("counted").alias("size"), "further").dropDuplicates(["set_key"]))
    in_others = (shingles.join(repeated, "list").groupBy("set_key")
                 .agg(F.array_sort(F.collect_set(F.struct("n", "list"))).alias("repeated")))
    free = places - (F.col("size") - F.size("repeated"))
    first = (in_others.join(sets, "set_key").where(free > 0)
             .select("set_key", F.explode(F.slice("repeated", F.lit(1), free.cast("int"))).alias("found"))
             .select("set_key", "found.list"))
    return first.unionAll(sets.select("set_key", F.explode("further")))


def neighbours(lists: DataFrame) -> DataFrame:
    """``a, b``: each set with the smallest one in each of its lists, so every list stays connected."""
    smallest = lists.groupBy("list").agg(F.min("set_key").alias("b"), F.max("set_key").alias("last")).where("b <> last")
    return (lists.join(smallest, "list").where("b <> set_key")
            .select(F.col("set_key").alias("a"), "b").distinct())


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that links reach from it.

    The sets are indexed once more by their first shingles, this time by how many sets
    of this group hold each one. Few then meet in a list, and only those are compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, shingle, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((shingle, owners[shingle], owner))
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    shingle = shingle[order]
    indexed = (place < prefix_size(sizes, percent)[owner]) & (owners[shingle] > 1)
    by_list = np.lexsort((owner[indexed], shingle[indexed]))
    shingle, owner = shingle[indexed][by_list], owner[indexed][by_list]
    together = shingle[1:] == shingle[:-1]
    met = reached(np.arange(len(sets)), owner[:-1][together], owner[1:][together])
    members = np.argsort(met, kind="stable")
    first = np.arange(len(sets))
    for group in np.split(members, np.flatnonzero(np.diff(met[members])) + 1):
        if len(group) > 1:
            first[group] = group[compared_sets([sets[i] for i in group], percent)]
    return first


def reached(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that the links between ``a`` and ``b`` reach from each one."""
    while True:
        nearer = first.copy()
        least = np.minimum(first[a], first[b])
        for side in (a, b, first[a], first[b]):
            np.minimum.at(nearer, side, least)
        nearer = nearer[nearer]
        if (nearer == first).all():
            return first
        first = nearer


def compared_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """``linked_sets`` by comparing all pairs.

    Intersections come from products of blocks of the incidence matrix. Shingles
    of a single set add nothing to them.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), owners[column] > 1
    row, column = row[shared], (np.cumsum(owners > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        block = np.zeros((len(sets), 2048), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        both += block @ block.T
    similar = np.eye(len(sets), dtype=bool)
    for i in range(0, len(sets), 256):
        similar[i:i + 256] |= ((100 + percent) * both[i:i + 256].astype(np.int64)
                               >= percent * (sizes[i:i + 256, None] + sizes))
    first = np.arange(len(sets))
    while True:
        nearer = np.array([first[row].min() for row in similar])
        nearer = nearer[nearer]
        if (nearer == first).all():
            return first
        first = nearer


def compared(groups: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """``a, b``: each set of a group of bounded size with the smallest key that links reach within it."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_key").sort_values("set_key")
        key = rows["set_key"].to_numpy()
        return pd.DataFrame({"a": key, "b": key[linked_sets([np.asarray(s) for s in rows["shingles"]], percent)]})

    return groups.groupBy(*keys).applyInPandas(compare, "a long, b long")


def differences(large: DataFrame, percent: int) -> DataFrame:
    """``set_key, grp, slack, lists`` of the sets of large groups, seen from their group's centre.

    The centre holds the shingles of most of a few members. With ``d`` shingles of
    difference, a set of ``n`` has the slack ``n * c - d``, where c is
    (1 - t) / (1 + t). Two sets whose slacks sum to 0 or more are similar. Other
    similar pairs have differences that overlap, and share one of ``lists``.
    """
    rank = F.row_number().over(Window.partitionBy("grp").orderBy(F.xxhash64("set_key"), "set_key"))

    def middle(rows: pd.DataFrame) -> pd.DataFrame:
        tokens, n = np.unique(np.concatenate(rows["shingles"].to_list()), return_counts=True)
        return pd.DataFrame({"grp": rows["grp"].iloc[:1], "centre": [tokens[2 * n > len(rows)]]})

    chosen = large.select("grp", "set_key").withColumn("rank", rank).where(F.col("rank") <= CENTRE_SETS)
    centres = (large.join(chosen.select("set_key"), "set_key").groupBy("grp")
               .applyInPandas(middle, "grp long, centre array<long>"))

    def differ(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slack, lists = [], []
            for grp, shingles, centre in zip(batch["grp"], batch["shingles"], batch["centre"]):
                d = np.setxor1d(shingles, centre, assume_unique=True)
                slack.append(len(shingles) * (100 - percent) - len(d) * (100 + percent))
                # Similar sets share all but ``allowed`` of a longer difference, so that many and one suffice.
                order = np.sort(mixed(d.astype(np.int64).view(np.uint64)))[:allowed(len(shingles), percent) + 1]
                lists.append(mixed(order + np.uint64(grp % (1 << 63))).view(np.int64))
            yield pd.DataFrame({"set_key": batch["set_key"], "grp": batch["grp"], "slack": slack, "lists": lists})

    return common.stored(large.join(centres, "grp").select("set_key", "grp", "shingles", "centre").mapInPandas(
        differ, "set_key long, grp long, slack long, lists array<long>"), "differences")


def compared_in_blocks(large: DataFrame, percent: int) -> DataFrame:
    """``compared`` for groups of any size, with each pair of blocks of members in a task of its own."""
    half = GROUP_SETS // 2
    sizes = large.groupBy("grp").agg(F.ceil(F.count("*") / half).alias("blocks"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = large.join(sizes, "grp").withColumn("block", block).withColumn("other", other)
    return compared(dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}),
                    ["grp", "low", "high"], percent)


def components_of(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of the links between the sets of each group.

    A group that one task compares has its components at once. Larger groups
    leave links from several rounds, whose components are joined up at the end.
    """
    links = []
    for round_ in range(ROUNDS + 1):
        sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
        placed = common.stored(
            groups.join(sizes, "component").select(F.col("node").alias("set_key"), F.col("component").alias("grp"), "members"),
            "groups")
        members = sets.join(placed, "set_key")
        links.append(common.stored(compared(members.where(F.col("members") <= GROUP_SETS), ["grp"], percent), "links"))
        if not placed.where(F.col("members") > GROUP_SETS).take(1):
            if not round_:
                return links[0].toDF("node", "component")
            break
        large = members.where(F.col("members") > GROUP_SETS)
        if round_ == ROUNDS:
            links.append(common.stored(compared_in_blocks(large, percent), "links"))
            break
        seen = differences(large, percent)
        best = seen.groupBy("grp").agg(F.max(F.struct("slack", "set_key")).alias("best"))
        seen = seen.join(best, "grp").withColumn("apart", F.col("slack") + F.col("best.slack") < 0)
        links.append(seen.where("not apart").select(F.col("set_key").alias("a"), F.col("best.set_key").alias("b")))
        # Sets that are linked with the most central one are one class already: lists of such sets alone are skipped.
        lists = seen.select("set_key", "apart", F.explode("lists").alias("list"))
        unsettled = lists.groupBy("list").agg(F.max("apart").alias("apart")).where("apart").select("list")
        groups = connected_components(neighbours(lists.join(unsettled, "list", "left_semi")))
    result = links[0]
    for more in links[1:]:
        result = result.unionAll(more)
    return connected_components(result)


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = int(100 * SIMILARITY)) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents link when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` that links
    reach. A null or empty text has no shingles and links with nothing.
    Shingles and sets are told apart by 64-bit hashes.
    """
    described = common.stored(shingled(docs, words, percent), "shingled")
    groups = connected_components(neighbours(common.stored(index_lists(described, percent), "index-lists")))
    first = (described.join(groups, F.col("set_key") == F.col("node"), "left_semi")
             .groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["set_key", "shingles"])

    sets = common.stored(common.texts_of(docs).join(first, "doc_id").select("set_key", "text").mapInArrow(
        shingle, "set_key long, shingles array<long>"), "sets")
    linked = components_of(sets, groups, percent)
    documents = described.select("doc_id", "n_shingles", "set_key").join(
        linked, F.col("set_key") == F.col("node"), "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("class"))
    smallest = documents.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return documents.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_documents(common.documents(spark, data_dir), words=3, percent=90)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document, by ``doc_id``, of each group of near copies.

    Rows without a ``doc_id`` all stay, since none of them can be named first.
    """
    kept = similar_documents(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).unionAll(docs.where("doc_id is null"))
