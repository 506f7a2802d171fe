"""Toxicity: ordinal regression of severity grades on sparse word features.

A cumulative-link model gives P(grade > k) = sigmoid(weights . words - bar[k]).
All bars share the weights and rise with k. The result is the expected grade.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import common
from estatekit.sources.tables import read_table

# The model is fitted on at most this many labelled documents, picked by a hash of their id.
MAX_TRAINING_ROWS = 12_000
MIN_DOCUMENTS = 5
MIN_CERTAINTY = 3.0
GRADES = 4
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class SeverityModel:
    weights: dict[str, float]
    bars: np.ndarray

    def above(self, text: str) -> np.ndarray:
        """P(grade > k) for each k."""
        found = self.weights.keys() & set(WORD.findall(text.lower()))
        return 1 / (1 + np.exp(self.bars - sum(self.weights[w] for w in found)))


def fit(rows: list[np.ndarray], grades: np.ndarray, n_words: int, steps: int = 500,
        rate: float = 0.1, penalty: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising bars by gradient steps (Adam) on the likelihood of ``grades`` (0 .. K-1).

    ``rows`` has the word numbers of each document.
    """
    top = int(max(grades.max(initial=0), 1))
    flat = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    # The first bar, and the logarithms of the gaps between bars, so they always rise.
    p = np.zeros(n_words + top)
    p[n_words] = 2.0
    first, second = np.zeros_like(p), np.zeros_like(p)
    at = np.arange(len(rows))
    for step in range(1, steps + 1):
        w, gaps = p[:n_words], np.exp(p[n_words + 1:])
        bars = p[n_words] + np.concatenate([[0], np.cumsum(gaps)])
        x = np.bincount(owner, w[flat], len(rows))
        above = np.column_stack([np.ones(len(rows)), 1 / (1 + np.exp(bars - x[:, None])), np.zeros(len(rows))])
        chance = np.maximum(above[at, grades] - above[at, grades + 1], 1e-12)
        slope = above * (1 - above)
        low, high = slope[at, grades] / chance, slope[at, grades + 1] / chance
        by_bar = np.zeros((len(rows), top + 2))
        by_bar[at, grades] += low
        by_bar[at, grades + 1] -= high
        by_bar = by_bar[:, 1:top + 1].sum(0)
        gradient = np.concatenate([
            -np.bincount(flat, (low - high)[owner], n_words), [by_bar.sum()],
            gaps * (by_bar[::-1].cumsum()[::-1][1:])]) / max(1, len(rows))
        gradient[:n_words] += penalty / max(1, len(rows)) * w
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        p -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return p[:n_words], p[n_words] + np.concatenate([[0], np.cumsum(np.exp(p[n_words + 1:]))])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> SeverityModel:
    """Fit on ``docs`` labelled toxic (1) or not (0); null labels are left out.

    Severity follows from the labels: words that stand almost only in toxic
    documents mark them, and a toxic document's grade rises with its markers: 1
    for up to one, 2 for two or three, 3 for more. Without both labels nothing is toxic.
    """
    sample = common.hashed_sample(labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
                                  .select("doc_id", "toxic").dropDuplicates(["doc_id"]), ["doc_id"], max_rows)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    # The sample has at most ``max_rows`` short rows.
    rows = common.stored(common.texts_of(docs).join(F.broadcast(sample), "doc_id").select("toxic", words.alias("words")),
                         "toxicity-sample")
    n = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return SeverityModel({}, np.full(GRADES - 1, np.inf))
    toxic = F.sum("toxic")
    ratio = F.log((toxic + 0.5) / (n[1] + 1)) - F.log((F.count("*") - toxic + 0.5) / (n[0] + 1))
    # How many standard errors a word's ratio lies from that of an unrelated word.
    share = n[1] / (n[0] + n[1])
    certainty = F.abs("ratio") * F.sqrt(F.col("n") * share * (1 - share))
    known = (rows.select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(F.count("*").alias("n"), ratio.alias("ratio")).where((F.col("n") >= MIN_DOCUMENTS) & (certainty >= MIN_CERTAINTY))
             .orderBy("word").toPandas())
    number = {w: i for i, w in enumerate(known["word"])}
    marker = ((known["ratio"] > 3) & (known["n"] >= 0.01 * n[1])).to_numpy()

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["words"] = [[number[w] for w in ws if w in number] for ws in batch["words"]]
            yield batch

    fitted = rows.mapInPandas(numbered, "toxic int, words array<int>").toPandas()
    found = [np.array(w, np.int64) for w in fitted["words"]]
    marks = np.array([marker[w].sum() for w in found])
    grades = np.where(fitted["toxic"] == 1, 1 + (marks >= 2) + (marks >= 4), 0)
    weights, bars = fit(found, grades, len(number))
    return SeverityModel({w: float(weights[i]) for w, i in number.items()}, bars)


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, expected_severity, toxic`` for every row; a null or empty text is judged as having no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [shared.value.above(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([float(a.sum()) for a in above], pa.float64()),
                pa.array([bool(a[0] >= 0.5) for a in above], pa.bool_())], names=["doc_id", "expected_severity", "toxic"])

    return common.texts_of(docs).mapInArrow(measure, "doc_id long, expected_severity double, toxic boolean")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and grade every document."""
    docs = common.documents(spark, data_dir)
    return score(docs, train(docs, read_table(spark, data_dir, "labels")))
