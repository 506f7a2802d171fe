"""Licence scan: a trained paragraph classifier whose findings templates confirm.

A multinomial logistic regression over sparse word n-grams assigns each line to
a licence family, or to ordinary text. It is trained on notices built from the
templates below and on ordinary paragraphs of the corpus. A finding is reported
under its family if a template's wording is there too. Otherwise, or if the
classifier isn't sure which family it is, the family is ``unknown``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import common

ORDINARY, UNKNOWN = "none", "unknown"

# Usual short notices of each licence family.
TEMPLATES = {
    "MIT": ("Released under the MIT License", "This project is licensed under the MIT License",
            "Permission is hereby granted free of charge to any person obtaining a copy of this software"),
    "Apache-2.0": ("Licensed under the Apache License Version 2.0",
                   "Distributed under the terms of the Apache License 2.0"),
    "GPL": ("This work is licensed under the GNU General Public License version 3",
            "Released under the terms of the GNU General Public License",
            "you can redistribute it and or modify it under the terms of the GNU General Public License"),
    "LGPL": ("Licensed under the GNU Lesser General Public License version 3",
             "under the terms of the GNU Lesser General Public License"),
    "BSD": ("Released under the BSD License", "Licensed under the BSD 3 Clause License",
            "Redistribution and use in source and binary forms with or without modification are permitted"),
    "MPL-2.0": ("This file is subject to the terms of the Mozilla Public License version 2.0",
                "Licensed under the Mozilla Public License"),
    "CC-BY": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": ("Licensed under CC BY SA 4.0",
                 "licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    "CC-BY-NC": ("Licensed under CC BY NC 4.0",
                 "licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    "CC0": ("Released under CC0 1.0", "dedicated to the public domain under the Creative Commons Zero licence"),
}
# How each family is named in tags and one-line notices, and what such lines say before the name.
TAGS = {"MIT": "MIT", "Apache-2.0": "Apache 2.0", "GPL": "GPL", "LGPL": "LGPL", "BSD": "BSD", "MPL-2.0": "MPL 2.0",
        "CC-BY": "CC BY 4.0", "CC-BY-SA": "CC BY SA 4.0", "CC-BY-NC": "CC BY NC 4.0", "CC0": "CC0 1.0"}
TAG_LINES = ("SPDX License Identifier", "License", "Licensed under the", "Lizenziert unter der", "Sous licence", "Bajo la licencia")
# Notices that name no family above; they teach the class of licences nobody has a template for.
OTHER_NOTICES = (
    "Licensed under the terms of the agreement with the publisher", "All rights reserved",
    "Use of this text is subject to the licence of its owner", "Released under a proprietary licence",
    "Licensed under the Community Content License", "Distributed under the terms of the Open Data Licence",
)

FEATURES = 1 << 15
# At most this many ordinary paragraphs train the classifier. They come from about twice as many documents, picked by hash.
ORDINARY_PARAGRAPHS = 4000
# A finding keeps its family if this share of a template's word pairs stands in the line.
MIN_SHARED = 0.6
LABELS = (ORDINARY, UNKNOWN, *TEMPLATES)


def words_of(text: Column | str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def notices(spark: SparkSession) -> DataFrame:
    """``label, words, proof`` of every notice above; ``proof`` has the word pairs that confirm its family.

    In a tag line only the pairs that reach into the family's name confirm anything.
    """
    rows = [(LABELS.index(f), t, t) for f, ts in [*TEMPLATES.items(), (UNKNOWN, OTHER_NOTICES)] for t in ts]
    rows += [(LABELS.index(f), f"{line} {tag}", f"{line.split(' ')[-1]} {tag}") for f, tag in TAGS.items() for line in TAG_LINES]
    named = (spark.createDataFrame(rows, "label int, text string, proof string")
             .select("label", words_of("text").alias("words"), words_of("proof").alias("proof_words")))
    return NGram(n=2, inputCol="proof_words", outputCol="proof").transform(named).drop("proof_words")


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text, words``: each line with a letter or digit, numbered from 0."""
    lines = common.texts_of(docs).select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.withColumn("words", words_of("text")).where(F.size("words") > 0)


def with_features(rows: DataFrame) -> DataFrame:
    """Add the word pairs, and a sparse vector of which words and pairs occur."""
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(rows)
    return (HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
            .transform(pairs.withColumn("terms", F.concat("words", "pairs"))).drop("terms"))


def training_rows(docs: DataFrame, known: list[Row]) -> DataFrame:
    """``words, label``: the notices alone and within ordinary text, and ordinary text.

    Ordinary paragraphs come from a sample of ``docs``, each wording once, without those that
    share a pair of words with a notice, since the corpus itself holds licences.
    """
    notice = F.array(*[F.struct(F.lit(r.label).alias("label"), F.array(*map(F.lit, r.words)).alias("words"))
                       for r in known])
    spoken = F.array(*map(F.lit, sorted({" ".join(p) for r in known for p in zip(r.words, r.words[1:])})))
    sample = common.hashed_share(common.texts_of(docs), ["doc_id"], ORDINARY_PARAGRAPHS)
    ordinary = common.stored(
        NGram(n=2, inputCol="words", outputCol="pairs").transform(paragraphs(sample).select("words").distinct())
        .where(~F.arrays_overlap("pairs", spoken)).select("words", F.xxhash64("words").alias("place"))
        .orderBy("place").limit(ORDINARY_PARAGRAPHS), "ordinary-paragraphs")
    alone = docs.sparkSession.range(1).select(F.explode(notice).alias("n")).select("n.words", "n.label")
    around = F.slice("words", 1, 12)
    within = (ordinary.orderBy("place").limit(20).select(around.alias("around"), F.explode(notice).alias("n"))
              .select(F.explode(F.array(F.concat("around", "n.words"), F.concat("n.words", "around"),
                                        F.concat(F.slice("around", 1, 4), "n.words", F.slice("around", 5, 8))))
                      .alias("words"), "n.label"))
    return alone.unionAll(within).unionAll(ordinary.select("words", F.lit(0).alias("label")))


def certainty(p: Column) -> Column:
    """Probability of the likeliest family, given that the line states a licence."""
    return F.array_max(F.slice(p, 2, len(LABELS))) / (1 - p[0])


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the certainty from which it counts as sure of a family.

    The model is fitted on four fifths of the rows. The bar is calibrated on the
    rest: 99 of 100 notices that the model gets right there pass it.
    """
    known = notices(docs.sparkSession).collect()
    rows = common.stored(training_rows(docs, known), "licence-training")
    held_out = F.pmod(F.xxhash64("words"), F.lit(5)) == 0
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, standardization=False).fit(
        with_features(rows.where(~held_out)).select("features", "label"))
    right = (model.transform(with_features(rows.where(held_out & (F.col("label") > 0))))
             .where(F.col("prediction") == F.col("label"))
             .agg(F.percentile_approx(certainty(vector_to_array("probability")), 0.01, 1000).alias("bar")).first())
    return model, max(0.5, right.bar or 0.5)


def find_licences(docs: DataFrame, model: LogisticRegressionModel, bar: float) -> DataFrame:
    """``doc_id, paragraph, family, probability, shared, text`` for each line that more likely states a licence than not.

    ``shared`` is the largest share of one of the family's templates that the line
    holds, in word pairs. Findings that no template confirms are ``unknown``. Null and empty texts have no licence; repeated rows give repeated findings.
    """
    known = notices(docs.sparkSession).collect()
    template = F.array(*[F.struct(F.lit(r.label).alias("label"), F.array(*map(F.lit, r.proof)).alias("pairs"))
                         for r in known])
    found = model.transform(with_features(paragraphs(docs))).withColumn("p", vector_to_array("probability"))
    own = F.filter(template, lambda t: t["label"] == F.col("prediction").cast("int"))
    shared = F.coalesce(F.array_max(F.transform(
        own, lambda t: F.size(F.array_intersect(t["pairs"], F.col("pairs"))) / F.size(t["pairs"]))), F.lit(0.0))
    sure = certainty(F.col("p")) >= bar
    family = F.when(sure & (F.col("shared") >= MIN_SHARED) & (F.col("prediction") != 1),
                    F.array(*map(F.lit, LABELS))[F.col("prediction").cast("int")]).otherwise(UNKNOWN)
    return (found.where((F.col("prediction") != 0) & (F.col("p")[0] <= 0.5)).withColumn("shared", shared)
            .select("doc_id", "paragraph", family.alias("family"), F.array_max("p").alias("probability"), "shared", "text"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the corpus's own paragraphs, then list every licence statement in it."""
    docs = common.documents(spark, data_dir)
    return find_licences(docs, *train(docs))
