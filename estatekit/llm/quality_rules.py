"""Quality rules as a ledger: measure once, store failure bits, apply policies later.

``rule_ledger`` evaluates every rule once for each document and keeps the
measurements with one bit for each failed rule. A policy is a named, versioned
set of rules that reject. Changing the policy, or asking what one rule costs,
reads the ledger and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import common

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8

# Each rule's condition for failing, over the measurements. Its place is its bit; new rules go at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "few_distinct_words": "100 * n_distinct_words < 18 * least(n_words, 10000)",
}

POLICIES = {
    "basic-1": ("too_few_words", "repeated_windows"),
    "strict-1": ("too_few_words", "repeated_windows", "many_symbols", "repeated_lines", "mostly_capitals",
                 "few_distinct_words"),
}
DEFAULT_POLICY = "strict-1"


def bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def policy_mask(policy: str) -> int:
    return reduce(lambda mask, rule: mask | bit(rule), POLICIES[policy], 0)


def _bound(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in ``windows``."""
    def covered(found: Column) -> Column:
        last = F.size(found) - 1
        starts = F.filter(found, lambda x, i: (
            ((i > 0) & (found[F.greatest(i - 1, F.lit(0))]["h"] == x["h"]))
            | ((i < last) & (found[F.least(i + 1, last)]["h"] == x["h"]))))
        return F.aggregate(
            F.sort_array(F.transform(starts, lambda x: x["i"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda acc, i: F.struct((i + WINDOW).alias("end"),
                                    (acc["words"] + i + WINDOW - F.greatest(acc["end"], i)).alias("words")),
            lambda acc: acc["words"])

    positions = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _bound(positions, covered)).otherwise(0)


def _measured(docs: DataFrame) -> DataFrame:
    """The measurements and ``failures`` of each text, beside all other columns of ``docs``."""
    rest = [F.col(c) for c in docs.columns if c != "text"]
    # Generators keep a later filter on the results from being moved below these
    # columns, where the texts would be split again for every word.
    split = docs.select(*rest, "text", F.inline(F.array(F.struct(
        F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines")))))
    n = F.size("words")
    windows = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    kept_of = lambda pattern: F.char_length(F.regexp_replace("text", pattern, ""))
    measured = split.select(
        *rest, n.cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - kept_of(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.char_length("text") - kept_of(r"\p{Lu}+")).cast("long").alias("n_capitals"),
        F.explode(F.array(windows)).alias("windows"))
    ledger = measured.select("*", _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words")).drop("windows")
    bits = [F.when(F.expr(condition), F.lit(bit(rule))).otherwise(F.lit(0)) for rule, condition in RULES.items()]
    return ledger.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, the measurements and ``failures``.

    Words are runs of characters other than white space; a null text has none.
    ``n_repeat_words`` counts words inside eight-word windows that occur twice or
    more in the text. No shuffle; other columns of ``docs`` are not read.
    """
    return _measured(common.texts_of(docs))


def apply_policy(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy``: a document is kept if it fails none of the policy's rules."""
    return ledger.withColumns({"kept": F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0,
                               "policy": F.lit(policy)})


def accepted(docs: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``docs`` that the policy keeps, unchanged. No join and no shuffle."""
    carried = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    return apply_policy(_measured(carried), policy).where("kept").select("row.*")


def ablation(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """For each rule of the policy, how many documents it rejects, and how many only it rejects.

    The ledger is first reduced to counts of distinct bit patterns.
    """
    patterns = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("pattern"))
                .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bit(r)).cast("long").alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    hit = F.col("pattern").bitwiseAND(F.col("r.bit"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (patterns.select("pattern", "n", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(total(hit != 0).alias("rejected"), total(F.col("pattern") == F.col("r.bit")).alias("rejected_alone")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the default policy for every document."""
    base = F.col("failures").bitwiseAND(F.lit(policy_mask("basic-1"))) != 0
    return apply_policy(rule_ledger(common.documents(spark, data_dir))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "n_distinct_words", "n_lines", "n_capitals", "failures", "policy")
