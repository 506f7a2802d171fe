"""Data-quality checks for hierarchies: one parent per child, unique keys.

A child violates a rule when its rows name two or more distinct non-NULL
parents. The test compares the least and greatest parent per child, which is
exact and lets Spark combine partial results before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatekit.functions.text import CATCH_ALL_AREA


@dataclass(frozen=True)
class Rule:
    """Children ``child`` must have exactly one ``parent`` (after ``where``)."""

    name: str
    child: tuple[str, ...]
    parent: str
    message: str
    where: Column | None = None


def dependency_violations(df: DataFrame, child: Sequence[str], parent: str,
                          where: Column | None = None) -> DataFrame:
    """Child keys with two or more distinct non-NULL parents.

    NULL children form one group; rows with a NULL parent are ignored.
    """
    src = df if where is None else df.where(where)
    return (src.where(F.col(parent).isNotNull())
            .groupBy(*child)
            .agg(F.min(parent).alias("_lo"), F.max(parent).alias("_hi"))
            .where(F.col("_lo") != F.col("_hi"))
            .select(*child))


def hierarchy_rules() -> list[Rule]:
    """The seven area-hierarchy rules, in the order they are reported.

    Column names follow the staged snapshot (see ``stage_snapshot``).
    Catch-all areas (names starting with 其他) may span districts.
    """
    not_catch_all = F.col("hma").isNotNull() & ~F.col("hma").startswith(CATCH_ALL_AREA)
    return [
        Rule("dist_terr", ("district",), "terr",
             "The following DISTRICT are pointing to multiple TERRITORY:"),
        Rule("hma_terr", ("hma", "district"), "terr",
             "The following HMA are pointing to multiple TERRITORY:"),
        Rule("hma_dist", ("hma",), "district",
             "The following HMA are pointing to multiple DISTRICTS:", not_catch_all),
        Rule("est_terr", ("centaest",), "terr",
             "The following ESTATE are pointing to multiple TERRITORY:"),
        Rule("est_dist", ("centaest",), "district",
             "The following ESTATE are pointing to multiple DISTRICTS:"),
        Rule("est_hma", ("centaest",), "hma",
             "The following ESTATE are pointing to multiple HMA:"),
        Rule("bldg_est", ("centabldg",), "centaest",
             "The following BUILDING are pointing to multiple ESTATE:"),
    ]


def rule_violations(df: DataFrame, rule: Rule) -> DataFrame:
    return dependency_violations(df, rule.child, rule.parent, rule.where)


def violation_details(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The failing child keys of every rule as ``(rule, message, child_key)``.

    Rules on the same child (e.g. estate -> territory, district, area) share one
    aggregation, so the table is read once for each distinct child. Composite
    keys are joined with ``' | '`` for display.
    """
    groups: dict[tuple, list[Rule]] = {}
    for r in rules:
        groups.setdefault((r.child, None if r.where is None else str(r.where)), []).append(r)
    parts = []
    for members in groups.values():
        child, where = members[0].child, members[0].where
        key = F.concat_ws(" | ", *[F.coalesce(F.col(c), F.lit("NULL")) for c in child]).alias("child_key")
        failed = F.array_compact(F.array(*[
            F.when(F.min(r.parent) != F.max(r.parent), F.struct(F.lit(r.name).alias("rule"), F.lit(r.message).alias("message")))
            for r in members]))
        parts.append((df if where is None else df.where(where)).groupBy(*child).agg(failed.alias("failed"))
                     .select(key, F.explode("failed").alias("failed")).select("failed.*", "child_key"))
    return reduce(DataFrame.unionByName, parts)


def report_of(details: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every rule's violation count, pass flag and the overall verdict, from the failing keys.

    ``all_passed`` repeats the verdict on every row (the window holds one row per rule).
    """
    counts = details.groupBy("rule").agg(F.count("*").alias("violations"))
    listed = details.sparkSession.createDataFrame([(r.name, r.message) for r in rules], "rule string, message string")
    return (listed.join(counts, "rule", "left")
            .select("rule", "message", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
            .withColumn("passed", F.col("violations") == 0)
            .withColumn("all_passed", F.min("passed").over(Window.partitionBy())))


def validation_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All rules run; none stops the others. See :func:`report_of` for the columns."""
    return report_of(violation_details(df, rules), rules)


def unique_key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Keys that occur on more than one row, with the number of rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
