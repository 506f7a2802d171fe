"""Advertisement activity reporting: weekly counts, hit rates and comparisons.

Activity rows may be delivered twice (same ``activity_id``, identical row).
Whenever a metric depends on multiplicity (hit sums), rows are first reduced
to one per ``activity_id``; filters that depend only on the row itself run
before that shuffle so less data moves. Distinct advertisement counts are
computed as a two-level aggregation (per advertisement, then per district and
week), so one very active advertisement is combined map-side instead of
landing in a single task.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatekit.functions.dates import week_start
from estatekit.functions.text import rtrim_spaces


def dedupe_activity(activity: DataFrame) -> DataFrame:
    """One row per ``activity_id``.

    Re-delivered rows are identical copies, so removing duplicate rows over
    the projected columns (which include ``activity_id``) keeps exactly one
    row per id. As a plain distinct this is a hash aggregation, and filters
    on any kept column can move below it, closer to the scan.
    """
    if "activity_id" not in activity.columns:
        raise ValueError("activity rows need activity_id to be de-duplicated")
    return activity.distinct()


def with_district_week(activity: DataFrame, ts: str = "activity_ts") -> DataFrame:
    """Right-trim the district and add ``week``, the Monday on or before ``ts``."""
    return (activity.withColumn("district", rtrim_spaces("district"))
            .withColumn("week", week_start(ts)))


def slice_activity(activity: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values`` (exact text), as a report slicer."""
    return activity.where(F.col(column).isin(list(values)))


def activity_in_weeks(activity: DataFrame, weeks: Sequence[dt.date], ts: str = "activity_ts") -> DataFrame:
    """Keep rows whose timestamp falls in the span of the given Monday weeks.

    A plain range on the timestamp column, so Parquet can skip row groups;
    weeks inside the span that were not asked for are removed later.
    """
    # As text: a Python datetime would be shifted by the host's time zone.
    start, end = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
                  for day in (min(weeks), max(weeks) + dt.timedelta(days=7)))
    return activity.where((F.col(ts) >= start) & (F.col(ts) < end))


def weekly_metrics(activity: DataFrame) -> DataFrame:
    """Advertisements, hits and hit rate per (district, week).

    ``ads`` counts distinct ``post_id``; ``hits`` sums non-NULL hits (0 if
    none); ``hit_rate`` is hits / ads.
    """
    rows = with_district_week(
        dedupe_activity(activity.select("activity_id", "post_id", "district", "activity_ts", "hits")))
    per_post = rows.groupBy("district", "week", "post_id").agg(F.sum("hits").alias("hits"))
    return (per_post.groupBy("district", "week")
            .agg(F.count(F.lit(1)).alias("ads"),
                 F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"))
            .withColumn("hit_rate", F.col("hits").cast("double") / F.col("ads").cast("double"))
            .select("district", "week", "ads", "hits", "hit_rate"))


def weekly_comparison(metrics: DataFrame, weeks: Sequence[dt.date]) -> DataFrame:
    """A district's ads and hit rates side by side for the chosen weeks.

    Conditional aggregation over the small metrics table; a week without a
    row gives NULL. Districts with no row in any chosen week are left out.
    """
    weeks = list(weeks)
    kept = metrics.where(F.col("week").isin(weeks))
    ads = [F.max(F.when(F.col("week") == F.lit(w), F.col("ads"))).alias(f"ads_w{i + 1}")
           for i, w in enumerate(weeks)]
    rates = [F.max(F.when(F.col("week") == F.lit(w), F.col("hit_rate"))).alias(f"rate_w{i + 1}")
             for i, w in enumerate(weeks)]
    return kept.groupBy("district").agg(*ads, *rates)


def week_over_week_change(metrics: DataFrame) -> DataFrame:
    """Each district-week against the same district seven days earlier.

    A range frame of exactly seven days back picks the earlier week's row
    (NULL if absent) without a self-join; a district's weeks are few.
    """
    day = F.datediff(F.col("week"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("district").orderBy(day).rangeBetween(-7, -7)
    return (metrics
            .withColumn("prev_ads", F.max("ads").over(w))
            .withColumn("prev_hits", F.max("hits").over(w))
            .select("district", "week", "ads", "prev_ads",
                    (F.col("ads") - F.col("prev_ads")).alias("ads_change"),
                    "hits", "prev_hits",
                    (F.col("hits") - F.col("prev_hits")).alias("hits_change")))


def unit_advertisements(activity: DataFrame, *keys: str) -> DataFrame:
    """Hits of every (``keys``, unit, advertisement), and one more row per (``keys``, unit) with a NULL ``post_id``.

    The extra row stands for the unit itself. Once units are joined to groups, the
    groups' advertisements and units are then both plain row counts, which combine
    before each shuffle, so neither needs a distinct count of its own.
    """
    rows = activity.select("activity_id", "cuntcode", "post_id", "hits", *keys)
    per_ad, per_unit = ([F.col(c) for c in (*keys, "cuntcode", *ad)] for ad in (["post_id"], []))
    return (dedupe_activity(rows).groupingSets([per_ad, per_unit], *per_ad)
            .agg(F.sum("hits").alias("hits")))


def _advertising_figures(per_ad: DataFrame, *keys: str) -> DataFrame:
    """``ads, units, hits, hit_rate`` per group from rows of :func:`unit_advertisements` with ``keys`` added."""
    is_ad = F.col("post_id").isNotNull()
    return (per_ad.groupBy(*keys, "post_id").agg(F.count(F.lit(1)).alias("units"), F.sum("hits").alias("hits"))
            .groupBy(*keys)
            .agg(F.count("post_id").alias("ads"), F.sum(F.when(~is_ad, F.col("units"))).alias("units"),
                 F.coalesce(F.sum(F.when(is_ad, F.col("hits"))), F.lit(0)).cast("bigint").alias("hits"))
            .withColumn("hit_rate", F.col("hits").cast("double") / F.col("ads").cast("double")))


def advertising_drilldown(activity: DataFrame, dimension: DataFrame,
                          keys: Sequence[str] = ("Territory", "District", "HMA", "Street", "cestcode")) -> DataFrame:
    """Weekly advertisements, units, hits and hit rate at every level of the unit dimension.

    Level ``n`` groups by the first ``n`` of ``keys`` and leaves the others NULL.
    A unit that the dimension lists under several districts counts in each of
    them and once in their common territory. Level 0 covers all activity, also
    that of units outside the dimension.
    """
    def group(level: int) -> Column:
        return F.struct(F.lit(level).alias("level"), *[
            (F.col(k) if i < level else F.lit(None).cast("string")).alias(k) for i, k in enumerate(keys)])

    # A unit has few groups: those of one building's rows.
    groups = (dimension.select("cuntcode", *keys).distinct()
              .select("cuntcode", F.explode(F.array(*[group(n) for n in range(1, len(keys) + 1)])).alias("group"))
              .groupBy("cuntcode").agg(F.collect_set("group").alias("groups")))
    everything = F.array(F.struct(F.lit(0).alias("level"), *[F.lit(None).cast("string").alias(k) for k in keys]))
    per_ad = (unit_advertisements(activity.withColumn("week", week_start("activity_ts")), "week")
              .join(groups, "cuntcode", "left")
              .select("week", "post_id", "hits", F.explode(
                  F.when(F.col("groups").isNull(), everything).otherwise(F.concat(everything, "groups"))).alias("group"))
              .select("week", "group.*", "post_id", "hits"))
    return _advertising_figures(per_ad, "week", "level", *keys)


def weekly_metrics_by_load(activity: DataFrame) -> DataFrame:
    """Weekly metrics as they were known at the end of each load date.

    One row per (district, week, load date) on which activity of that district and
    week was loaded; the figures cover all that was loaded until then. An
    advertisement is counted on the first date that brings it, so the running
    count needs no distinct count for each date.
    """
    rows = with_district_week(
        dedupe_activity(activity.select("activity_id", "post_id", "district", "activity_ts", "hits", "loaded_at")))
    first_load = F.min("load_date").over(Window.partitionBy("district", "week", "post_id"))
    so_far = (Window.partitionBy("district", "week").orderBy("load_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.groupBy("district", "week", "post_id", F.to_date("loaded_at").alias("load_date"))
            .agg(F.sum("hits").alias("hits"))
            .withColumn("new_ad", (F.col("load_date") == first_load).cast("bigint"))
            .groupBy("district", "week", "load_date")
            .agg(F.sum("new_ad").alias("ads"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"))
            .withColumns({"ads": F.sum("ads").over(so_far), "hits": F.sum("hits").over(so_far)})
            .withColumn("hit_rate", F.col("hits").cast("double") / F.col("ads").cast("double"))
            .select("district", "week", "load_date", "ads", "hits", "hit_rate"))


def advertisement_ageing(activity: DataFrame) -> DataFrame:
    """How advertisements lose activity and hits by week of age, per week in which they started.

    ``started_ads`` is the same at every age, so advertisements that have gone quiet
    still count in ``active_share`` and ``hits_per_ad``.
    """
    rows = dedupe_activity(activity.select("activity_id", "post_id", "activity_ts", "hits"))
    weekly = rows.groupBy("post_id", week_start("activity_ts").alias("week")).agg(F.sum("hits").alias("hits"))
    start = F.min("week").over(Window.partitionBy("post_id"))
    ages = (weekly.withColumn("start_week", start)
            .groupBy("start_week", (F.datediff("week", "start_week") / 7).cast("int").alias("age_weeks"))
            .agg(F.count(F.lit(1)).alias("active_ads"), F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits")))
    # Every advertisement is active in its first week.
    started = F.max(F.when(F.col("age_weeks") == 0, F.col("active_ads"))).over(Window.partitionBy("start_week"))
    return ages.withColumn("started_ads", started).select(
        "start_week", "age_weeks", "started_ads", "active_ads", (F.col("active_ads") / F.col("started_ads")).alias("active_share"),
        "hits", (F.col("hits") / F.col("started_ads")).alias("hits_per_ad"))


def late_activity(activity: DataFrame, max_delay_seconds: int = 172_800) -> DataFrame:
    """Rows loaded more than ``max_delay_seconds`` after the time they record."""
    late = activity.where(
        F.col("loaded_at") > F.col("activity_ts") + F.make_dt_interval(secs=F.lit(max_delay_seconds)))
    return (dedupe_activity(late.select("activity_id", "post_id", "district", "activity_ts", "loaded_at"))
            .withColumn("delay_seconds",
                        F.expr("timestampdiff(SECOND, activity_ts, loaded_at)").cast("bigint")))


def top_posts_by_hits(activity: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` advertisements with the most hits per district (ties: least post_id).

    Spark applies the rank limit per partition before the shuffle, so only
    ``k`` candidates per district and partition move.
    """
    rows = with_district_week(
        dedupe_activity(activity.select("activity_id", "post_id", "district", "activity_ts", "hits")))
    per_post = (rows.where(F.col("district").isNotNull())
                .groupBy("district", "post_id")
                .agg(F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits")))
    w = Window.partitionBy("district").orderBy(F.col("hits").desc(), F.col("post_id").asc())
    return (per_post.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("district", F.col("rank").cast("int").alias("rank"), "post_id", "hits"))


def approx_weekly_reach(activity: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct advertised units per (district, week).

    HyperLogLog sketches merge map-side, so no raw row is shuffled; repeated
    rows do not change a sketch, so no de-duplication is needed.
    """
    rows = with_district_week(activity.select("cuntcode", "district", "activity_ts"))
    return (rows.groupBy("district", "week")
            .agg(F.approx_count_distinct("cuntcode", rsd).cast("double").alias("approx_units")))


def hits_quantiles(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of hits per district.

    ``percentile_approx`` returns values present in the data, with rank error
    at most ``1 / accuracy`` of the district's row count.
    """
    rows = dedupe_activity(
        activity.where(F.col("hits").isNotNull()).select("activity_id", "district", "hits"))
    q = F.percentile_approx("hits", [0.5, 0.9], accuracy)
    return (rows.withColumn("district", rtrim_spaces("district"))
            .groupBy("district")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("district", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def weekly_hits_forecast(metrics: DataFrame, history_weeks: int | None = None) -> DataFrame:
    """Forecast next week's hits per district with a least-squares trend.

    Each district's weekly hits, with missing weeks filled as 0 between its
    first week and the latest week in the data, are fitted with
    ``hits = intercept + slope * t`` (``t`` counts weeks from the district's
    first week); the forecast is the fitted value one week after the latest
    week, never below 0. With one week of history the forecast is that week.
    ``history_weeks`` limits the fit to the most recent weeks.
    """
    # A district has few weeks, so its whole series fits a row and the metrics are computed once.
    hits = F.coalesce("hits", F.lit(0)).cast("double").alias("hits")
    series = (metrics.where(F.col("week").isNotNull()).groupBy("district")
              .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"),
                   F.collect_list(F.struct("week", hits)).alias("weeks"))
              .withColumn("last_week", F.max("last_week").over(Window.partitionBy())))
    if history_weeks:
        series = series.withColumn("first_week", F.greatest(
            "first_week", F.date_sub("last_week", 7 * (history_weeks - 1))))

    def total(value) -> Column:
        used = F.filter("weeks", lambda w: w["week"] >= F.col("first_week"))
        return F.aggregate(used, F.lit(0.0), lambda so_far, w: so_far + value(w))

    # Missing weeks add nothing to either sum; only the number of weeks counts them.
    sums = series.select(
        "district", "last_week", (F.datediff("last_week", "first_week") / 7 + 1).cast("bigint").alias("weeks_used"),
        total(lambda w: w["hits"]).alias("hits"),
        total(lambda w: w["hits"] * F.datediff(w["week"], "first_week") / 7).alias("hits_by_week"),
        total(lambda w: F.when(w["week"] == F.col("last_week"), w["hits"]).otherwise(0.0)).alias("last_week_hits"))
    n = F.col("weeks_used").cast("double")
    slope = F.when(n > 1, (F.col("hits_by_week") - F.col("hits") * (n - 1) / 2) * 12 / (n * (n * n - 1))).otherwise(0.0)
    return sums.select(
        "district",
        F.date_add("last_week", 7).alias("forecast_week"),
        F.greatest(F.col("hits") / n + slope * (n + 1) / 2, F.lit(0.0)).alias("forecast_hits"),
        "weeks_used", "last_week_hits",
        slope.alias("slope"),
    )
