"""Weekly advertising report: counts and hit rates by district and week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.operators import reporting as R
from estatekit.plans import hierarchy_refresh
from estatekit.plans.storage import job_database
from estatekit.sources import sinks
from estatekit.sources.tables import read_table

# The weeks compared side by side in the report (Mondays).
REPORT_WEEKS = (dt.date(2024, 3, 4), dt.date(2024, 3, 11), dt.date(2024, 3, 18), dt.date(2024, 3, 25))
# The report's channel slicer.
REPORT_CHANNELS = ("web", "app")
# Declared types of the stored history of weekly figures.
HISTORY_COLUMNS = (("district", "STRING"), ("week", "DATE"), ("load_date", "DATE"),
                   ("ads", "BIGINT"), ("hits", "BIGINT"), ("hit_rate", "DOUBLE"))


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_activity")


def weekly_metrics(spark, data_dir):
    return R.weekly_metrics(activity(spark, data_dir))


def slice_report(spark, data_dir):
    return R.weekly_metrics(R.slice_activity(activity(spark, data_dir), "channel", REPORT_CHANNELS))


def weekly_comparison(spark, data_dir):
    rows = R.activity_in_weeks(activity(spark, data_dir), REPORT_WEEKS)
    return R.weekly_comparison(R.weekly_metrics(rows), REPORT_WEEKS)


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full recompute of the sliced side-by-side comparison.

    The slicer and the week span are applied to the raw rows, before any
    aggregation, so both reach the Parquet scan.
    """
    rows = R.slice_activity(R.activity_in_weeks(activity(spark, data_dir), REPORT_WEEKS),
                            "channel", REPORT_CHANNELS)
    return R.weekly_comparison(R.weekly_metrics(rows), REPORT_WEEKS)


def week_over_week_change(spark, data_dir):
    return R.week_over_week_change(weekly_metrics(spark, data_dir))


def advertising_drilldown(spark, data_dir):
    """Weekly advertising figures from all activity down to single estates."""
    return R.advertising_drilldown(activity(spark, data_dir), hierarchy_refresh.flatten_hierarchy(spark, data_dir))


def advertisement_ageing(spark, data_dir):
    """When advertisements go quiet, to decide when to post them anew."""
    return R.advertisement_ageing(activity(spark, data_dir))


def weekly_metrics_history(spark: SparkSession, data_dir: str, until: dt.date | None = None) -> DataFrame:
    """Append the loads since the last run to the history of weekly figures, and return the history.

    The history shows how late activity changed a week that was already reported.
    Stored rows are never rewritten, and a rerun without new loads adds nothing.
    A load counts as a whole day, so run this after the day's last load, or name
    the last finished day in ``until``. Only weeks that the new loads touch are read.
    """
    db, folder = job_database(spark, data_dir)
    table, location = f"{db}.weekly_metrics_history", f"{folder}/weekly_metrics_history"
    sinks.ensure_table(spark, table, HISTORY_COLUMNS, location)
    last = spark.table(table).agg(F.max("load_date")).first()[0]
    rows = activity(spark, data_dir)
    # As text: a Python datetime would be shifted by the host's time zone.
    midnight_after = lambda day: F.lit(f"{day + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    if until:
        rows = rows.where(F.col("loaded_at") < midnight_after(until))
    if last:
        oldest = rows.where(F.col("loaded_at") >= midnight_after(last)).agg(
            F.min(F.to_date("activity_ts"))).first()[0]
        if oldest is None:
            return spark.table(table)
        monday = oldest - dt.timedelta(days=oldest.weekday())
        rows = rows.where(F.col("activity_ts") >= F.lit(f"{monday} 00:00:00").cast("timestamp_ntz"))
    history = R.weekly_metrics_by_load(rows)
    sinks.append_table(history.where(F.col("load_date") > last) if last else history, table, HISTORY_COLUMNS, location)
    return spark.table(table)


def activity_dedup(spark, data_dir):
    return R.dedupe_activity(activity(spark, data_dir))


def late_activity(spark, data_dir):
    return R.late_activity(activity(spark, data_dir))


def top_posts_by_hits(spark, data_dir):
    return R.top_posts_by_hits(activity(spark, data_dir))


def approx_weekly_reach(spark, data_dir):
    return R.approx_weekly_reach(activity(spark, data_dir))


def hits_quantiles(spark, data_dir):
    return R.hits_quantiles(activity(spark, data_dir))


def weekly_hits_forecast(spark, data_dir):
    return R.weekly_hits_forecast(weekly_metrics(spark, data_dir))


# --- the same results as plain SQL, for cross-checking --------------------------

_ROWS = """rows AS (
  SELECT DISTINCT activity_id, post_id, rtrim(district, ' ') AS district,
         CAST(date_trunc('week', CAST(activity_ts AS DATE)) AS DATE) AS week, hits, channel
  FROM post_activity)"""

_METRICS = """SELECT district, week, count(DISTINCT post_id) AS ads,
       CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(hits), 0) AS DOUBLE) / count(DISTINCT post_id) AS hit_rate
FROM rows {where} GROUP BY district, week"""

WEEKLY_METRICS_SQL = f"WITH {_ROWS}\n" + _METRICS.format(where="")

_SLICED_METRICS = _METRICS.format(where="WHERE channel IN ('web', 'app')")

SLICE_REPORT_SQL = f"WITH {_ROWS}\n{_SLICED_METRICS}"

_SIDE_BY_SIDE = """SELECT district,
  max(CASE WHEN week = DATE '2024-03-04' THEN ads END) AS ads_w1,
  max(CASE WHEN week = DATE '2024-03-11' THEN ads END) AS ads_w2,
  max(CASE WHEN week = DATE '2024-03-18' THEN ads END) AS ads_w3,
  max(CASE WHEN week = DATE '2024-03-25' THEN ads END) AS ads_w4,
  max(CASE WHEN week = DATE '2024-03-04' THEN hit_rate END) AS rate_w1,
  max(CASE WHEN week = DATE '2024-03-11' THEN hit_rate END) AS rate_w2,
  max(CASE WHEN week = DATE '2024-03-18' THEN hit_rate END) AS rate_w3,
  max(CASE WHEN week = DATE '2024-03-25' THEN hit_rate END) AS rate_w4
FROM m WHERE week IN (DATE '2024-03-04', DATE '2024-03-11', DATE '2024-03-18', DATE '2024-03-25')
GROUP BY district"""

WEEKLY_COMPARISON_SQL = f"WITH {_ROWS}, m AS ({_METRICS.format(where='')})\n{_SIDE_BY_SIDE}"

WEEKLY_REPORT_SQL = f"WITH {_ROWS}, m AS ({_SLICED_METRICS})\n{_SIDE_BY_SIDE}"

WEEK_OVER_WEEK_CHANGE_SQL = f"""WITH {_ROWS}, m AS ({_METRICS.format(where='')})
SELECT m.district, m.week, m.ads, p.ads AS prev_ads, m.ads - p.ads AS ads_change,
       m.hits, p.hits AS prev_hits, m.hits - p.hits AS hits_change
FROM m LEFT JOIN m AS p ON p.district IS NOT DISTINCT FROM m.district AND p.week = m.week - INTERVAL 7 DAY"""

ACTIVITY_DEDUP_SQL = "SELECT DISTINCT * FROM post_activity"

LATE_ACTIVITY_SQL = """SELECT DISTINCT activity_id, post_id, district, activity_ts, loaded_at,
       CAST(date_diff('second', activity_ts, loaded_at) AS BIGINT) AS delay_seconds
FROM post_activity WHERE loaded_at > activity_ts + INTERVAL 172800 SECOND"""

TOP_POSTS_BY_HITS_SQL = f"""WITH {_ROWS},
per_post AS (SELECT district, post_id, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits
             FROM rows WHERE district IS NOT NULL GROUP BY district, post_id),
ranked AS (SELECT district, CAST(row_number() OVER (PARTITION BY district ORDER BY hits DESC, post_id) AS INT) AS rank,
                  post_id, hits FROM per_post)
SELECT district, rank, post_id, hits FROM ranked WHERE rank <= 5"""

ADVERTISING_DRILLDOWN_SQL = f"""WITH {hierarchy_refresh.DIMENSION_SQL},
acts AS (SELECT DISTINCT activity_id, post_id, cuntcode, hits,
                CAST(date_trunc('week', CAST(activity_ts AS DATE)) AS DATE) AS week FROM post_activity),
member AS (
  SELECT DISTINCT cuntcode, l.level, Territory, CASE WHEN l.level > 1 THEN District END AS District,
         CASE WHEN l.level > 2 THEN HMA END AS HMA, CASE WHEN l.level > 3 THEN Street END AS Street,
         CASE WHEN l.level > 4 THEN cestcode END AS cestcode
  FROM dimension, (SELECT CAST(unnest([1, 2, 3, 4, 5]) AS INTEGER) AS level) l
  UNION ALL SELECT DISTINCT cuntcode, 0, NULL, NULL, NULL, NULL, NULL FROM acts)
SELECT week, level, Territory, District, HMA, Street, cestcode, count(DISTINCT post_id) AS ads,
       count(DISTINCT cuntcode) AS units, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(hits), 0) AS DOUBLE) / count(DISTINCT post_id) AS hit_rate
FROM acts JOIN member USING (cuntcode) GROUP BY ALL"""

WEEKLY_METRICS_HISTORY_SQL = """WITH rows AS (
  SELECT DISTINCT activity_id, post_id, rtrim(district, ' ') AS district, hits, CAST(loaded_at AS DATE) AS load_date,
         CAST(date_trunc('week', CAST(activity_ts AS DATE)) AS DATE) AS week FROM post_activity),
loads AS (SELECT DISTINCT district, week, load_date FROM rows)
SELECT l.district, l.week, l.load_date, count(DISTINCT r.post_id) AS ads,
       CAST(coalesce(sum(r.hits), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(r.hits), 0) AS DOUBLE) / count(DISTINCT r.post_id) AS hit_rate
FROM loads l JOIN rows r ON r.district IS NOT DISTINCT FROM l.district AND r.week = l.week AND r.load_date <= l.load_date
GROUP BY ALL"""

ADVERTISEMENT_AGEING_SQL = """WITH acts AS (
  SELECT DISTINCT activity_id, post_id, hits, CAST(date_trunc('week', CAST(activity_ts AS DATE)) AS DATE) AS week
  FROM post_activity),
starts AS (SELECT post_id, min(week) AS start_week FROM acts GROUP BY post_id),
started AS (SELECT start_week, count(*) AS started_ads FROM starts GROUP BY start_week)
SELECT start_week, CAST((week - start_week) / 7 AS INTEGER) AS age_weeks, started_ads, count(DISTINCT post_id) AS active_ads,
       count(DISTINCT post_id) / started_ads AS active_share, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(hits), 0) AS DOUBLE) / started_ads AS hits_per_ad
FROM acts JOIN starts USING (post_id) JOIN started USING (start_week) GROUP BY start_week, week, started_ads"""
