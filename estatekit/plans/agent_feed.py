"""Agent attribution feed for scoring: first agents of advertised units."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estatekit.operators import attribution as A
from estatekit.plans.storage import job_database
from estatekit.sources import sinks
from estatekit.sources.tables import read_table


def first_agent_per_unit(spark, data_dir):
    return A.first_agent_per_unit(read_table(spark, data_dir, "form_events"))


def keep_advertised(spark, data_dir):
    events = read_table(spark, data_dir, "form_events")
    return A.keep_advertised(events, read_table(spark, data_dir, "post_activity"), spread=A.unit_spread(events))


def advertised_units(spark, data_dir):
    return A.advertised_units(read_table(spark, data_dir, "post_activity"))


def form_event_quarantine(spark, data_dir):
    return A.form_event_quarantine(read_table(spark, data_dir, "form_events"),
                                   read_table(spark, data_dir, "cenunit"))


def agent_first_form_counts(spark, data_dir):
    return A.agent_first_form_counts(first_agent_per_unit(spark, data_dir))


# When the feed was last loaded, for comparing it with the present one.
EARLIER_LOAD = dt.datetime(2024, 4, 1)


def feed_changes(spark: SparkSession, data_dir: str, earlier: dt.datetime = EARLIER_LOAD) -> DataFrame:
    """Units whose first agents changed since the feed was loaded at ``earlier``."""
    return A.feed_changes(*[read_table(spark, data_dir, t) for t in ("form_events", "cenunit", "post_activity")], earlier)


def agent_scorecard(spark, data_dir):
    """The figures by which agents are scored, over the present feed."""
    posts = read_table(spark, data_dir, "post_activity")
    return A.agent_scorecard(A.agent_feed(first_agent_per_unit(spark, data_dir), read_table(spark, data_dir, "cenunit"),
                                          posts), posts)


def advertised_without_form(spark, data_dir):
    """Compliance audit: advertisements that ran without a form for the unit."""
    return A.advertised_without_form(read_table(spark, data_dir, "form_events"), read_table(spark, data_dir, "post_activity"))


def duplicate_flats(spark, data_dir):
    """Flats under several unit codes, over which their forms and advertisements are split."""
    return A.duplicate_flats(*[read_table(spark, data_dir, t) for t in ("cenunit", "form_events", "post_activity")])


def agent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled feed: attribution of advertised units, fully replacing the stored table.

    Attribution (form events and the unit master) and advertised units (post
    activity) are read as separate sources; the stored table keeps its
    declared widths (code 40, names 40, agents 32) and a rerun replaces it.
    Returns the stored table read back.
    """
    feed = A.agent_feed(first_agent_per_unit(spark, data_dir), read_table(spark, data_dir, "cenunit"),
                        read_table(spark, data_dir, "post_activity"))
    db, folder = job_database(spark, data_dir)
    table = f"{db}.data_for_score"
    sinks.replace_table(feed, table, A.FEED_COLUMNS, f"{folder}/data_for_score")
    return spark.table(table)


# --- the same results as plain SQL, for cross-checking --------------------------

_FIRST = """firsts AS (
  SELECT cuntcode,
         min(CASE WHEN form_type = 3 THEN struct_pack(t := obtained_at, a := agent_no) END).a AS FirstForm3AgentNo,
         min(CASE WHEN form_type = 5 THEN struct_pack(t := obtained_at, a := agent_no) END).a AS FirstForm5AgentNo
  FROM form_events
  WHERE cuntcode IS NOT NULL AND agent_no IS NOT NULL AND form_type IN (3, 5)
  GROUP BY cuntcode)"""

FIRST_AGENT_PER_UNIT_SQL = f"WITH {_FIRST}\nSELECT cuntcode, FirstForm3AgentNo, FirstForm5AgentNo FROM firsts"

KEEP_ADVERTISED_SQL = """SELECT * FROM form_events f
WHERE f.cuntcode IN (SELECT cuntcode FROM post_activity WHERE cuntcode IS NOT NULL)"""

ADVERTISED_UNITS_SQL = """SELECT cuntcode, count(DISTINCT post_id) AS posts FROM post_activity
WHERE cuntcode IS NOT NULL GROUP BY cuntcode"""

FORM_EVENT_QUARANTINE_SQL = """SELECT DISTINCT f.event_id,
  CASE WHEN f.cuntcode IS NULL THEN 'no_unit'
       WHEN u.cuntcode IS NULL THEN 'unknown_unit'
       WHEN f.agent_no IS NULL OR rtrim(f.agent_no, ' ') = '' THEN 'no_agent'
       WHEN f.form_type IS NULL THEN 'no_form'
       WHEN f.form_type NOT IN (3, 5) THEN 'other_form' END AS reason
FROM form_events f LEFT JOIN cenunit u ON u.cuntcode = f.cuntcode
WHERE f.cuntcode IS NULL OR u.cuntcode IS NULL OR f.agent_no IS NULL OR rtrim(f.agent_no, ' ') = ''
   OR f.form_type IS NULL OR f.form_type NOT IN (3, 5)"""

AGENT_FIRST_FORM_COUNTS_SQL = f"""WITH {_FIRST},
firsts_long AS (
  SELECT FirstForm3AgentNo AS agent_no, 3 AS form, FirstForm3AgentNo = FirstForm5AgentNo AS both_forms FROM firsts
  UNION ALL SELECT FirstForm5AgentNo, 5, false FROM firsts)
SELECT agent_no, count(*) FILTER (WHERE form = 3) AS form3_units, count(*) FILTER (WHERE form = 5) AS form5_units,
       count(*) FILTER (WHERE both_forms) AS both_units
FROM firsts_long WHERE agent_no IS NOT NULL GROUP BY agent_no"""

AGENT_FEED_SQL = f"""WITH {_FIRST}
SELECT f.cuntcode, u.status_category AS StatusCategory, u.status_category_name AS StatusCategoryName,
       f.FirstForm3AgentNo, f.FirstForm5AgentNo,
       u.only_trust_form3_agent_no AS OnlyTrustForm3AgentNo, u.only_trust_form5_agent_no AS OnlyTrustForm5AgentNo,
       u.key_agent_no AS KeyAgentNo
FROM firsts f JOIN cenunit u ON u.cuntcode = f.cuntcode
WHERE f.cuntcode IN (SELECT cuntcode FROM post_activity WHERE cuntcode IS NOT NULL)"""

_FEED = """{age}feed AS (
  SELECT f.cuntcode, min(struct_pack(t := obtained_at, a := agent_no)) FILTER (WHERE form_type = 3).a AS form3,
         min(struct_pack(t := obtained_at, a := agent_no)) FILTER (WHERE form_type = 5).a AS form5
  FROM form_events f JOIN cenunit USING (cuntcode)
  WHERE agent_no IS NOT NULL AND form_type IN (3, 5) AND recorded_at < {until}
    AND f.cuntcode IN (SELECT cuntcode FROM post_activity WHERE loaded_at < {until})
  GROUP BY f.cuntcode)"""

FEED_CHANGES_SQL = f"""WITH {_FEED.format(age='old_', until="TIMESTAMP '2024-04-01'")},
{_FEED.format(age='new_', until="TIMESTAMP 'infinity'")}
SELECT n.cuntcode, o.cuntcode IS NOT NULL AS in_earlier_load, o.form3 AS old_form3_agent, n.form3 AS new_form3_agent,
       o.form5 AS old_form5_agent, n.form5 AS new_form5_agent
FROM new_feed n LEFT JOIN old_feed o USING (cuntcode)
WHERE o.form3 IS DISTINCT FROM n.form3 OR o.form5 IS DISTINCT FROM n.form5"""

AGENT_SCORECARD_SQL = f"""WITH feed AS ({AGENT_FEED_SQL}),
roles AS (UNPIVOT feed ON FirstForm3AgentNo, FirstForm5AgentNo, OnlyTrustForm3AgentNo, OnlyTrustForm5AgentNo, KeyAgentNo
          INTO NAME role VALUE agent_no),
counts AS (
  SELECT agent_no, count(DISTINCT cuntcode) AS units, count(*) FILTER (WHERE role = 'FirstForm3AgentNo') AS first_form3_units,
         count(*) FILTER (WHERE role = 'FirstForm5AgentNo') AS first_form5_units,
         count(*) FILTER (WHERE role = 'OnlyTrustForm3AgentNo') AS only_trust_form3_units,
         count(*) FILTER (WHERE role = 'OnlyTrustForm5AgentNo') AS only_trust_form5_units,
         count(*) FILTER (WHERE role = 'KeyAgentNo') AS key_units
  FROM roles GROUP BY agent_no),
results AS (
  SELECT agent_no, count(DISTINCT post_id) AS ads, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits
  FROM (SELECT DISTINCT agent_no, cuntcode FROM roles)
  JOIN (SELECT DISTINCT activity_id, post_id, cuntcode, hits FROM post_activity) USING (cuntcode) GROUP BY agent_no)
SELECT counts.*, ads, hits, hits / ads AS hit_rate FROM counts JOIN results USING (agent_no)"""

ADVERTISED_WITHOUT_FORM_SQL = """WITH forms AS (
  SELECT cuntcode, min(obtained_at) AS covered_from FROM form_events
  WHERE form_type IN (3, 5) AND agent_no IS NOT NULL GROUP BY cuntcode),
acts AS (
  SELECT a.*, covered_from, covered_from IS NULL OR activity_ts < covered_from AS uncovered
  FROM (SELECT DISTINCT activity_id, post_id, cuntcode, activity_ts, hits FROM post_activity) a LEFT JOIN forms USING (cuntcode))
SELECT post_id, cuntcode, covered_from, count(*) AS activities, count(*) FILTER (WHERE uncovered) AS uncovered_activities,
       min(activity_ts) FILTER (WHERE uncovered) AS first_uncovered_at,
       max(activity_ts) FILTER (WHERE uncovered) AS last_uncovered_at,
       CAST(coalesce(sum(hits) FILTER (WHERE uncovered), 0) AS BIGINT) AS uncovered_hits
FROM acts GROUP BY post_id, cuntcode, covered_from HAVING bool_or(uncovered)"""

DUPLICATE_FLATS_SQL = """WITH placed AS (
  SELECT cuntcode, rtrim(centabldg, ' ') AS centabldg, trim(y_axis, ' ') AS Floor, trim(x_axis, ' ') AS Flat FROM cenunit),
flats AS (SELECT centabldg, Floor, Flat, count(*) AS codes FROM placed
          WHERE centabldg <> '' AND Floor <> '' AND Flat <> '' GROUP BY ALL HAVING count(*) > 1),
codes AS (SELECT * FROM placed JOIN flats USING (centabldg, Floor, Flat)),
events AS (SELECT c.*, form_type, struct_pack(t := obtained_at, a := agent_no) AS form
           FROM codes c JOIN form_events USING (cuntcode) WHERE agent_no IS NOT NULL),
own AS (SELECT cuntcode, min(form) FILTER (WHERE form_type = 3).a AS form3_agent,
               min(form) FILTER (WHERE form_type = 5).a AS form5_agent FROM events GROUP BY cuntcode),
whole AS (SELECT centabldg, Floor, Flat, min(form) FILTER (WHERE form_type = 3).a AS flat_form3_agent,
                 min(form) FILTER (WHERE form_type = 5).a AS flat_form5_agent FROM events GROUP BY ALL),
own_ads AS (SELECT cuntcode, count(DISTINCT post_id) AS ads FROM post_activity GROUP BY cuntcode),
all_ads AS (SELECT centabldg, Floor, Flat, count(DISTINCT post_id) AS flat_ads
            FROM codes JOIN post_activity USING (cuntcode) GROUP BY ALL)
SELECT cuntcode, centabldg, Floor, Flat, codes, form3_agent, form5_agent, flat_form3_agent, flat_form5_agent,
       coalesce(ads, 0) AS ads, coalesce(flat_ads, 0) AS flat_ads
FROM codes LEFT JOIN own USING (cuntcode) LEFT JOIN own_ads USING (cuntcode)
LEFT JOIN whole USING (centabldg, Floor, Flat) LEFT JOIN all_ads USING (centabldg, Floor, Flat)"""
