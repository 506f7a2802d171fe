"""Listing-video compliance update driven by a change-list sheet."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from estatekit.operators import updates as U
from estatekit.plans.storage import job_database
from estatekit.sources.tables import read_table


def eligible_videos(spark, data_dir):
    return U.eligible_videos(read_table(spark, data_dir, "video"))


def annotate_descriptions(spark, data_dir):
    return U.annotate_descriptions(read_table(spark, data_dir, "video"), read_table(spark, data_dir, "menu"))


def read_change_list(spark, data_dir):
    accepted, _ = U.read_change_list(read_table(spark, data_dir, "video_changes"))
    return accepted


def change_list_rejects(spark, data_dir):
    _, rejected = U.read_change_list(read_table(spark, data_dir, "video_changes"))
    return rejected


def annotate_titles(spark, data_dir):
    accepted, _ = U.read_change_list(read_table(spark, data_dir, "video_changes"))
    return U.annotate_titles(read_table(spark, data_dir, "video"), accepted)


def video_update_audit(spark, data_dir):
    sheet = U.read_change_list(read_table(spark, data_dir, "video_changes"))
    rows = sheet[0].unionByName(sheet[1])
    return U.video_update_audit(read_table(spark, data_dir, "video"), read_table(spark, data_dir, "menu"), rows)


def video_preview(spark, data_dir):
    return U.preview(read_table(spark, data_dir, "video"), 100, order_by="video_id")


def video_update(spark: SparkSession, data_dir: str, run_id: str | None = None,
                 keep_on_null: bool = False) -> DataFrame:
    """Apply the change list and write a new full snapshot of the video table.

    The snapshot goes to a new folder per run (inputs are never overwritten);
    change-list rows missing a field are written beside it as rejects. A missing date
    erases the description unless ``keep_on_null`` is set.
    Returns the new snapshot read back.
    """
    accepted, rejected = U.read_change_list(read_table(spark, data_dir, "video_changes"))
    updated = U.update_videos(read_table(spark, data_dir, "video"), read_table(spark, data_dir, "menu"),
                              accepted, keep_on_null)
    target = snapshot_folder(spark, data_dir, run_id)
    updated.write.mode("errorifexists").parquet(f"{target}/video")
    rejected.write.mode("errorifexists").parquet(f"{target}/rejected_changes")
    return spark.read.parquet(f"{target}/video").select(*U.VIDEO_COLUMNS)


def snapshot_folder(spark: SparkSession, data_dir: str, run_id: str | None = None) -> str:
    """A folder of its own for one run's snapshot of the video table."""
    _, folder = job_database(spark, data_dir)
    run = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return f"{folder}/video_snapshots/run={run}"


def video_text_cleanup(spark: SparkSession, data_dir: str, video: DataFrame) -> DataFrame:
    """Write ``video`` without the notes that repeated updates stacked, as a new snapshot, and read it back."""
    target = snapshot_folder(spark, data_dir)
    U.clean_up_notes(video).write.mode("errorifexists").parquet(f"{target}/video")
    return spark.read.parquet(f"{target}/video").select(*U.VIDEO_COLUMNS)


def video_compliance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the update without losing any description, then list what eligible videos still lack."""
    return U.compliance_gaps(video_update(spark, data_dir, keep_on_null=True), read_table(spark, data_dir, "menu"),
                             read_change_list(spark, data_dir))


# --- the same results as plain SQL, for cross-checking --------------------------

ELIGIBLE_VIDEOS_SQL = "SELECT * FROM video WHERE type = 0 AND rtrim(code, ' ') <> ''"

ANNOTATE_DESCRIPTIONS_SQL = """SELECT v.video_id,
  v.video_description || chr(13) || chr(13) || '拍攝日期: ' || strftime(v.shoot_date, '%Y-%m-%d')
  || chr(13) || '廣告日期: ' || strftime(m.video_date, '%Y-%m-%d') AS new_description
FROM video v JOIN menu m ON m.menu_id = v.menu_id"""

CHANGE_LIST_REJECTS_SQL = """SELECT seq, adv_num, video_id FROM video_changes
WHERE adv_num IS NULL OR video_id IS NULL"""

READ_CHANGE_LIST_SQL = """SELECT seq, adv_num, video_id FROM video_changes
WHERE adv_num IS NOT NULL AND video_id IS NOT NULL"""

ANNOTATE_TITLES_SQL = """SELECT v.video_id,
  v.video_title || string_agg(' (物業編號: ' || c.adv_num || ')', '' ORDER BY c.seq) AS new_title
FROM video v JOIN video_changes c ON c.video_id = v.video_id
WHERE c.adv_num IS NOT NULL
GROUP BY v.video_id, v.video_title"""

VIDEO_UPDATE_AUDIT_SQL = """SELECT c.seq, c.video_id,
  CASE WHEN c.video_id IS NULL OR c.adv_num IS NULL THEN 'null_field'
       WHEN v.video_id IS NULL THEN 'unknown_video'
       WHEN NOT coalesce(v.type = 0 AND rtrim(v.code, ' ') <> '', false) THEN 'ineligible'
       WHEN m.menu_id IS NULL THEN 'no_menu'
       ELSE 'applied' END AS outcome
FROM video_changes c LEFT JOIN video v ON v.video_id = c.video_id
LEFT JOIN menu m ON m.menu_id = v.menu_id"""

VIDEO_UPDATE_SQL = """WITH listed AS (
  SELECT video_id, count(*) AS n,
         string_agg(' (物業編號: ' || adv_num || ')', '' ORDER BY seq) AS title_suffix
  FROM video_changes WHERE adv_num IS NOT NULL AND video_id IS NOT NULL GROUP BY video_id),
j AS (
  SELECT v.*, m.video_date, m.menu_id IS NOT NULL AS has_menu, l.n, l.title_suffix,
         coalesce(v.type = 0 AND rtrim(v.code, ' ') <> '', false) AS eligible
  FROM video v LEFT JOIN menu m ON m.menu_id = v.menu_id LEFT JOIN listed l ON l.video_id = v.video_id)
SELECT video_id, menu_id, type, code, shoot_date,
  CASE WHEN eligible AND has_menu AND n IS NOT NULL THEN video_title || title_suffix ELSE video_title END AS video_title,
  CASE WHEN eligible AND has_menu AND n IS NOT NULL THEN video_description || repeat(
         chr(13) || chr(13) || '拍攝日期: ' || strftime(shoot_date, '%Y-%m-%d') || chr(13) || '廣告日期: '
         || strftime(video_date, '%Y-%m-%d'), CAST(n AS INTEGER))
       ELSE video_description END AS video_description
FROM j"""

VIDEO_PREVIEW_SQL = "SELECT * FROM video ORDER BY video_id LIMIT 100"

VIDEO_COMPLIANCE_GAPS_SQL = """WITH notes AS (
  SELECT video_id, count(*) AS n, string_agg(' (物業編號: ' || adv_num || ')', '' ORDER BY seq) AS numbers
  FROM video_changes WHERE adv_num IS NOT NULL GROUP BY video_id),
dated AS (
  SELECT v.video_id, n IS NOT NULL AS listed, video_title || coalesce(numbers, '') AS video_title,
         '拍攝日期: ' || strftime(shoot_date, '%Y-%m-%d') AS shot, '廣告日期: ' || strftime(video_date, '%Y-%m-%d') AS aired,
         video_description || coalesce(repeat(chr(13) || chr(13) || shot || chr(13) || aired, CAST(n AS INTEGER)), '')
           AS video_description
  FROM video v JOIN menu USING (menu_id) LEFT JOIN notes USING (video_id)
  WHERE type = 0 AND rtrim(code, ' ') <> ''),
gaps AS (
  SELECT video_id, listed, NOT coalesce(contains(video_title, '(物業編號: '), false) AS no_number,
         NOT coalesce(contains(video_description, shot), false) AS no_shoot_date,
         NOT coalesce(contains(video_description, aired), false) AS no_video_date, video_title, video_description
  FROM dated)
SELECT * FROM gaps WHERE no_number OR no_shoot_date OR no_video_date"""
